"""Preparing text corpora for language-model training.

Each module holds one operator (packing, licence scan, exact search, chat
formatting, personal data, near-duplicates, page extraction, fingerprints,
quality, mixing, lexical search, toxicity, vector codes) and a function ``(spark, data_dir)`` that applies it to the
matching table of a data folder.
"""

import sys

from pyspark import cloudpickle

# Functions sent to executors carry their code, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
