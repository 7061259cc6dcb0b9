"""casemetrics: Spark jobs that turn weekly support-case exports into reports.

Subpackages:

* ``functions``  - column helpers (trimming, NA tokens, dates, rates, rounding)
* ``sources``    - reading export tables, CSV exports and review-queue workbooks
* ``operators``  - reusable DataFrame operators (keep-first, enrichment, rates,
  pivots, queue statistics, comment tagging, sketches, merges)
* ``plans``      - the reports and monitoring jobs built from the operators
* ``streaming``  - Structured Streaming versions of the landing jobs
"""

__version__ = "0.1.0"
