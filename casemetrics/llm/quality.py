"""Text quality by compression with dictionaries of good and bad text.

Zstandard compresses a text in short chunks, once with a dictionary of excerpts
labelled good and once with bad ones; text like a dictionary's comes out smaller.
The same is done for the text's shape, where every letter counts as its class, so
that noise shows in any language.  A logistic fit over the sizes per byte turns
their difference into a probability.
"""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casemetrics.llm.common import read

THRESHOLD = 0.3
HELD_OUT = 5
# The model is fitted on this many labelled rows at most: half give excerpts, half calibrate.
SAMPLE_ROWS = 12_000
EXCERPTS, EXCERPT_CHARS = 5, 600
DICTIONARY_BYTES, SHAPE_BYTES = 300_000, 100_000
CHUNK = 512
SHAPE = bytes(
    ord("A") if chr(i).isupper() and i < 128 else ord("9") if chr(i).isdigit() and i < 128
    else ord("a") if i >= 128 or chr(i).isalpha() else i for i in range(256))


def compressors(dictionaries: list[bytes]) -> list:
    """Compressors for text and shape, good before bad."""
    import zstandard

    found = []
    for data in dictionaries:
        for content in (data, data.translate(SHAPE)[:SHAPE_BYTES]):
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(level=3)
            found.append(zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=False, write_content_size=False))
    return found


def sizes(text: str, using: list) -> list[float]:
    """Compressed bytes per byte of the whole text with each compressor; an empty text counts as one space."""
    data = text.encode() or b" "
    shape = data.translate(SHAPE)
    return [sum(len(c.compress(x[i : i + CHUNK])) for i in range(0, len(x), CHUNK)) / len(x)
            for c, x in zip(using, (data, shape, data, shape))]


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression, by Newton steps on standardized columns."""
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-9
    rows = np.column_stack([np.ones(len(x)), (x - mean) / spread])
    weights = np.zeros(rows.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        curve = (rows * (p * (1 - p))[:, None]).T @ rows + penalty * len(y) * np.eye(len(weights))
        weights += np.linalg.solve(curve, rows.T @ (y - p) - penalty * len(y) * weights)
    return weights[1:] / spread, weights[0] - (weights[1:] * mean / spread).sum()


def with_sizes(texts: DataFrame, dictionaries: list[bytes], keep: list[str]) -> DataFrame:
    """Columns ``keep`` and the compressed ``_sizes`` of ``text`` for every row."""
    schema = texts.select(*keep, F.array().cast("array<double>").alias("_sizes")).schema

    def measure(batches):
        using = compressors(dictionaries)
        for batch in batches:
            found = pa.array([sizes(x.as_py() or "", using) for x in batch["text"]], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), found], names=schema.names)

    return texts.select(*dict.fromkeys([*keep, "text"])).mapInArrow(measure, schema)


def score_quality(docs: DataFrame, labels: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` and ``score`` (probability of quality 1) for every row of ``docs`` (``doc_id, text``).

    Learns from ``labels`` (``doc_id, quality``) of up to ``SAMPLE_ROWS`` documents,
    picked by a hash of their id.  Null texts are scored as empty.  Without labels
    of both kinds every score is the share of quality 1, or 0.5 if there are none.
    """
    rank = F.xxhash64("doc_id", F.lit("sample"))
    sample = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality").orderBy(rank, "doc_id").limit(SAMPLE_ROWS)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(sample), "doc_id")
    calibrates = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2)) == 1
    start = lambda i: F.pmod(F.xxhash64("doc_id", i), F.greatest(F.length("text") - EXCERPT_CHARS, F.lit(1))).cast("int") + 1
    excerpts = F.transform(F.sequence(F.lit(1), F.lit(EXCERPTS)), lambda i: F.substring(F.col("text"), start(i), F.lit(EXCERPT_CHARS)))
    examples = sorted(map(tuple, rows.where(~calibrates).select("doc_id", "quality", excerpts).collect()))
    dictionaries = []
    for kind in (1, 0):
        own = [x for _, quality, texts in examples if quality == kind for x in texts]
        random.Random(0).shuffle(own)
        dictionaries.append("\n".join(own).encode()[:DICTIONARY_BYTES])
    known = np.array([])
    if all(len(d) > 8 for d in dictionaries):
        measured = with_sizes(rows.where(calibrates).select("quality", "text"), dictionaries, ["quality"]).collect()
        known = np.array(sorted((*s, q) for q, s in measured), dtype=float).reshape(len(measured), -1)
    if not len(known) or known[:, -1].min() == known[:, -1].max():
        share = labels.agg(F.avg("quality")).first()[0]
        return docs.select(*keep, F.lit(0.5 if share is None else float(share)).alias("score"))
    weights, intercept = fit_logistic(known[:, :-1], known[:, -1])
    total = F.lit(float(intercept))
    for i, weight in enumerate(weights):
        total = total + float(weight) * F.col("_sizes")[i]
    return with_sizes(docs, dictionaries, list(keep)).select(*keep, (1 / (1 + F.exp(-total))).alias("score"))


def held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % HELD_OUT == 0


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents; labels of a fifth of them are never learned from."""
    labels = read(spark, data_dir, "labels").where(~held_out())
    scored = score_quality(read(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
