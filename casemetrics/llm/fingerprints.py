"""Homomorphic document fingerprints.

Every paragraph is hashed to a wide vector and a document's fingerprint is their
sum, component by component, modulo a power of two.  Sums do not depend on order,
and adding or removing a paragraph adds or subtracts its vector.

A paragraph's vector has two parts: hash output for the whole paragraph, which
makes equal fingerprints mean equal sets of paragraphs, and signed counts of its
word triples, which make fingerprints of similar texts point the same way.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

EXACT_WORDS = 16  # 64 bits each, sums modulo 2**64
COUNTS = 256  # 16 bits each, sums modulo 2**16
FILL = [b"", b"", b""]
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)  # odd, well spread bits


def fingerprint(text: str) -> bytes:
    """Fingerprint of a text; its lines are the paragraphs."""
    import hashlib

    import xxhash

    paragraphs = text.encode().split(b"\n")
    wide = b"".join(hashlib.shake_128(p).digest(8 * EXACT_WORDS) for p in paragraphs)
    exact = np.frombuffer(wide, "<u8").reshape(-1, EXACT_WORDS).sum(axis=0, dtype=np.uint64)
    # Paragraphs of one or two words are filled up to make a triple.
    words = [w + FILL[len(w) :] if 0 < len(w) < 3 else w for w in map(bytes.split, paragraphs)]
    paragraph = np.repeat(np.arange(len(words)), [len(w) for w in words])
    hashed = np.frombuffer(b"".join(map(xxhash.xxh64_digest, chain.from_iterable(words))), "<u8")
    triples = (hashed[:-2] * MIX[0] + hashed[1:-1] * MIX[1] + hashed[2:] * MIX[2])[paragraph[:-2] == paragraph[2:]]
    triples = (triples ^ triples >> np.uint64(32)) * MIX[0]
    signs = (triples >> np.uint64(63)).astype(np.float64) * 2 - 1
    places = (triples >> np.uint64(40)).astype(np.int64) % COUNTS
    counts = np.bincount(places, weights=signs, minlength=COUNTS).astype(np.int64).astype("<u2")
    return exact.astype("<u8").tobytes() + counts.tobytes()


def combine(fingerprint: bytes, other: bytes, sign: int = 1) -> bytes:
    """Fingerprint after inserting (``sign`` 1) or deleting (-1) the other fingerprint's paragraphs."""
    cut = 8 * EXACT_WORDS
    parts = ((np.frombuffer(x[:cut], "<u8"), np.frombuffer(x[cut:], "<u2")) for x in (fingerprint, other))
    return b"".join((a + b if sign > 0 else a - b).tobytes() for a, b in zip(*parts))


def add_fingerprint(df: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add column ``name`` with the fingerprint of column ``text`` as binary; a null text counts as empty."""
    schema = df.withColumn(name, F.lit(b"")).schema

    def add(batches):
        for batch in batches:
            found = pa.array([fingerprint(x.as_py() or "") for x in batch[text]], pa.binary())
            columns = dict(zip(batch.schema.names, batch.columns)) | {name: found}
            yield pa.RecordBatch.from_arrays([columns[f] for f in schema.names], names=schema.names)

    return df.mapInArrow(add, schema)


@F.pandas_udf(DoubleType())
def likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    """Cosine of two fingerprints' counts, at least 0; equal fingerprints give 1."""
    def counts(prints):
        data = b"".join(prints)
        return np.frombuffer(data, "<i2").reshape(len(prints), -1)[:, 4 * EXACT_WORDS :].astype(np.float64)

    a, b = counts(left), counts(right)
    scale = np.sqrt((a**2).sum(axis=1) * (b**2).sum(axis=1))
    cosine = np.clip((a * b).sum(axis=1) / np.maximum(scale, 1), 0, 1)
    return pd.Series(np.where(left.to_numpy() == right.to_numpy(), 1.0, cosine))


def as_text(fingerprint: Column | str) -> Column:
    return F.lower(F.hex(fingerprint))
