"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Everything is exact.  Vectors are whole numbers; nearest entries come from matrix
products in doubles, for which the numbers are split into limbs so small that no
sum reaches 2**53, and the products are put together again in 64-bit integers.
"""

from __future__ import annotations

import hashlib
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemetrics.llm.common import read, stored, with_group_value

SCALE = 256
PARTS = 16
ENTRIES = 64
ROUNDS = 2
LIMB_BITS = 20  # products of two limbs leave room for sums over 2**13 components
# Distances stay below 2**63 for components up to this size and parts of up to 2**12 components.
LARGEST = 2**24
ROWS_AT_ONCE = 8_192


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """All columns, with ``embedding`` as whole numbers ``floor(scale * x)`` in column ``vector``.

    Rows are left out if their vector is null or holds a null or non-finite component.
    """
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.where(x.isNotNull() & finite).withColumn("vector", F.transform(x, lambda v: F.floor(v * scale))).drop("embedding")


def limbs(numbers: np.ndarray) -> list[np.ndarray]:
    """Parts of LIMB_BITS bits as doubles, lowest first; the last one carries the sign."""
    found = []
    while np.abs(numbers).max(initial=0) >> LIMB_BITS:
        found.append((numbers & ((1 << LIMB_BITS) - 1)).astype(np.float64))
        numbers = numbers >> LIMB_BITS
    return [*found, numbers.astype(np.float64)]


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``left @ right.T`` of 64-bit integers."""
    pairs = product(enumerate(limbs(left)), enumerate(limbs(right)))
    return sum((a @ b.T).astype(np.int64) << (LIMB_BITS * (i + j)) for (i, a), (j, b) in pairs)


def nearest(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry for each row, the first one among equals, and the squared distance."""
    distances = (rows**2).sum(axis=1)[:, None] - 2 * exact_products(rows, entries) + (entries**2).sum(axis=1)
    chosen = distances.argmin(axis=1)
    return chosen, distances[np.arange(len(rows)), chosen]


def part_rows(batch: pa.RecordBatch, parts: int, width: int):
    """Slices of a batch with its vectors as an array (row, part, place in the part)."""
    for at in range(0, batch.num_rows, ROWS_AT_ONCE):
        own = batch.slice(at, ROWS_AT_ONCE)
        lengths = own["vector"].value_lengths().to_numpy()
        rows = np.zeros((own.num_rows, parts * width), np.int64)
        rows[np.arange(parts * width) < lengths[:, None]] = own["vector"].flatten().to_numpy()
        if np.abs(rows).max(initial=0) > LARGEST:
            raise ValueError(f"vector components beyond {LARGEST} in size cannot be compared exactly")
        yield own, rows.reshape(len(rows), parts, width)


def train_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, place in the part) for ``vec_id, vector``.

    They start as the vectors with the smallest ids.  Each round replaces an entry by the
    mean, rounded down, of the parts nearest to it; entries without any stay as they are.
    Shorter vectors count as filled with zeros.  Without vectors there are no entries.
    """
    longest = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    width = -(-longest // parts)
    first = vectors.select("vec_id", "vector").orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).collect()
    whole = np.zeros((len(first), parts * width), np.int64)
    for row, (_, vector) in zip(whole, first):
        row[: len(vector)] = vector
    books = whole.reshape(len(first), parts, width).transpose(1, 0, 2)

    for _ in range(rounds if books.size else 0):
        def add_up(batches, books=books):
            sums, counts = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
            for batch in batches:
                for _, rows in part_rows(batch, parts, width):
                    for part, entries in enumerate(books):
                        chosen, _ = nearest(rows[:, part], entries)
                        np.add.at(sums[part], chosen, rows[:, part])
                        counts[part] += np.bincount(chosen, minlength=len(entries))
            part, entry = np.nonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(part), pa.array(entry), pa.array(counts[part, entry]), pa.array(list(sums[part, entry]), pa.list_(pa.int64()))],
                names=["part", "entry", "count", "sums"])

        found = vectors.select("vector").mapInArrow(add_up, "part long, entry long, count long, sums array<long>")
        total = F.array(*(F.sum(F.col("sums")[i]) for i in range(width)))
        books = books.copy()
        for part, entry, count, sums in found.groupBy("part", "entry").agg(F.sum("count"), total).collect():  # one row per entry
            books[part, entry] = np.array(sums) // count
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """Every column but ``vector``, and ``code`` (two hex digits per part) and ``error``, the squared distance to what it stands for."""
    kept = vectors.drop("vector", "code", "error")
    schema = kept.withColumns({"code": F.lit(""), "error": F.lit(0).cast("long")}).schema
    names, (parts, _, width) = kept.columns, books.shape

    def encode(batches):
        for batch in batches:
            for own, rows in part_rows(batch, parts, width):
                found = [nearest(rows[:, part], entries) for part, entries in enumerate(books)]
                codes = np.stack([chosen for chosen, _ in found], axis=1).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [*(own[c] for c in names), pa.array([row.tobytes().hex() for row in codes]), pa.array(sum(x for _, x in found))],
                    names=[*names, "code", "error"])

    return vectors.drop("code", "error").mapInArrow(encode, schema)


def decode(code: str, books: np.ndarray) -> np.ndarray:
    """The vector that a code stands for."""
    return np.concatenate([entries[i] for entries, i in zip(books, bytes.fromhex(code))])


def books_digest(books: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers, by part, entry and place."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings, with their errors and each label's total error."""
    vectors = stored(whole_vectors(read(spark, data_dir, "embeddings")).select("vec_id", "label", "vector"), "whole-vectors")
    books = train_codebooks(vectors)
    coded = stored(encode_vectors(vectors, books), "codes")
    totals = with_group_value(coded, ["label"], F.sum("error"), "label_error")
    return totals.select("vec_id", "code", "error", "label_error", F.lit(books_digest(books)).alias("codebooks_sha256"))
