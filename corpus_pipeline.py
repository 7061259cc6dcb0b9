"""From raw documents to packed training sequences.

Each stage takes (spark, documents, data folder) and returns what goes on; its result
is written as Parquet and read again for the next one.  All stages but the last
keep the columns of the documents table, whatever further ones it has.  Every row is
decided by itself, also if its ``doc_id`` is null or listed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casemetrics.llm import mixing, neardup, packing, pii, quality
from casemetrics.llm.common import read, stored

READ = ("doc_id", "text", "source")  # what the stages look at


def set_aside(docs: DataFrame) -> DataFrame:
    """The documents with every column that no stage reads under a name that no stage uses."""
    return docs.withColumnsRenamed({c: f"_own_{c}" for c in docs.columns if c not in READ})


def restored(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` under their own names again."""
    return rows.select(*[F.col(c if c in READ else f"_own_{c}").alias(c) for c in docs.columns])


def numbered(docs: DataFrame) -> DataFrame:
    """The documents with a number for each row, written so that it stays the same."""
    return stored(set_aside(docs).withColumn("_row", F.monotonically_increasing_id()), "numbered")


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose text is likely of low quality, judged by the labelled ones."""
    rows = set_aside(docs)
    scored = quality.score_quality(rows, read(spark, data_dir, "labels"), tuple(rows.columns))
    return restored(scored.where(F.col("score") >= quality.THRESHOLD), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id, if any has one."""
    rows = numbered(docs)
    groups = neardup.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row"))
    kept = groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(first.alias("first"))
    return restored(rows.join(kept.select("first._row"), "_row", "left_semi"), docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind, as in ``[EMAIL]``."""
    found = pii.find_personal_data(set_aside(docs))
    clean = restored(found.withColumn("text", pii.redact(F.col("text"), F.col("spans"))), docs)
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents until every source has its share of words."""
    rows = numbered(docs)
    copies = mixing.mix_documents(rows, ("_row",)).where("copies > 0")
    repeated = copies.select("_row", F.explode(F.sequence(F.lit(1), "copies")).alias("_copy"))
    return restored(rows.join(repeated, "_row"), docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
