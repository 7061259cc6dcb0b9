"""Mixing sources to target numbers of words.

Entropy balancing: among all document rates between 0 and ``most`` that give each
source its target, take those closest in entropy to an even mix.  Their dual has
one variable per source, and a document's rate is tilted exponentially in its
size: ``most / (1 + exp(-tilt * size / mean size))``.  Newton steps, each one
aggregation over the numbers of documents per source and size, find the tilts;
the rates are then rounded into whole copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from casemetrics.llm.common import number_rows, read, stored, word_count

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST = 2
NEWTON_STEPS = 60
STEPS_A_JOB = 6
LONGEST_STEP = 3.0
CLOSE = 0.1  # words
REPAIRS = 4


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE, most: int = MOST) -> DataFrame:
    """Words wanted from each source: ``share`` of all words by weight, at most ``most`` times its own.

    Sources are ordered by code point, null last, and the weights repeat along
    that order.  What a full source cannot take goes to the others by weight.
    The windows without partitions hold one row per source.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    by_fill = Window.orderBy("_fill", "source_id")
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_docs"))
        .withColumn("source_id", F.row_number().over(order))
        .withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("source_id") - 1) % len(weights) + 1))
        .withColumn("_fill", most * F.col("source_size") / F.col("_weight"))
        .withColumn("_full", most * (F.sum("source_size").over(by_fill) - F.col("source_size")))
        .withColumn("_open", F.sum("_weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("_all", share * F.sum("source_size").over(Window.partitionBy()))
        # The level rises while sources are full and falls after that: its maximum is the common one.
        .withColumn("_level", F.max((F.col("_all") - F.col("_full")) / F.col("_open")).over(Window.partitionBy()))
        .withColumn("target", F.least(most * F.col("source_size").cast("double"), F.col("_level") * F.col("_weight")))
        .select("source_id", "source", "source_size", "source_docs", "target")
    )


def rate(most: int):
    x = F.col("tilt") * F.col("size") * F.col("source_docs") / F.greatest("source_size", F.lit(1))
    bounded = most / (1 + F.exp(-F.greatest(F.least(x, F.lit(700.0)), F.lit(-700.0))))
    return F.when(F.col("target") >= most * F.col("source_size"), F.lit(float(most))).otherwise(bounded)


def newton_step(cells: DataFrame, sources: DataFrame, most: int) -> DataFrame:
    """Move every source's tilt towards the root of (words at this tilt) - target.

    ``low`` and ``high`` enclose the root; a step that would leave them halves the interval.
    """
    r = rate(most)
    slope = F.col("size") * F.col("source_docs") / F.greatest("source_size", F.lit(1)) * r * (1 - r / most)
    found = (
        cells.join(sources.drop("error"), "source_id")
        .groupBy(*[c for c in sources.columns if c != "error"])
        .agg(F.sum(F.col("docs") * F.col("size") * r).alias("_words"), F.sum(F.col("docs") * F.col("size") * slope).alias("_slope"))
    )
    low = F.when(F.col("_words") < F.col("target"), F.col("tilt")).otherwise(F.col("low"))
    high = F.when(F.col("_words") < F.col("target"), F.col("high")).otherwise(F.col("tilt"))
    newton = (F.col("target") - F.col("_words")) / F.greatest("_slope", F.lit(1e-12))
    step = F.col("tilt") + F.greatest(F.lit(-LONGEST_STEP), F.least(F.lit(LONGEST_STEP), newton))
    return (
        found.withColumns({"low": low, "high": high, "_step": step, "error": F.abs(F.col("_words") - F.col("target"))})
        .withColumn("tilt", F.when(F.col("error") <= CLOSE, F.col("tilt"))
                    .when((F.col("_step") > F.col("low")) & (F.col("_step") < F.col("high")), F.col("_step"))
                    .otherwise((F.col("low") + F.col("high")) / 2))
        .drop("_words", "_slope", "_step")
    )


def balance(cells: DataFrame, sources: DataFrame, most: int = MOST) -> DataFrame:
    """Sources with the ``tilt`` that gives each its target to within a tenth of a word."""
    start = {"tilt": F.lit(0.0), "low": F.lit(-1e5), "high": F.lit(1e5), "error": F.lit(float("inf"))}
    sources = sources.withColumns(start)
    for _ in range(0, NEWTON_STEPS, STEPS_A_JOB):
        for _ in range(STEPS_A_JOB):
            sources = newton_step(cells, sources, most)
        sources = stored(sources, "tilts")
        open_sources = F.col("target") < most * F.col("source_size")
        if not sources.where(open_sources & (F.col("error") > CLOSE)).take(1):
            break
    return sources.withColumn("tilt", F.round("tilt", 9))  # sums differ in the last bits between runs


def whole_copies(cells: DataFrame, most: int = MOST) -> DataFrame:
    """Number of copies for each source and size: ``copies`` over all ``docs`` of the cell.

    Rates are rounded along the sizes of a source, carrying the remainder on, so the
    words differ from the target by less than the largest document; then single
    copies that fit the difference best are added or taken away.
    """
    by_size = Window.partitionBy("source_id").orderBy("size")
    source = Window.partitionBy("source_id")
    summed = F.floor(F.round(F.sum(F.col("docs") * rate(most)).over(by_size), 6) + 0.5)
    cells = cells.withColumn("_upto", summed)
    cells = cells.withColumn("copies", F.col("_upto") - F.coalesce(F.lag("_upto").over(by_size), F.lit(0)))
    cells = cells.withColumn("copies", F.greatest(F.lit(0), F.least("copies", most * F.col("docs"))))
    for _ in range(REPAIRS):
        cells = cells.withColumn("_gap", F.col("target") - F.sum(F.col("copies") * F.col("size")).over(source))
        can = F.when(F.col("_gap") > 0, F.col("copies") < most * F.col("docs")).otherwise(F.col("copies") > 0)
        left = F.abs(F.abs("_gap") - F.col("size"))
        cells = cells.withColumn("_left", F.when(can & (left < F.abs("_gap")), F.struct(left.alias("left"), "size")))
        cells = cells.withColumn("_best", F.min("_left").over(source))
        cells = cells.withColumn(
            "copies", F.col("copies") + F.when(F.col("_left") == F.col("_best"), F.signum("_gap")).otherwise(0).cast("long"))
    return cells.select("source_id", "size", "docs", "copies", "source", "source_size", "target")


def mix_documents(docs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """How often the mix takes each document: one row per row of ``docs`` (``doc_id, text, source``).

    Returns ``doc_id, source, size`` (its words), ``source_size, target`` (words of
    its source in the corpus and wanted), ``copies`` (0 to 2) and ``taken`` (words
    taken), and the columns ``keep``.  Null texts have no words; null sources form one
    source; documents without words are taken once.  Rows that share a ``doc_id``, or have
    none, are decided one by one.  Results repeat exactly on the same rows.
    """
    sizes = stored(docs.select(*keep, "doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    sources = stored(source_targets(sizes), "sources")
    sized = sizes.join(sources.select("source_id", F.col("source").alias("_source")), F.col("source").eqNullSafe(F.col("_source")))
    sized = stored(sized.select(*keep, "doc_id", "source_id", "size"), "sized")
    cells = stored(sized.groupBy("source_id", "size").agg(F.count("*").alias("docs")), "cells")
    balanced = balance(cells, sources)
    plan = stored(whole_copies(cells.join(balanced, "source_id")), "copies")
    extra = F.when(F.col("_number") < F.col("copies") % F.col("docs"), 1).otherwise(0)
    return (
        number_rows(sized, ["source_id", "size"], ["doc_id"], "_number").join(plan, ["source_id", "size"])
        .withColumn("copies", (F.floor(F.col("copies") / F.col("docs")) + extra).cast("int"))
        .select(*keep, "doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return mix_documents(read(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")
