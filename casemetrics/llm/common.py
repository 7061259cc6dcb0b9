"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from casemetrics.session import checkpoint_root

# The white space of the C locale; words are the runs between it.
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table below the shared checkpoint folder and read it back.

    Later jobs start from the files, so a lost executor costs no recomputation
    and every reader sees the same rows.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/corpus/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def number_rows(df: DataFrame, keys: list[str], order: list[str], name: str) -> DataFrame:
    """Number the rows of each key from 0 in column ``name``.

    A key's rows are dealt over hash buckets; each bucket is numbered by itself
    and starts where the previous one ended, so no task holds a whole key.
    ``df`` is read twice and must not change between reads; keys must not be null.
    """
    buckets = shuffle_partitions(df.sparkSession)
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(*keys, "_bucket").agg(F.count("*").alias("_rows"))
        .select(*keys, "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    )
    inside = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    return (
        dealt.withColumn("_inside", F.row_number().over(inside) - 1)
        .join(starts, [*keys, "_bucket"])
        .withColumn(name, F.col("_start") + F.col("_inside"))
        .drop("_bucket", "_inside", "_start")
    )


def with_group_value(df: DataFrame, keys: list[str], value: Column, name: str, hot_one_in: int = 1_000) -> DataFrame:
    """Add the aggregate ``value`` of each row's group in column ``name``; nulls form a group.

    Groups with over one in ``hot_one_in`` of all rows are fewer than that, so they are
    looked up in a broadcast table; the rows of all others are joined by a shuffle.
    ``df`` is read several times and must not change between reads.
    """
    rows = df.count()
    groups = df.groupBy(*(F.col(k).alias(f"_key_{k}") for k in keys)).agg(value.alias(name), F.count("*").alias("_rows"))
    groups = stored(groups, "groups")
    hot = F.col("_rows") * hot_one_in > rows
    same = reduce(Column.__and__, (F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in keys))
    marked = df.join(F.broadcast(groups.where(hot)), same, "left")
    rest = marked.where("_rows is null").select(df.columns).join(groups.where(~hot), same)
    return marked.where("_rows is not null").select(*df.columns, name).union(rest.select(*df.columns, name))


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")
