"""Reading source tables and keeping intermediate ones in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.session import checkpoint_dir

FILTER_BITS = 24


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """Write a table once to the shared checkpoint folder and read it back.

    Later steps then read finished files: nothing is computed twice, and a
    lost executor costs no more than its own tasks. ``checkpoint()`` would run
    a plan without a shuffle twice, once to count it and once to write it.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def rows_with(df: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """Join ``df`` to the rows of ``values`` with the same ``column``, which is distinct there.

    A bitmap of fixed size, whatever the number of values, drops most of the other
    rows before ``df`` is shuffled.
    """
    bucket = F.shiftrightunsigned(F.xxhash64(F.col(column).cast("string")), 64 - FILTER_BITS).alias("_bucket")
    marks = values.select(bucket).groupBy(F.shiftright("_bucket", 6).alias("_at")).agg(
        F.expr("bit_or(shiftleft(1L, cast(_bucket % 64 AS int)))").alias("_bits"))
    likely = df.select("*", bucket).withColumn("_at", F.shiftright("_bucket", 6)).join(F.broadcast(marks), "_at").where(
        "(shiftrightunsigned(_bits, cast(_bucket % 64 AS int)) & 1L) = 1")
    # An inner join, because a semi join would be moved below the bitmap, and then all rows would be shuffled.
    return likely.drop("_bucket", "_at", "_bits").join(values.hint("shuffle_hash"), column)
