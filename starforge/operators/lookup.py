"""Lookups when a few keys hold much of the rows, or when most rows have nothing to look up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words of 64 bits in the bitmap that tells keys apart; every task holds all of them, some 50 MB.
_WORDS = 1 << 20
# A table of at most so many rows is sent whole to all tasks.
_FEW_ROWS = 500_000


def frequent_values(df: DataFrame, column: str, parts: int) -> list:
    """Values that alone hold more rows than an even share of ``parts``; fewer than ``parts`` of them."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).count()
    total = counts.agg(F.sum("count").alias("total"))
    return [r[column] for r in counts.join(F.broadcast(total), F.col("count") * parts > F.col("total")).collect()]


def lookup(df: DataFrame, table: DataFrame, key: str, table_key: str, spread_by: list[str] | None = None) -> DataFrame:
    """Left join of ``df.key`` to ``table.table_key`` with the rows of frequent keys dealt out evenly.

    Rows of a frequent or NULL key get a number by hash, and the table's row for a frequent key is repeated for each
    number, so they spread over all tasks. The hash is over ``spread_by``, all columns unless given; columns that
    nothing else needs are then not computed. The key column of ``table`` is dropped.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    frequent = frequent_values(df, key, parts)
    is_frequent = lambda c: c.isin(frequent) if frequent else F.lit(False)
    place = F.when(F.col(key).isNull() | is_frequent(F.col(key)), F.pmod(F.xxhash64(*(spread_by or df.columns)), F.lit(parts))).otherwise(0)
    places = F.when(is_frequent(F.col(table_key)), F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(F.lit(0)))
    spread = table.withColumn("_place", F.explode(places)).withColumnRenamed(table_key, "_key")
    placed = df.withColumn("_at", place.cast("int"))
    return placed.join(spread, (F.col(key) == F.col("_key")) & (F.col("_at") == F.col("_place")), "left").drop("_key", "_place", "_at")


def lookup_few(df: DataFrame, table: DataFrame, key: str, table_key: str, spread_by: list[str] | None = None) -> DataFrame:
    """``lookup`` in a table that is usually much shorter than ``df``, such as one of products.

    Up to ``_FEW_ROWS`` rows, every task gets the whole table and no row of ``df`` is shuffled. They are counted first, because
    Spark does not know the size of a checkpointed table and would shuffle both sides to find out.
    """
    may_send = not df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")
    if not may_send or table.count() > _FEW_ROWS:
        return lookup(df, table, key, table_key, spread_by)
    return df.join(F.broadcast(table.withColumnRenamed(table_key, "_key")), F.col(key) == F.col("_key"), "left").drop("_key")


def with_presence(df: DataFrame, keys: DataFrame, key: str, table_key: str, name: str) -> DataFrame:
    """Add ``name``, whether the whole number ``key`` occurs in ``keys.table_key``, without shuffling ``df``.

    Every task gets one bit for each key in words of 64, so keys without large gaps, such as surrogate keys, take little room.
    """
    word, bit = lambda c: F.shiftright(F.col(c).cast("long"), 6), lambda c: F.pmod(F.col(c), F.lit(64)).cast("int")
    words = keys.where(F.col(table_key).isNotNull()).select(
        word(table_key).alias("_word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit(table_key)).alias("_bit")) \
        .groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    return df.join(F.broadcast(words), word(key) == F.col("_word"), "left").withColumn(
        name, F.coalesce(F.getbit("_bits", bit(key)) == 1, F.lit(False))).drop("_word", "_bits")


def apart(df: DataFrame, keys: DataFrame, on: list[str]) -> tuple[DataFrame, DataFrame]:
    """The rows whose columns ``on`` may occur in ``keys``, and those where they surely do not.

    The keys are hashed into a bitmap of fixed size that every task gets. Rows of the second part, often nearly
    all, then need no shuffle for a join with the keys; ``df`` is read once for each part. The first part holds a few rows too
    many, so it still has to be joined.
    """
    place = F.pmod(F.xxhash64(*on), F.lit(64 * _WORDS))
    word, bit = F.floor(place / 64).cast("long"), F.pmod(place, F.lit(64)).cast("int")
    words = keys.dropna(subset=on).select(word.alias("_word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("_bit")) \
        .groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    placed = df.withColumns({"_at": word, "_place": bit}).join(F.broadcast(words), F.col("_at") == F.col("_word"), "left")
    found = F.coalesce(F.getbit("_bits", "_place") == 1, F.lit(False))
    return tuple(placed.where(part).select(*df.columns) for part in (found, ~found))


def without_keys(df: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """Rows of ``df`` whose columns ``on`` do not occur in ``keys``, a left anti join that shuffles few of the other rows."""
    maybe, rest = apart(df, keys, on)
    return rest.unionByName(maybe.join(keys.select(*on), on, "left_anti").select(*df.columns))
