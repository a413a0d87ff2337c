"""Data-quality operators: each returns the rows a person should look at."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.functions.cleansing import untrimmed
from starforge.operators.lookup import with_presence


def duplicate_keys(df: DataFrame, keys: Sequence[str], flag_null: bool = False,
                   count_name: str = "duplicate_count") -> DataFrame:
    """Key values held by more than one row (and, with ``flag_null``, any NULL key).

    A grouped count: partial aggregation runs before the shuffle, so even a
    key held by a third of all rows costs one small row per map task.
    """
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
    bad = F.col(count_name) > 1
    if flag_null:
        for k in keys:
            bad = bad | F.col(k).isNull()
    return counted.filter(bad)


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct values of the columns; NULL counts as a value."""
    return df.select(*cols).distinct()


def untrimmed_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where any of ``cols`` has leading or trailing spaces."""
    cond = None
    for c in cols:
        term = F.coalesce(untrimmed(c), F.lit(False))
        cond = term if cond is None else cond | term
    return df.filter(cond)


def any_true(*conds: Column) -> Column:
    """OR of predicates where an unknown (NULL) predicate counts as false."""
    out = None
    for c in conds:
        term = F.coalesce(c, F.lit(False))
        out = term if out is None else out | term
    return out


def prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(prefix + c) for c in df.columns])


def find_orphans(fact: DataFrame, lookups: Sequence[tuple[DataFrame, str, str, str]]) -> DataFrame:
    """Fact rows that match no row in at least one lookup, with the lookup columns.

    Each lookup is ``(frame, fact_key, lookup_key, prefix)``; its columns are
    renamed with ``prefix``. Unmatched lookups contribute NULL columns. Keys are whole numbers without
    large gaps. Rows that match everywhere are recognised by their keys alone, so only orphans are joined.
    """
    checked, found = fact, [f"_found_{i}" for i in range(len(lookups))]
    for name, (frame, fact_key, lookup_key, _) in zip(found, lookups):
        checked = with_presence(checked, frame, fact_key, lookup_key, name)
    out = checked.where(~F.least(*found, F.lit(True))).select(*fact.columns)
    for frame, fact_key, lookup_key, prefix in lookups:
        side = prefixed(frame, prefix)
        out = out.join(side, out[fact_key] == side[prefix + lookup_key], "left")
    return out
