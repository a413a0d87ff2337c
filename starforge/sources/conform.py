"""Conforming frames to a declared table layout before they are written."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the layout's columns in order, cast to their types, keep width metadata."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name, metadata=f.metadata)
                       for f in schema.fields])


def width_guard(schema: T.StructType) -> tuple[dict[str, Column], Callable[[dict], None]]:
    """Metrics and a check that refuse a write holding over-wide text.

    The metric counts, during the write itself, the rows with any text value
    longer than its column's ``max_length`` (in characters); the check
    raises when there are any, so the new version is never committed, as a
    fixed-width column would refuse the insert.
    """
    conds = [F.coalesce(F.char_length(F.col(f.name)) > f.metadata["max_length"], F.lit(False))
             for f in schema.fields
             if isinstance(f.dataType, T.StringType) and f.metadata.get("max_length")]
    if not conds:
        return {}, lambda _metrics: None
    wide = conds[0]
    for c in conds[1:]:
        wide = wide | c
    metrics = {"too_wide": F.count_if(wide)}

    def check(values: dict) -> None:
        if values.get("too_wide"):
            raise ValueError(f"{values['too_wide']} rows hold text wider than the layout allows")

    return metrics, check


def retype_column(df: DataFrame, col: str, dtype: T.DataType | str) -> DataFrame:
    """Change one column's type; Parquet tables take it as a rewrite of the table."""
    return df.withColumn(col, F.col(col).cast(dtype))
