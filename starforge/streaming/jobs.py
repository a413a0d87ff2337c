"""Runnable streaming jobs over a source folder's landing lines.

Each run drains what has arrived (``availableNow``) and returns the sink
table; the checkpoints live in the warehouse, so the next run continues
where this one stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.session import warehouse_root
from starforge.sources.store import TableStore
from starforge.streaming.sales_stream import (
    read_landing_stream,
    start_daily_revenue,
    start_sales_ingest,
)


def _landing_pattern(source_dir: str) -> str:
    return f"{source_dir.rstrip('/')}/landing_lines*.parquet"


def run_stream_ingest_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    root = warehouse_root(spark, source_dir)
    lines = read_landing_stream(spark, _landing_pattern(source_dir))
    queries = start_sales_ingest(lines, f"{root}/stream/sales_clean",
                                 f"{root}/stream/sales_quarantine",
                                 f"{root}/stream/_checkpoints/sales_ingest")
    for q in queries:
        q.awaitTermination()
    return spark.read.parquet(f"{root}/stream/sales_clean")


def run_stream_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    root = warehouse_root(spark, source_dir)
    store = TableStore(spark, root)
    lines = read_landing_stream(spark, _landing_pattern(source_dir))
    query = start_daily_revenue(lines, store, "stream", "daily_revenue",
                                f"{root}/stream/_checkpoints/daily_revenue")
    query.awaitTermination()
    return store.read("stream", "daily_revenue")
