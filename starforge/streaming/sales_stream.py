"""Structured Streaming over delivered delta lines.

Both jobs read landing lines with the file stream source, so every new file
dropped into the landing folder is picked up by the next trigger, and both
keep their progress in a checkpoint folder, so a stop and restart neither
loses nor repeats input.

* ``start_sales_ingest`` parses and cleans sales lines (stateless) into two
  append-only Parquet file sinks, clean rows and quarantined lines. File
  sinks commit each micro-batch through their own log, which makes them
  exactly-once across restarts.
* ``start_daily_revenue`` counts each delivered line once (same file name and
  line number) and keeps running totals per order date. A re-delivery can come at
  any time, so the lines counted so far are a stored table, not state in the
  executors' memory: each trigger looks up its own lines among those of the same
  file dates, adds the new ones and publishes the updated totals as a new version
  of the result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starforge import schemas
from starforge.plans.deltas import SALES_COLUMNS, clean_delta_sales
from starforge.sources.landing import parse_sales_lines
from starforge.sources.store import TableStore


# The file date is text, though it looks like a number in the name of its folder.
_COUNTED_LINES = "file_name string, line_no int, sls_order_dt date, sls_sales int, file_date string"


def read_landing_stream(spark: SparkSession, pattern: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Landing lines as a stream from Parquet files matching ``pattern``."""
    reader = spark.readStream.schema(schemas.LANDING_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(pattern)


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "1 minute")


def start_sales_ingest(lines: DataFrame, sink: str, quarantine: str, checkpoint: str,
                       available_now: bool = True,
                       interval: str | None = None) -> list[StreamingQuery]:
    """Start the clean-rows and quarantine sinks; returns both running queries."""
    valid, bad = parse_sales_lines(lines, amounts_fit=True)
    clean = clean_delta_sales(valid)
    queries = []
    for frame, path, name in ((clean, sink, "valid"), (bad, quarantine, "quarantine")):
        writer = (frame.writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", f"{checkpoint}/{name}"))
        queries.append(_trigger(writer, available_now, interval).start(path))
    return queries


def daily_revenue(lines: DataFrame) -> DataFrame:
    """Lines and revenue per order date."""
    return (lines.groupBy(F.col("sls_order_dt").alias("order_date"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.coalesce(F.sum(F.col("sls_sales").cast("long")), F.lit(0)).alias("revenue")))


def add_daily_revenue(store: TableStore, layer: str, name: str, delivered: DataFrame, trigger: int) -> None:
    """Count the lines of one trigger that no trigger has counted yet, and publish the totals.

    ``delivered`` holds cleaned lines. The trigger's number is the mark of its new lines, so a trigger that is repeated
    after a stop finds them stored and adds them once. A note tells up to which trigger the
    published totals go; if a stop left it behind, they are summed up anew.
    """
    counted, mark = f"{name}_lines", f"{trigger:012d}"
    before = store.batch_marks(layer, counted)
    if mark > max(before, default=""):
        lines = delivered.select("file_name", "line_no", "sls_order_dt", "sls_sales").dropDuplicates(["file_name", "line_no"]) \
            .withColumn("file_date", F.regexp_extract("file_name", r"_(\d{8})_", 1))
        if before:
            dates = [r.file_date for r in lines.select("file_date").distinct().collect()]
            known = store.read_batches(layer, counted, _COUNTED_LINES).where(F.col("file_date").isin(dates))
            lines = lines.join(known, ["file_name", "line_no"], "left_anti")
        store.append_batch(lines, layer, counted, mark, partition_by="file_date")
    note = store.note(layer, f"{name}_upto") or {}
    if note.get("version") and note["version"] == store.current_path(layer, name) and note["mark"] == max(before, default="") < mark:
        newest = daily_revenue(store.spark.read.schema(_COUNTED_LINES).parquet(store.batches(layer, counted)[-1]))
        totals = store.read(layer, name).unionByName(newest).groupBy("order_date").agg(
            F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"))
    else:
        totals = daily_revenue(store.read_batches(layer, counted, _COUNTED_LINES))
    store.write(totals, layer, name)
    store.save_note(layer, f"{name}_upto", {"mark": mark, "version": store.current_path(layer, name)})
    store.merge_batches(layer, counted, partition_by="file_date")


def start_daily_revenue(lines: DataFrame, store: TableStore, layer: str, name: str,
                        checkpoint: str, available_now: bool = True,
                        interval: str | None = None) -> StreamingQuery:
    """Keep ``layer.name`` equal to the complete totals after every trigger."""

    def publish(batch: DataFrame, trigger: int) -> None:
        add_daily_revenue(TableStore(batch.sparkSession, store.root), layer, name, batch, trigger)

    valid, _ = parse_sales_lines(lines, amounts_fit=True)
    writer = (clean_delta_sales(valid).writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint).foreachBatch(publish))
    return _trigger(writer, available_now, interval).start()


# ---------------------------------------------------------------------------
# DuckDB twins of the final sink contents, over the cleaned deliveries.

STREAM_INGEST_SALES_SQL = f"SELECT {', '.join(SALES_COLUMNS)}, file_name, delivered_at, line_no FROM clean_sales_deltas"

STREAM_DAILY_REVENUE_SQL = """
SELECT sls_order_dt AS order_date, count(*) AS lines,
       CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS revenue
FROM (SELECT DISTINCT ON (file_name, line_no) * FROM clean_sales_deltas) d
GROUP BY sls_order_dt
"""
