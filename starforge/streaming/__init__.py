"""Streaming jobs over delivered delta lines."""

from starforge.streaming.sales_stream import (
    daily_revenue,
    read_landing_stream,
    start_daily_revenue,
    start_sales_ingest,
)

__all__ = ["daily_revenue", "read_landing_stream", "start_daily_revenue", "start_sales_ingest"]
