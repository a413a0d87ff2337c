"""Jobs that number or rank rows are right on tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from starforge.plans import deltas, gold, jobs, delta_jobs, report_jobs, reports
from tests.oracle import assert_same_rows, clean_duck

CASES = [
    (jobs.run_dim_customers, gold.DIM_CUSTOMERS_SQL),
    (jobs.run_dim_products, gold.DIM_PRODUCTS_SQL),
    (delta_jobs.run_customer_history_scd2, deltas.CUSTOMER_HISTORY_SCD2_SQL),
    (delta_jobs.run_customer_change_feed, deltas.CUSTOMER_CHANGE_FEED_SQL),
    (report_jobs.run_agg_products, reports.AGG_PRODUCTS_SQL),
    (report_jobs.run_customer_rfm_scores, reports.CUSTOMER_RFM_SCORES_SQL),
    (report_jobs.run_top_customers_by_revenue, reports.TOP_CUSTOMERS_BY_REVENUE_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__.removeprefix("run_") for c in CASES])
def test_odd_tables_match(spark, data_root, job, sql):
    folder = f"{data_root}/odd"
    assert_same_rows(job(spark, folder), clean_duck(spark, folder), sql)
