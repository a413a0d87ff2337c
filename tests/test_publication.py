"""The star schema changes as a whole, and other sessions find it by name."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starforge.plans import publication
from starforge.plans.warehouse import Warehouse
from starforge.schemas import BRONZE_ORDER
from starforge.sources.store import TableStore


@pytest.fixture()
def silver(spark, data_root):
    wh = Warehouse(spark, f"{data_root}/sf0.001")
    return {name: wh.silver(name) for name in BRONZE_ORDER}


def _rows(frame):
    return sorted(map(str, frame.collect()))


def test_a_failed_fact_leaves_all_three_objects_in_use(spark, scratch_dir, silver):
    store = TableStore(spark, scratch_dir)
    publication.publish_gold(store, silver)
    before = {name: _rows(spark.table(f"gold.{name}")) for name in publication.OBJECTS}
    fewer = silver["crm_cust_info"].where("cst_id % 2 = 0")  # would renumber the customers
    broken = silver["crm_sales_details"].withColumn("sls_price", F.raise_error(F.lit("stopped")).cast("int"))
    with pytest.raises(Exception, match="stopped"):
        publication.publish_gold(store, silver | {"crm_cust_info": fewer, "crm_sales_details": broken})
    assert {name: _rows(spark.table(f"gold.{name}")) for name in publication.OBJECTS} == before
    assert all(before.values())


def test_another_session_opens_the_newest_publication(spark, scratch_dir, silver):
    store, other = TableStore(spark, scratch_dir), TableStore(spark, scratch_dir + "/other")
    facts = publication.publish_gold(store, silver)["fact_sales"].count()
    publication.publish_gold(other, silver | {"crm_sales_details": silver["crm_sales_details"].limit(3)})
    assert spark.newSession().table("gold.fact_sales").count() < facts
    publication.open_gold(TableStore(spark, scratch_dir))
    assert spark.newSession().table("gold.fact_sales").count() == facts
