"""Surrogate keys that never change: a stored register per dimension, to which loads only add.

Dense keys of a dimension that is built anew shift with every new row. A
register gives each customer and product its key in the first load that holds it, so
facts stored long ago keep pointing at the right row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.ordering import ordered_counts
from starforge.plans.silver import clean_products
from starforge.sources.store import TableStore

FIRST_LOAD = "first_loaded_at"


def customer_loads(first: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Customer ids with the time of each load that holds them, NULL for the first extract."""
    ids = lambda rows, at: rows.where("cst_id IS NOT NULL").select(
        F.col("cst_id").cast("long").alias("customer_id"), at.cast("timestamp_ntz").alias("loaded_at"))
    return ids(first, F.lit(None)).unionByName(ids(deliveries, F.col("delivered_at")))


def product_loads(extracts: DataFrame) -> DataFrame:
    """Category and number of each product with the time of each extract that lists it."""
    return clean_products(extracts).where("prd_key IS NOT NULL").select(
        F.col("cat_id").alias("category_id"), F.col("prd_key").alias("product_number"), F.col("extracted_at").alias("loaded_at"))


def register_keys(store: TableStore, name: str, loads: DataFrame, members: list[str], sources: list[str]) -> DataFrame:
    """Give every member without a key the next one, and return the whole register.

    New members are numbered by the time of their first load (NULL first), then by the ``members`` columns. They
    are stored as one batch that becomes visible whole or not at all, so a run that stops leaves neither gaps nor double
    keys. A load that arrives late only adds keys at the end. ``sources`` are the paths behind ``loads``:
    while their files stay the same, nothing is read or written.
    """
    files = {"files": store.files(sources)}
    marks = store.batch_marks("gold", name)
    if marks and store.note("gold", f"{name}__made_from") == files:
        return store.read_batches("gold", name)
    # min() ignores NULL, yet a NULL load is the first of all
    first = F.when(F.count_if(F.col("loaded_at").isNull()) == 0, F.min("loaded_at")).alias(FIRST_LOAD)
    new, given = loads.groupBy(*members).agg(first), 0
    if marks:
        register = store.read_batches("gold", name)
        given = register.agg(F.coalesce(F.max("surrogate_key"), F.lit(0))).first()[0]
        known = register.select(*[F.col(m).alias(f"_{m}") for m in members])
        same = [F.col(m).eqNullSafe(F.col(f"_{m}")) for m in members]
        new = new.join(known, same, "left_anti")
    numbered = ordered_counts(new.select(FIRST_LOAD, *members), [(c, "asc") for c in (FIRST_LOAD, *members)]).select(
        (F.col("_before") + 1 + F.lit(given)).cast("long").alias("surrogate_key"), *members, FIRST_LOAD)
    store.append_batch(numbered, "gold", name, f"{int(max(marks, default='0')) + 1:012d}")
    store.merge_batches("gold", name)
    store.save_note("gold", f"{name}__made_from", files)
    return store.read_batches("gold", name)


def both_registers(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Customer and product keys in one table."""
    columns = ["dimension", "surrogate_key", "customer_id", "category_id", "product_number", FIRST_LOAD]
    return customers.withColumn("dimension", F.lit("customer")).unionByName(
        products.withColumn("dimension", F.lit("product")), allowMissingColumns=True).select(*columns)
