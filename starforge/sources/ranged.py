"""Stored tables that a merge rewrites only where something changed.

A table lies in ranges of its key, each in a folder of its own::

    <root>/<layer>/<table>__ranges/<time>-<id>/key_range=<n>/
    <root>/<layer>/<table>__state/v-.../       which folder holds which range

A merge writes new folders for the ranges that its changes fall into, and then
commits a new state. Until that commit, readers see the table as it was; a run
that stops leaves nothing but folders that no state names. The state also names
the source files that are in the table, so a run can tell what is new.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.sources.store import TableStore, new_id

# A table spread over more folders than this is written anew with fresh ranges.
MOST_GENERATIONS = 16
_PREFIX = "key_range="


def range_of(key: Column, bounds: list) -> Column:
    """How many of the sorted ``bounds`` are not above the key, by binary search; -1 for a NULL key."""
    steps = [1 << i for i in reversed(range(len(bounds).bit_length()))]
    if not steps:
        return F.when(key.isNull(), -1).otherwise(0)
    places = F.array(*map(F.lit, bounds))
    below = F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda at, step: F.when(
        F.coalesce(F.get(places, at + step - 1) <= key, F.lit(False)), at + step).otherwise(at))
    return F.when(key.isNull(), -1).otherwise(below)


class RangedTable:
    """One table of a store in ranges of the column ``key``."""

    def __init__(self, store: TableStore, layer: str, name: str, key: str):
        self.store, self.layer, self.name, self.key = store, layer, name, key

    def _state(self) -> dict | None:
        return self.store.note(self.layer, f"{self.name}__state")

    def sources(self) -> dict[str, list[str]] | None:
        """The source files that the table holds, by kind; None before the first write."""
        state = self._state()
        return state and state["sources"]

    def read(self) -> DataFrame:
        state = self._state()
        return self._read(state, state["folders"])

    def _read(self, state: dict, ranges) -> DataFrame:
        schema = T.StructType.fromJson(state["schema"])
        paths = [state["folders"][r] for r in ranges if r in state["folders"]]
        spark = self.store.spark
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)

    def replace(self, df: DataFrame, sources: dict[str, list[str]], keys: DataFrame | None = None) -> None:
        """Write the whole table, in as many ranges as there are shuffle partitions.

        The ranges share out the keys of ``keys``, which may be rows that are cheaper to read than ``df`` and hold
        most of its keys.
        """
        parts = int(self.store.spark.conf.get("spark.sql.shuffle.partitions"))
        firsts = ((df if keys is None else keys).select(self.key).where(F.col(self.key).isNotNull()).repartitionByRange(parts, self.key)
                  .groupBy(F.spark_partition_id()).agg(F.min(self.key).alias("first")).collect())
        bounds = sorted(r["first"] for r in firsts)[1:]
        self._commit({"schema": df.schema.jsonValue(), "bounds": bounds, "folders": self._write(df, bounds), "sources": sources})

    def merge(self, changes: DataFrame, merged: Callable[[DataFrame, DataFrame], DataFrame], sources: dict[str, list[str]]) -> None:
        """Replace the ranges that ``changes`` fall into by ``merged(rows of these ranges, changes)``."""
        state = self._state()
        touched = changes.select(range_of(F.col(self.key), state["bounds"]).alias("r")).distinct().collect()
        ranges = [str(row["r"]) for row in touched]
        if ranges:
            folders = self._write(merged(self._read(state, ranges), changes), state["bounds"])
            state["folders"] = {r: f for r, f in state["folders"].items() if r not in ranges} | folders
        self._commit(state | {"sources": sources})
        if len({folder.rsplit("/", 1)[0] for folder in state["folders"].values()}) > MOST_GENERATIONS:
            self.replace(self.read(), sources)

    def _write(self, df: DataFrame, bounds: list) -> dict[str, str]:
        """Write rows to new folders, one for each range, and return them by range.

        Rows are computed once and dealt out by range; adaptive execution gives a range with very many rows to several tasks.
        """
        target = f"{self.store.table_path(self.layer, self.name)}__ranges/{new_id()}"
        placed = df.withColumn("key_range", range_of(F.col(self.key), bounds))
        placed.hint("rebalance", "key_range").write.partitionBy("key_range").parquet(target)
        return {name.removeprefix(_PREFIX): f"{target}/{name}" for name in self.store.folders(target, _PREFIX)}

    def _commit(self, state: dict) -> None:
        self.store.save_note(self.layer, f"{self.name}__state", state)

    def summary(self, name: str, summarize: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """A stored aggregate of every range, computed again only for ranges rewritten since the last call.

        ``summarize`` gets rows with their ``key_range`` and keeps that column in its groups. All rows of one key
        are in one range, so distinct keys counted by range add up. Change ``name`` along with the aggregate.
        """
        state, title = self._state(), f"{self.name}__{name}"
        known = self.store.note(self.layer, f"{title}__state") or {"of": {}, "folders": {}}
        stale = [r for r, folder in state["folders"].items() if known["of"].get(r) != folder]
        if stale or known["of"].keys() != state["folders"].keys():
            current = {r: f for r, f in known["folders"].items() if r in state["folders"] and r not in stale}
            if stale:
                rows = self._read(state, stale).withColumn("key_range", range_of(F.col(self.key), state["bounds"]))
                target = f"{self.store.table_path(self.layer, title)}__ranges/{new_id()}"
                parts = summarize(rows)
                parts.repartition("key_range").write.partitionBy("key_range").parquet(target)
                current |= {n.removeprefix(_PREFIX): f"{target}/{n}" for n in self.store.folders(target, _PREFIX)}
                known["schema"] = parts.drop("key_range").schema.jsonValue()
            known = {"schema": known["schema"], "of": state["folders"], "folders": current}
            self.store.save_note(self.layer, f"{title}__state", known)
        return self._read(known, known["folders"])


def refreshed(table: RangedTable, extracts: list[str], deliveries: list[str], build: Callable[[], DataFrame],
              changes: Callable[[list[str] | None], DataFrame], merged: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """Bring a merged table up to date with full extracts and deliveries, and return it.

    ``extracts`` and ``deliveries`` name paths. ``build()`` gives the table without deliveries, ``changes(files)``
    the changes in some delivered files or in all. New delivered files are merged in, and only they are
    read. If an extract is new, or a file that is in the table is gone, the table is built anew, so it always
    equals a first run over what lies there now. Without news nothing is written.
    """
    now = {"extracts": table.store.files(extracts), "deliveries": table.store.files(deliveries)}
    known = table.sources()
    if known is None or known["extracts"] != now["extracts"] or not set(known["deliveries"]) <= set(now["deliveries"]):
        rows = build()
        table.replace(merged(rows, changes(None)), now, rows)
    elif known != now:
        new = set(now["deliveries"]) - set(known["deliveries"])
        table.merge(changes([file.rsplit("|", 2)[0] for file in sorted(new)]), merged, now)
    return table.read()
