"""Versioned Parquet tables: full refresh, append batches and a load audit.

Layout under the warehouse root::

    <root>/<layer>/<table>/v-<time>-<id>/        one folder per full refresh
    <root>/<layer>/<table>/batch-<mark>-<id>/    one folder per appended batch
    <root>/<layer>/<table>/merged-<level>-<first mark>-<last mark>-<id>/    several batches in one

A folder becomes visible only once Spark's job commit has written its
``_SUCCESS`` marker, so a failed or interrupted write never hides the previous
version and never shows half a batch. Readers pick the newest committed
version (full refresh) or all committed batches (append), a merged one in place of those it holds.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass
from functools import reduce
from typing import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

VERSION_PREFIX = "v-"
BATCH_PREFIX = "batch-"
MERGED_PREFIX = "merged-"
# So many batches of one level are merged into one of the next.
MERGED_BATCHES = 16


def new_id() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class _Fs:
    """Thin access to the Hadoop file system the session writes to."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self._conf), p

    def exists(self, path: str) -> bool:
        fs, p = self._path(path)
        return bool(fs.exists(p))

    def rename(self, src: str, dst: str) -> None:
        fs, p = self._path(src)
        if not fs.rename(p, self._jvm.org.apache.hadoop.fs.Path(dst)):
            raise OSError(f"could not move {src} to {dst}")

    def folders(self, path: str, prefix: str) -> list[str]:
        fs, p = self._path(path)
        found = [status.getPath().getName() for status in fs.listStatus(p) if status.isDirectory()]
        return sorted(name for name in found if name.startswith(prefix))

    def files(self, path: str) -> list[str]:
        """Data files at or below a path, each with its size and time of change."""
        fs, p = self._path(path)
        found, listed = [], fs.listFiles(p, True)
        while listed.hasNext():
            status = listed.next()
            if not status.getPath().getName().startswith(("_", ".")):
                found.append(f"{status.getPath().toString()}|{status.getLen()}|{status.getModificationTime()}")
        return sorted(found)

    def committed_children(self, path: str, prefix: str) -> list[str]:
        fs, p = self._path(path)
        if not fs.exists(p):
            return []
        names = []
        for status in fs.listStatus(p):
            if not status.isDirectory():
                continue
            name = status.getPath().getName()
            marker = self._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if name.startswith(prefix) and fs.exists(marker):
                names.append(name)
        return sorted(names)


@dataclass
class WriteResult:
    layer: str
    table_name: str
    path: str
    rows_written: int | None
    seconds: int
    status: str = "ok"
    error: str | None = None


class TableStore:
    """Tables of one warehouse root, written as immutable committed folders."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = _Fs(spark)

    def table_path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def folders(self, path: str, prefix: str) -> list[str]:
        """Names of the folders directly below ``path`` that begin with ``prefix``."""
        return self._fs.folders(path, prefix)

    def files(self, paths: list[str]) -> list[str]:
        """Data files at or below some paths as ``path|size|time``, to tell whether anything changed."""
        return sorted(file for path in paths for file in self._fs.files(path))

    # -- full refresh -------------------------------------------------------
    def write(self, df: DataFrame, layer: str, name: str,
              check: Callable[[dict], None] | None = None,
              metrics: dict[str, Column] | None = None) -> WriteResult:
        """Replace a table by writing a new committed version.

        Rows (and any ``metrics``, aggregate columns) are computed by an
        observation during the write itself, so the data is scanned once.
        With ``check``, the rows go to a hidden pending folder first and are
        moved into place only if ``check(values)`` returns without raising;
        ``values`` maps "rows" and the metric names to their results. On any
        failure the previous version stays current.
        """
        started = time.monotonic()
        version = f"{VERSION_PREFIX}{new_id()}"
        final = f"{self.table_path(layer, name)}/{version}"
        target = f"{self.table_path(layer, name)}/_pending-{version}" if check else final
        observation = Observation(f"rows_{layer}_{name}_{uuid.uuid4().hex[:6]}")
        exprs = [F.count(F.lit(1)).alias("rows")] + [
            expr.alias(key) for key, expr in (metrics or {}).items()]
        observed = df.observe(observation, *exprs)
        observed.write.mode("errorifexists").parquet(target)
        values = dict(observation.get)
        rows = int(values["rows"])
        if check is not None:
            check(values)
            self._fs.rename(target, final)
        self._register(layer, name, final, df.dtypes)
        return WriteResult(layer, name, final, rows, int(time.monotonic() - started))

    def current_path(self, layer: str, name: str) -> str | None:
        versions = self._fs.committed_children(self.table_path(layer, name), VERSION_PREFIX)
        return f"{self.table_path(layer, name)}/{versions[-1]}" if versions else None

    def exists(self, layer: str, name: str) -> bool:
        return self.current_path(layer, name) is not None

    def read(self, layer: str, name: str) -> DataFrame:
        path = self.current_path(layer, name)
        if path is None:
            raise FileNotFoundError(f"table {layer}.{name} has no committed version")
        return self.spark.read.parquet(path)

    # -- append batches -----------------------------------------------------
    def append_batch(self, df: DataFrame, layer: str, name: str, mark: str, partition_by: str | None = None) -> WriteResult:
        """Append one batch; ``mark`` is stored in the folder name with the rows.

        The mark must sort correctly as text (fixed-width timestamps do) and hold no hyphen.
        """
        started = time.monotonic()
        target = f"{self.table_path(layer, name)}/{BATCH_PREFIX}{mark}-{uuid.uuid4().hex[:8]}"
        observation = Observation(f"rows_{layer}_{name}_{uuid.uuid4().hex[:6]}")
        writer = df.observe(observation, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
        (writer.partitionBy(partition_by) if partition_by else writer).parquet(target)
        rows = int(observation.get["rows"])
        return WriteResult(layer, name, target, rows, int(time.monotonic() - started))

    def _batches(self, layer: str, name: str) -> list[tuple[str, str, int, str]]:
        """First and last mark, level and path of the batches in force, by mark."""
        base = self.table_path(layer, name)
        found = []
        for folder in self._fs.committed_children(base, MERGED_PREFIX):
            level, first, last, _ = folder[len(MERGED_PREFIX):].split("-")
            found.append((first, last, int(level), f"{base}/{folder}"))
        for folder in self._fs.committed_children(base, BATCH_PREFIX):
            mark = folder[len(BATCH_PREFIX):].rsplit("-", 1)[0]
            found.append((mark, mark, 0, f"{base}/{folder}"))
        live, end = [], ""
        for batch in sorted(found, key=lambda b: (b[0], -b[2])):
            if batch[2] == 0 and not (live and live[-1][2] and batch[1] <= end) or batch[2] and batch[1] > end:
                live.append(batch)
                end = max(end, batch[1])
        return live

    def batches(self, layer: str, name: str) -> list[str]:
        return [path for *_, path in self._batches(layer, name)]

    def batch_marks(self, layer: str, name: str) -> list[str]:
        """Greatest mark of each batch in force."""
        return [last for _, last, *_ in self._batches(layer, name)]

    def merge_batches(self, layer: str, name: str, partition_by: str | None = None) -> None:
        """Merge batches so that readers open few folders, however many were appended.

        For tables whose marks only rise. A merged batch comes into force with its commit, in place of
        those it holds; a run that stops before changes nothing. Each row is rewritten once a level.
        """
        while True:
            levels: dict[int, list] = {}
            for batch in self._batches(layer, name):
                levels.setdefault(batch[2], []).append(batch)
            full = [(level, batches) for level, batches in levels.items() if len(batches) >= MERGED_BATCHES]
            if not full:
                return
            level, batches = min(full)
            target = (f"{self.table_path(layer, name)}/{MERGED_PREFIX}{level + 1}-{batches[0][0]}-{batches[-1][1]}-{uuid.uuid4().hex[:8]}")
            writer = self._read_paths([path for *_, path in batches]).write.mode("errorifexists")
            (writer.partitionBy(partition_by) if partition_by else writer).parquet(target)

    def _read_paths(self, paths: list[str], schema=None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reduce(DataFrame.unionByName, [reader.parquet(path) for path in paths])

    def read_batches(self, layer: str, name: str, schema=None) -> DataFrame | None:
        paths = self.batches(layer, name)
        return self._read_paths(paths, schema) if paths else None

    # -- notes --------------------------------------------------------------
    def save_note(self, layer: str, name: str, note: dict) -> None:
        """Store a small record, such as what a table was made from."""
        self.write(self.spark.createDataFrame([(json.dumps(note),)], "note string").coalesce(1), layer, name)

    def note(self, layer: str, name: str) -> dict | None:
        return json.loads(self.read(layer, name).first()["note"]) if self.exists(layer, name) else None

    # -- catalog ------------------------------------------------------------
    def ensure_namespace(self, layer: str) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{layer}` LOCATION '{self.root}/{layer}'")

    def attach(self, layer: str, name: str) -> None:
        """Name the newest committed version of a stored table in the session's catalog."""
        self._register(layer, name, self.current_path(layer, name), self.read(layer, name).dtypes)

    def _register(self, layer: str, name: str, path: str, dtypes: list[tuple[str, str]]) -> None:
        self.ensure_namespace(layer)
        known = self.spark.catalog.tableExists(f"{layer}.{name}")
        if known and self.spark.table(f"{layer}.{name}").dtypes != dtypes:
            self.spark.sql(f"DROP TABLE `{layer}`.`{name}`")  # the entry only: its files lie at a location of their own
            known = False
        if known:
            self.spark.sql(f"ALTER TABLE `{layer}`.`{name}` SET LOCATION '{path}'")
            self.spark.sql(f"REFRESH TABLE `{layer}`.`{name}`")
        else:
            self.spark.sql(
                f"CREATE TABLE `{layer}`.`{name}` USING parquet LOCATION '{path}'")
