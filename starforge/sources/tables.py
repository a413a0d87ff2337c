"""Reading the raw extracts from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge import schemas


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; filters and projections push into the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_bronze(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a raw extract and conform it to its bronze layout (names, order, types)."""
    df = read_table(spark, folder, name)
    schema = schemas.BRONZE[name]
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_landing_lines(spark: SparkSession, folder: str, files: list[str] | None = None) -> DataFrame:
    """Delivered lines, all of them or those in some files."""
    df = spark.read.parquet(*files) if files else read_table(spark, folder, "landing_lines")
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name)
                       for f in schemas.LANDING_LINES.fields])


class SourceTables:
    """The six bronze extracts of one source folder, read lazily."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.BRONZE:
            return read_bronze(self.spark, self.folder, name)
        raise AttributeError(name)

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def landing_lines(self, files: list[str] | None = None) -> DataFrame:
        return read_landing_lines(self.spark, self.folder, files)
