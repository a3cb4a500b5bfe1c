"""Read the raw Parquet tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from terrasana import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One raw table read with its declared schema (never an inferred one)."""
    return spark.read.schema(schemas.RAW[name]).parquet(table_path(tables_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all cores when the input has fewer read partitions.

    Parquet is split at row groups, so a small table of a few large row groups
    gives fewer read partitions than cores, and per-element work on wide rows
    (a daily series holds about 1,400 values) then runs on only a few of them.
    A round-robin repartition is added only in that case; a large input
    already has many partitions and is read as it is.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def place_records(spark, tables_dir):
    return read_raw(spark, tables_dir, "place_records")


def climate_normals(spark, tables_dir):
    return read_raw(spark, tables_dir, "climate_normals")


def daily_series(spark, tables_dir):
    return read_raw(spark, tables_dir, "daily_series")


def elevation_responses(spark, tables_dir):
    return read_raw(spark, tables_dir, "elevation_responses")


def name_overrides(spark, tables_dir):
    return read_raw(spark, tables_dir, "name_overrides")


class RawTables:
    """The five raw inputs of one folder, read lazily and at most once per plan."""

    def __init__(self, spark: SparkSession, tables_dir: str | None, frames: dict | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self._cache = dict(frames or {})

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict) -> "RawTables":
        """Raw inputs given as DataFrames (for example tables staged by a stream)."""
        return cls(spark, None, frames)

    def _get(self, name):
        if name not in self._cache:
            self._cache[name] = read_raw(self.spark, self.tables_dir, name)
        return self._cache[name]

    @property
    def place_records(self) -> DataFrame:
        return self._get("place_records")

    @property
    def climate_normals(self) -> DataFrame:
        return self._get("climate_normals")

    @property
    def daily_series(self) -> DataFrame:
        if "daily_series" not in self._cache:
            self._cache["daily_series"] = spread(read_raw(self.spark, self.tables_dir, "daily_series"))
        return self._cache["daily_series"]

    @property
    def elevation_responses(self) -> DataFrame:
        return self._get("elevation_responses")

    @property
    def name_overrides(self) -> DataFrame:
        return self._get("name_overrides")
