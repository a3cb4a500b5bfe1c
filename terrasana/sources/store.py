"""Versioned tables on Parquet: whole-table commits, upserts by new versions.

Parquet files cannot be updated in place and a table cannot be overwritten
while it is being read. Every load therefore writes the complete new table to
a new version folder and then appends one row to the table's commit log. A
reader takes the highest logged version, so a version whose write failed part
way is never seen, and a retried write of the same version replaces the
half-written folder. The store assumes one writer per table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOG_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("label", T.StringType()),
    T.StructField("rows", T.LongType()),
])


class TableStore:
    """Tables under one root folder, each a series of committed versions."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = schemas or {}
        self.rows = {}
        self._latest = {}

    def _log_path(self, name: str) -> str:
        return f"{self.root}/{name}/_commits"

    def version_path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/v{version:08d}"

    def _log(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.schema(_LOG_SCHEMA).parquet(self._log_path(name))
        except Exception as e:  # a table without any commit has no log folder yet
            if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
                return None
            raise

    def latest_version(self, name: str) -> int | None:
        """Highest committed version; remembered after this store's own commits."""
        if name in self._latest:
            return self._latest[name]
        log = self._log(name)
        if log is None:
            return None
        return log.agg(F.max("version")).first()[0]

    def latest_label(self, name: str) -> str | None:
        """The label of the highest committed version."""
        log = self._log(name)
        return None if log is None else log.agg(F.max_by("label", "version")).first()[0]

    def has_commit(self, name: str, label: str) -> bool:
        """Whether a table has a commit under ``label``, so a replayed batch can see that it is done."""
        log = self._log(name)
        return log is not None and not log.where(F.col("label") == label).isEmpty()

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame | None:
        """The latest committed version, or None when the table has none.

        ``schema`` reads other columns of the table's files than its usual ones.
        """
        v = self.latest_version(name)
        if v is None:
            return None
        reader = self.spark.read
        if schema or name in self.schemas:
            reader = reader.schema(schema or self.schemas[name])
        return reader.parquet(self.version_path(name, v))

    def read_or_empty(self, name: str) -> DataFrame:
        df = self.read(name)
        if df is None:
            return self.spark.createDataFrame([], self.schemas[name])
        return df

    def commit(self, name: str, df: DataFrame, label: str = "") -> DataFrame:
        """Write ``df`` as the next version of ``name`` and return it read back."""
        current = self.latest_version(name) or 0
        version = current + 1
        path = self.version_path(name, version)
        df.write.mode("overwrite").parquet(path)
        written = self.spark.read.parquet(path)
        if name in self.schemas:
            written = self.spark.read.schema(self.schemas[name]).parquet(path)
        rows = written.count()
        self.rows[name] = rows
        entry = self.spark.createDataFrame([(version, label, rows)], _LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self._log_path(name))
        self._latest[name] = version
        return written
