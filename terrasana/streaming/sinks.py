"""Micro-batch sinks that store only what changed and merge it into a versioned table once per run."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrasana.operators.latest import latest_per_key
from terrasana.sources.store import TableStore


class UpdateSink:
    """``foreachBatch`` sink for a stream of updated rows, of which a key's last one counts.

    Each micro-batch is appended to a folder of its own. A replayed micro-batch adds the same rows again, which
    the merge takes as one. With ``keep``, rows whose ``keep`` column is false delete their key; the column is
    not stored in the table.
    """

    def __init__(self, store: TableStore, table: str, keys: Sequence[str], schema: T.StructType, keep: str | None = None):
        self.store, self.table, self.keys, self.schema, self.keep = store, table, list(keys), schema, keep
        self.path = f"{store.root}/{table}_updates"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{self.path}/batch={batch_id}")

    def _updates(self) -> DataFrame:
        """All stored updates with the number of their micro-batch; none before the first micro-batch."""
        schema = T.StructType([*self.schema.fields, T.StructField("batch", T.LongType())])
        try:
            return self.store.spark.read.schema(schema).parquet(self.path)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.store.spark.createDataFrame([], schema)

    def merge(self) -> DataFrame:
        """Commit the table with all updates since its last merge, and return it."""
        table, merged = self.store.read(self.table), int(self.store.latest_label(self.table) or -1)
        updates = self._updates().where(F.col("batch") > merged)
        last = updates.agg(F.max("batch")).first()[0]
        if last is None and table is not None:
            return table
        if table is not None:
            held = table.withColumn("batch", F.lit(merged).cast("long"))
            updates = updates.unionByName(held.withColumn(self.keep, F.lit(True)) if self.keep else held)
        rows = latest_per_key(updates, self.keys, ["batch"], self.schema.names[len(self.keys):])
        if self.keep:
            rows = rows.where(self.keep).drop(self.keep)
        return self.store.commit(self.table, rows, str(-1 if last is None else last))
