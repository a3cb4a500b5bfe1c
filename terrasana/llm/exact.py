"""Exact deduplication of texts against a digest index that persists between batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasana.session import work_dir


class DigestIndex:
    """The SHA-256 digests of all texts seen so far, in a table bucketed and sorted by digest.

    ``name`` is the table's name in the session's catalog and ``path`` the shared folder of its files. The
    index is opened again under both in a later session. It assumes one writer at a time.
    """

    def __init__(self, spark: SparkSession, name: str, path: str, id_type: str = "bigint", buckets: int | None = None):
        self.spark, self.name, self.path = spark, name, path
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        spark.sql(f"""CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id {id_type}) USING parquet
            CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{path}'""")

    def add(self, docs: DataFrame) -> DataFrame:
        """Add the texts of a batch that the index lacks, and say for each row of the batch which row stays.

        ``docs`` has doc_id and text. Of equal texts within the batch, the row with the largest doc_id stays,
        unless an earlier batch had the text: then its row stays and all of the batch go. Returns doc_id,
        digest, ``keep_id`` (the row that stays) and ``group_size`` (rows of the batch with that text). A null
        text counts as an empty one; a row without doc_id stays only if no other has its text; rows that are
        equal in doc_id too share one verdict; an empty table gives no rows; other columns are ignored.
        """
        path = work_dir(self.spark, "digests")
        docs.select("doc_id", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest")).write.parquet(path)
        rows = self.spark.read.parquet(path)
        groups = rows.groupBy("digest").agg(F.max("doc_id").alias("newest"), F.count("*").alias("group_size"))
        known = self.spark.table(self.name)
        fresh = groups.join(known.hint("merge"), "digest", "left_anti").select("digest", F.col("newest").alias("keep_id"))
        (fresh.repartition(self.buckets, "digest").write.mode("append").format("parquet")
         .bucketBy(self.buckets, "digest").sortBy("digest").option("path", self.path).saveAsTable(self.name))
        # Read as plain files, so that the join below may split a digest that very many rows share.
        index = self.spark.read.schema(known.schema).parquet(self.path)
        verdicts = groups.select("digest", "group_size").join(index, "digest")
        verdict_path = work_dir(self.spark, "digest-verdicts")
        verdicts.write.parquet(verdict_path)
        return rows.join(self.spark.read.parquet(verdict_path), "digest")
