"""Raw JSON snapshots: saved responses that later runs replay instead of fetching."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrasana.functions import is_json

REJECTED = "file string, line string, reason string"


def write_json_snapshot(df: DataFrame, path: str) -> None:
    """Save rows as JSON lines (one record per line, nulls kept)."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


def split_json_snapshot(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """The records of a JSON-lines snapshot, and the lines that aren't records of ``schema``.

    Each line is in exactly one of the two. A rejected one comes with its file and a reason: ``empty``, ``not JSON``
    (also if it is cut off or followed by other text), ``not an object``, or ``wrong type`` if a value doesn't fit
    its field. Keys that ``schema`` lacks are ignored. A missing snapshot gives two empty frames.
    """
    try:
        lines = spark.read.option("ignoreCorruptFiles", "true").text(path).select("value", F.col("_metadata.file_path").alias("file"))
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema), spark.createDataFrame([], REJECTED)
    with_damage = T.StructType([*schema.fields, T.StructField("_damaged", T.StringType())])
    record = F.from_json("value", with_damage, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_damaged"})
    reason = (F.when(F.trim("value") == "", "empty")
              .when(~F.coalesce(is_json("value"), F.lit(False)), "not JSON")
              .when(~F.ltrim("value").startswith("{"), "not an object")
              .when(F.col("record._damaged").isNotNull(), "wrong type"))
    judged = lines.withColumn("record", record).withColumn("reason", reason)
    good = judged.where("reason IS NULL").select(*[F.col("record")[f].alias(f) for f in schema.names])
    return good, judged.where("reason IS NOT NULL").select("file", F.col("value").alias("line"), "reason")


def read_json_snapshot(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The records of a snapshot that survive; a missing or wholly damaged one gives an empty result of ``schema``."""
    return split_json_snapshot(spark, path, schema)[0]
