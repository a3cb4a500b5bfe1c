"""Writing results: Parquet tables, JSON record documents, keyed documents, text.

Every writer writes to a folder that does not exist yet and returns the
written data read back, so the caller continues from the stored copy (the
lineage is cut there) and a half-written folder is never read as a result.
Without an explicit folder, results go to a new folder under the session's
shared checkpoint folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrasana.session import work_dir


def output_path(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """``out_dir/name`` when a folder is given, else a new run folder for ``name``."""
    if out_dir:
        return f"{out_dir.rstrip('/')}/{name}"
    return work_dir(spark, name)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` and return it read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_records(df: DataFrame, path: str) -> DataFrame:
    """Write one JSON record per row (a document of records) and read it back.

    Doubles are written with enough digits to read back as the same value.
    """
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
    return df.sparkSession.read.schema(df.schema).json(path)


def keyed_documents(df: DataFrame, key: str, name: str, order: str,
                    values: list[str]) -> DataFrame:
    """One row per ``key``: a JSON object mapping ``name`` to ``[values...]`` in ``order``.

    The rows of one key are gathered into one document, so this is meant for
    bounded groups (a few selected places per state).
    """
    entry = F.struct(F.col(order).alias("o"), F.col(name).alias("k"),
                     F.array(*[F.col(v).cast("double") for v in values]).alias("v"))
    grouped = df.groupBy(key).agg(F.sort_array(F.collect_list(entry)).alias("e"))
    doc = F.to_json(F.map_from_arrays(F.transform("e", lambda x: x["k"]),
                                      F.transform("e", lambda x: x["v"])))
    return grouped.select(key, doc.alias("doc"))


def write_lines(lines: DataFrame, column: str, path: str) -> DataFrame:
    """Write one text line per row from ``column`` and read the lines back."""
    lines.select(F.col(column).alias("value")).write.mode("errorifexists").text(path)
    return lines.sparkSession.read.text(path)


def write_keyed_documents(docs: DataFrame, key: str, path: str) -> DataFrame:
    """Write ``{key: ..., doc: {...}}`` lines, one per key; returns (key, doc) read back."""
    line = F.format_string('{"%s":%s,"doc":%s}', F.lit(key), F.to_json(F.array(F.col(key))), F.col("doc"))
    # The key is written as a one-element array and unwrapped on read, so any
    # text (quotes, accents) is escaped by Spark's own JSON writer.
    lines = docs.select(line.alias("value"))
    lines.write.mode("errorifexists").text(path)
    return read_keyed_documents(docs.sparkSession, key, path)


def read_keyed_documents(spark: SparkSession, key: str, path: str) -> DataFrame:
    """Read lines written by :func:`write_keyed_documents` as (key, doc) rows."""
    raw = spark.read.text(path)
    parsed = F.from_json("value", T.StructType([
        T.StructField(key, T.ArrayType(T.StringType())),
        T.StructField("doc", T.StringType())]))
    # ``doc`` is kept as its JSON text: read as a string field it keeps key order.
    return raw.select(parsed.alias("r")).select(F.col("r")[key][0].alias(key), F.col("r")["doc"].alias("doc"))


def explode_keyed_documents(docs: DataFrame, key: str, name: str, order: str,
                            values: list[str]) -> DataFrame:
    """Rows back from keyed documents: (key, name, order, values...)."""
    m = F.from_json("doc", T.MapType(T.StringType(), T.ArrayType(T.DoubleType())))
    exploded = docs.select(key, F.posexplode(m).alias("pos", "k", "v"))
    return exploded.select(key, F.col("k").alias(name), (F.col("pos") + 1).cast("int").alias(order),
                           *[F.col("v")[i].alias(v) for i, v in enumerate(values)])
