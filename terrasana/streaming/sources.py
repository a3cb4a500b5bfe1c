"""Raw tables as streaming sources."""

from pyspark.sql import DataFrame, SparkSession

from terrasana import schemas


def raw_stream(spark: SparkSession, tables_dir: str, name: str,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of raw table ``name`` under ``tables_dir``.

    A table is either a folder of files (new files arrive in it) or a single
    ``<name>.parquet`` file; the file source needs a folder, so a single file
    is read through its parent folder with a file-name filter. The schema is
    the declared one, never inferred.
    """
    reader = spark.readStream.schema(schemas.RAW[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    if is_file(spark, path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
    return reader.parquet(path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file in whatever store Spark reads it from."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = found.getFileSystem(spark._jsc.hadoopConfiguration())
    return store.exists(found) and store.getFileStatus(found).isFile()
