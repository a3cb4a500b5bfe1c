"""Saved pages of the health service as a Spark data source that is asked with a population threshold.

The service is asked for places above a population. A filter on ``population`` reaches this source in the same way:
places that don't meet it are dropped while a page is read and never become rows of Spark. A filter on
``extract_threshold`` leaves the other extracts' files unopened. Any other filter stays with Spark.
"""

import json
import re
from collections.abc import Iterator

import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    Filter,
    GreaterThan,
    GreaterThanOrEqual,
    InputPartition,
    LessThan,
    LessThanOrEqual,
)

from terrasana.functions import is_json
from terrasana.session import work_dir
from terrasana.sources.outputs import write_table

FIELDS = ["stateabbr", "placename", "placefips", "depression_crudeprev", "mhlth_crudeprev", "sleep_crudeprev", "lpa_crudeprev"]
COMPARED = {EqualTo: "__eq__", GreaterThan: "__gt__", GreaterThanOrEqual: "__ge__", LessThan: "__lt__", LessThanOrEqual: "__le__"}
WHOLE = re.compile(" *([+-]?[0-9]+) *")


def save_pages(pages: DataFrame, path: str) -> None:
    """Save the last readable answer for each page, in one folder per extract."""
    readable = pages.where((F.col("http_status") == 200) & is_json("body") & F.ltrim("body").startswith("["))
    last = readable.groupBy("extract_threshold", "page_no").agg(F.max_by("body", "response_id").alias("body"))
    last.write.partitionBy("extract_threshold").parquet(path)


def ask_extracts(spark: SparkSession, path: str, wanted: Column) -> DataFrame:
    """The places that meet ``wanted`` on the pages saved in ``path``, a folder that every executor can open.

    Spark keeps pushed filters with the source they were pushed to, so a second query on the same source would get
    the first one's rows. Each call therefore reads from a source of its own and returns a stored table.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(SavedExtracts)
    return write_table(spark.read.format("saved_extracts").load(path).where(wanted), work_dir(spark, "asked-places"))


class SavedExtracts(DataSource):
    """``spark.read.format("saved_extracts").load(folder)`` for a folder written by :func:`save_pages`."""

    @classmethod
    def name(cls) -> str:
        return "saved_extracts"

    def schema(self) -> str:
        return "extract_threshold int, page_no long, population long, " + ", ".join(f"{f} string" for f in FIELDS)

    def reader(self, schema) -> DataSourceReader:
        return ExtractReader(self.options["path"])


class ExtractReader(DataSourceReader):
    def __init__(self, path: str):
        self.path = path
        self.wanted: dict[str, list[tuple[str, int]]] = {"population": [], "extract_threshold": []}

    def meets(self, column: str, value: int | None) -> bool:
        """Whether a value passes all filters on its column; a missing one passes none."""
        return all(value is not None and getattr(value, test)(bound) for test, bound in self.wanted[column])

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            column = f.attribute[0] if type(f) in COMPARED and len(f.attribute) == 1 else None
            if column in self.wanted and isinstance(f.value, int):
                self.wanted[column].append((COMPARED[type(f)], f.value))
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        """One for each file of the extracts that are asked for."""
        store, folder = fs.FileSystem.from_uri(re.sub("^file:/+", "/", self.path))
        files = store.get_file_info(fs.FileSelector(folder, recursive=True))
        found = [(int(m[1]), f.path) for f in files if (m := re.search(r"extract_threshold=(\d+)/[^/_.][^/]*\.parquet$", f.path))]
        return [InputPartition(f) for f in sorted(found) if self.meets("extract_threshold", f[0])]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        if partition is None:  # no extract is asked for
            return
        threshold, file = partition.value
        store, _ = fs.FileSystem.from_uri(re.sub("^file:/+", "/", self.path))
        with store.open_input_file(file) as opened:
            for batch in pq.ParquetFile(opened).iter_batches(1000, columns=["page_no", "body"]):
                for page_no, body in zip(*[column.to_pylist() for column in batch.columns]):
                    for place in json.loads(body):
                        if not place:
                            continue
                        number = WHOLE.fullmatch(place.get("totalpopulation") or "")
                        population = int(number[1]) if number else None
                        if self.meets("population", population):
                            yield (threshold, page_no, population, *[place.get(f) for f in FIELDS])
