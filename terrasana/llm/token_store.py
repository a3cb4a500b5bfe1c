"""A corpus as token ids in succinct files that answer queries without a full read."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from terrasana.llm.shared_files import open_file, write_whole
from terrasana.llm.wavelet import WaveletFile, wavelet_parts
from terrasana.llm.word_tokens import word_ids

FILE_TOKENS = 8_000_000
FILES = "file string, part int, number int, tokens long"
PLACED = "file string, first long"


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 2) -> list[tuple[str, int]]:
    """Write the ids of every text of ``docs`` (doc_id, text) to ``folder``, in ascending doc_id order.

    Each document's ids end with ``end_id``. Returns the files in order, each with the number of tokens in
    the files before it. Texts that are null or empty have the end id alone; rows without doc_id come first;
    repeated rows are written each; an empty table gives no files. doc_id must be a whole number or text.
    """
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, encoder = TaskContext.get().partitionId(), 0, word_ids(tokenizer_path)
        names: list = []
        streams: list[np.ndarray] = []
        waiting = 0

        def file() -> pa.RecordBatch:
            nonlocal names, streams, waiting, number
            starts = np.cumsum([0, *map(len, streams[:-1])])
            address = write_whole(folder, f"{part:06d}-{number:06d}.wavelet",
                                  wavelet_parts(np.concatenate(streams), names, starts))
            out = pa.RecordBatch.from_pydict({"file": [address], "part": pa.array([part], pa.int32()),
                                              "number": pa.array([number], pa.int32()), "tokens": [waiting]})
            names, streams, waiting, number = [], [], 0, number + 1
            return out

        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                piece = batch.slice(at, 1000)
                names += piece.column(0).to_pylist()
                found = [np.frombuffer(ids + end, "<u4").astype("<u2" if encoder.small else "<u4")
                         for ids in encoder.encode(piece.column(1).to_pylist())]
                streams += found
                waiting += sum(map(len, found))
                if waiting >= FILE_TOKENS:
                    yield file()
        if streams:
            yield file()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = sorted(ordered.mapInArrow(write, FILES).collect(), key=lambda f: (f.part, f.number))
    firsts = np.cumsum([0, *(f.tokens for f in files)]).tolist()
    return [(f.file, first) for f, first in zip(files, firsts)]


def read_token_files(spark: SparkSession, files: list[tuple[str, int]], id_type: str = "long") -> DataFrame:
    """Each document of the files: doc_id, ``start`` (tokens before it in all files), ``n_tokens`` and its
    ``ids`` as little-endian unsigned 32-bit numbers, its end id included."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with open_file(row["file"]) as opened:
                    held = WaveletFile(opened)
                    ids, ends = held.all_tokens(), np.append(held.starts[1:], held.tokens)
                for at in range(0, len(ends), 2000):
                    a, b = held.starts[at:at + 2000], ends[at:at + 2000]
                    raw = ids[a[0]:b[-1]].astype("<u4").tobytes()
                    cut = zip((4 * (a - a[0])).tolist(), (4 * (b - a[0])).tolist())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(held.doc_ids[at:at + 2000], batch_type), pa.array(a + row["first"]),
                         pa.array(b - a), pa.array([raw[i:j] for i, j in cut], pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"])

    batch_type = pa.string() if id_type == "string" else pa.int32() if id_type == "int" else pa.int64()
    placed = spark.createDataFrame(files, PLACED).repartition(max(1, len(files)), "file")
    return placed.mapInArrow(read, f"doc_id {id_type}, start long, n_tokens long, ids binary")
