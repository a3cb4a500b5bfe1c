"""Byte-level byte-pair encoding of whole texts, and decoding.

A text is first cut into units by a pattern and each unit is encoded by itself.
A long text is dealt as overlapping chunks, which different tasks cut into units. A
chunk that starts inside a unit finds wrong units at first, but soon both chunks end a
unit at the same place, and from there on they agree; the chunks are joined at that
place. Each chunk encodes its own units, and what lies beyond the joints is left out.
"""

import base64
import posixpath
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK, OVERLAP = 1 << 16, 1 << 10
CACHED_UNITS = 250_000
# The split pattern that belongs to the published rank files.
UNIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class UnitIds(dict):
    """The ids of units, as bytes of little-endian unsigned 32-bit numbers; new units are encoded when asked for."""

    def __init__(self, path: str, pattern: str):
        import regex
        import tiktoken
        from pyarrow import fs

        store, at = fs.FileSystem.from_uri(path)
        with store.open_input_file(at) as lines:
            pairs = [line.split() for line in lines.read().splitlines() if line]
        ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        super().__init__()
        self.encoding = tiktoken.Encoding(posixpath.basename(path), pat_str=pattern, mergeable_ranks=ranks,
                                          special_tokens={})
        self.pattern = regex.compile(pattern)
        self.token_bytes = {i: token for token, i in ranks.items()}

    def __missing__(self, unit: str) -> bytes:
        found = self[unit] = np.array(self.encoding.encode_ordinary(unit), "<u4").tobytes()
        return found

    def encode(self, text: str) -> bytes:
        if len(self) > CACHED_UNITS:
            self.clear()
        return b"".join([self[u] for u in self.pattern.findall(text)])

    def encode_chunk(self, text: str, chunk: int, last: bool) -> tuple[list[int], list[int], bytes]:
        """The ids of a chunk's units, with the places where it may be joined and how many ids come before each.

        The last few units are left out unless the text ends there, as what follows could change them.
        """
        units = self.pattern.findall(text)
        units = units if last else units[:-3]
        ids = [self[u] for u in units]
        ends, before = np.cumsum([len(u) for u in units], dtype=int), np.cumsum([len(i) // 4 for i in ids], dtype=int)
        shared = (ends <= len(text) - chunk) | (ends > chunk)
        return ends[shared].tolist(), before[shared].tolist(), b"".join(ids)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def unit_ids(path: str, pattern: str) -> UnitIds:
    """One store of unit ids for each rank file and Python worker."""
    return UnitIds(path, pattern)


def joined(chunks: list[dict], chunk: int) -> bytes | None:
    """The ids of a text from those of its chunks in order, or None if two chunks share no end of a unit."""
    found, first = [], 0
    for this, following in zip(chunks, chunks[1:]):
        theirs = dict(zip(following["ends"], following["before"]))
        joint = next(((n, theirs[end - chunk]) for end, n in zip(this["ends"], this["before"]) if end - chunk in theirs), None)
        if joint is None:
            return None
        found.append(this["ids"][4 * first:4 * joint[0]])
        first = joint[1]
    return b"".join([*found, chunks[-1]["ids"][4 * first:]])


def encode_long_texts(texts: DataFrame, ranks_path: str, pattern: str, chunk: int, overlap: int) -> DataFrame:
    """The ids of each of the different ``texts`` (digest, text), whose chunks are encoded by different tasks.

    Where a unit is longer than the overlap, one task encodes the whole text.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for digest, text in zip(*(column.to_pylist() for column in batch.columns)):
                for number, start in enumerate(range(0, max(1, len(text) - overlap), chunk)):
                    yield pa.RecordBatch.from_pydict({
                        "digest": [digest], "number": pa.array([number], pa.int32()),
                        "last": [start + chunk + overlap >= len(text)], "text": [text[start:start + chunk + overlap]]})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = unit_ids(ranks_path, pattern)
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                part = batch.slice(at, 100)
                rows = [encoder.encode_chunk(text, chunk, last)
                        for last, text in zip(part["last"].to_pylist(), part["text"].to_pylist())]
                ends, before, ids = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(ends, pa.list_(pa.int32())), pa.array(before, pa.list_(pa.int32())),
                     pa.array(ids, pa.binary())], [*part.schema.names, "ends", "before", "ids"])

    def stitch(chunks: pa.Table) -> pa.Table:
        rows = chunks.sort_by("number").to_pylist()
        ids = joined(rows, chunk)
        if ids is None:
            text = "".join([*(row["text"][:chunk] for row in rows[:-1]), rows[-1]["text"]])
            ids = unit_ids(ranks_path, pattern).encode(text)
        return pa.table({"digest": [rows[0]["digest"]], "ids": pa.array([ids], pa.binary())})

    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = texts.mapInArrow(deal, "digest string, number int, last boolean, text string").repartition(tasks, "digest", "number")
    encoded = dealt.mapInArrow(encode, "digest string, number int, last boolean, text string, ends array<int>, "
                                       "before array<int>, ids binary")
    return encoded.groupBy("digest").applyInArrow(stitch, "digest string, ids binary")


def encode_texts(docs: DataFrame, ranks_path: str, pattern: str = UNIT_PATTERN, chunk: int = CHUNK,
                 overlap: int = OVERLAP) -> DataFrame:
    """The ids of every whole text of ``docs`` (doc_id, text): doc_id, ``ids`` (little-endian unsigned 32-bit).

    Texts of more than one ``chunk`` (in characters) are dealt over several tasks, equal ones once. No text is
    read as a special token. Null and empty texts have no ids; repeated rows are encoded each; an empty table
    gives no rows; other columns are ignored.
    """
    if not 0 < overlap < chunk:
        raise ValueError("the overlap must be shorter than a chunk")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                ids = [unit_ids(ranks_path, pattern).encode(text or "") for text in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    docs = docs.select("doc_id", "text")
    is_long = F.coalesce(F.char_length("text") > chunk + overlap, F.lit(False))
    short = docs.filter(~is_long).mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary")
    long = docs.filter(is_long).withColumn("digest", F.sha2("text", 256))
    ids = encode_long_texts(long.select("digest", "text").dropDuplicates(["digest"]), ranks_path, pattern, chunk, overlap)
    return short.union(long.select("doc_id", "digest").join(ids, "digest").select("doc_id", "ids"))


def decode_ids(encoded: DataFrame, ranks_path: str, pattern: str = UNIT_PATTERN) -> DataFrame:
    """The bytes that the ``ids`` of ``encoded`` (doc_id, ids) stand for: doc_id, ids, ``decoded``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                decoded = [unit_ids(ranks_path, pattern).decode(ids or b"") for ids in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(decoded, pa.binary())],
                                                 ["doc_id", "ids", "decoded"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, ids binary, decoded binary")
