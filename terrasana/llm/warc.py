"""Web archives in WARC files with an index of their records, written and read in parallel."""

import gzip
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrasana.llm.shared_files import open_file, write_whole

REVISIT_BYTES = 1000  # equal payloads below this size are all stored
FILE_BYTES = 64_000_000
GAP_BYTES, READ_BYTES = 1 << 16, 1 << 24
INDEX = "file string, offset long, length long, url string, digest string, page_id {id}"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(page_id, url: str | None, payload: bytes, digest: str, original) -> bytes:
    """One record as a gzip member: a response, or a revisit of the page ``original`` without its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if original is not None else http + payload
    target = (url or "").replace("\r", "%0D").replace("\n", "%0A")
    head = [b"WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}".encode(),
            f"WARC-Record-ID: <urn:page:{page_id}>".encode(), f"WARC-Target-URI: {target}".encode(),
            f"WARC-Payload-Digest: sha1:{digest}".encode(), b"Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(block)}".encode()]
    if original is not None:
        head += [f"WARC-Refers-To: <urn:page:{original}>".encode(), f"WARC-Profile: {IDENTICAL}".encode()]
    return gzip.compress(b"\r\n".join(head) + b"\r\n\r\n" + block + b"\r\n\r\n", 1, mtime=0)


def parsed(raw: bytes) -> dict:
    """The headers of one record and its payload (None for a revisit), with the payload's size and digest."""
    head, _, block = gzip.decompress(raw).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    kind, number = fields["WARC-Type"], lambda name: fields[name][len("<urn:page:"):-1]
    if kind == "revisit":
        return {"record_type": kind, "page_id": number("WARC-Record-ID"), "refers_to": number("WARC-Refers-To"),
                "payload": None, "payload_bytes": size, "payload_digest": fields["WARC-Payload-Digest"][5:]}
    return {"record_type": kind, "page_id": number("WARC-Record-ID"), "refers_to": None, "payload": payload,
            "payload_bytes": len(payload), "payload_digest": hashlib.sha1(payload).hexdigest()}


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html) to WARC files in ``folder``; returns the index.

    Of payloads that are equal and have at least 1000 bytes, the one with the largest page_id is stored and the
    others are revisits that refer to it. The index has the file, offset, length, URL and payload digest of each
    record and is stored in ``folder``/index. Null html is an empty payload and a null URL an empty one; rows of
    one page_id and payload are stored each; an empty table gives an empty index; other columns are ignored.
    """
    spark, kind = pages.sparkSession, pages.schema["page_id"].dataType
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    kept = (rows.filter(F.octet_length("payload") >= REVISIT_BYTES).groupBy("digest")
            .agg(F.max("page_id").alias("kept_id"), F.count("*").alias("copies")).filter("copies > 1").drop("copies"))
    rows = rows.join(kept, "digest", "left").select(
        "page_id", "url", "payload", "digest", F.expr("if(page_id = kept_id, null, kept_id)").alias("original"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, offset, records, found = TaskContext.get().partitionId(), 0, 0, [], []

        def file() -> pa.RecordBatch:
            nonlocal number, offset, records, found
            address = write_whole(folder, f"{part:06d}-{number:06d}.warc.gz", records)
            out = pa.RecordBatch.from_arrays(
                [pa.array([address] * len(found)), *[pa.array(x, t) for x, t in zip(zip(*found), types)]],
                ["file", "offset", "length", "url", "digest", "page_id"])
            number, offset, records, found = number + 1, 0, [], []
            return out

        types: list = []
        for batch in batches:
            types = [pa.int64(), pa.int64(), pa.string(), pa.string(), batch.schema.field(0).type]
            for at in range(0, batch.num_rows, 200):
                for row in batch.slice(at, 200).to_pylist():
                    made = record(row["page_id"], row["url"], row["payload"], row["digest"], row["original"])
                    records.append(made)
                    found.append((offset, len(made), row["url"], row["digest"], row["page_id"]))
                    offset += len(made)
                if offset >= FILE_BYTES:
                    yield file()
        if records:
            yield file()

    rows.mapInArrow(write, INDEX.format(id=kind.simpleString())).write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def read_records(index: DataFrame) -> DataFrame:
    """Read the records that the rows of ``index`` select: page_id, record_type, refers_to, payload, its size and digest.

    The rows are sorted by file and offset, and reads of near ranges are joined into one. There are as many tasks as
    files, however short the index is.
    """
    kind = index.schema["page_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files = batch.column(0).to_pylist()
            starts = batch.column(1).to_numpy()
            ends = starts + batch.column(2).to_numpy()
            first = 0
            while first < len(files):
                last = first
                while (last + 1 < len(files) and files[last + 1] == files[first] and starts[last + 1] - ends[last] <= GAP_BYTES
                       and ends[last + 1] - starts[first] <= READ_BYTES):
                    last += 1
                with open_file(files[first]) as opened:
                    opened.seek(int(starts[first]))
                    raw = opened.read(int(ends[last] - starts[first]))
                cuts = np.stack([starts[first:last + 1], ends[first:last + 1]], 1) - starts[first]
                rows = [parsed(raw[a:b]) for a, b in cuts.tolist()]
                yield pa.RecordBatch.from_pydict({
                    name: pa.array([r[name] for r in rows], t) for name, t in
                    (("page_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
                     ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()))})
                first = last + 1

    files = index.select(F.count_distinct("file")).first()[0]
    ordered = index.select("file", "offset", "length").repartitionByRange(max(1, files), "file", "offset").sortWithinPartitions("file", "offset")
    records = ordered.mapInArrow(read, "page_id string, record_type string, refers_to string, payload binary, "
                                       "payload_bytes long, payload_digest string")
    number = lambda name: F.expr(f"CAST(nullif({name}, 'None') AS {kind})")
    return records.withColumns({"page_id": number("page_id"), "refers_to": number("refers_to")})
