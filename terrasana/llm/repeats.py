"""Removal of passages that an earlier document has, found by naming suffixes to a fixed depth.

Two places of the corpus hold the same passage if their suffixes agree in the first
``WIDTH`` bytes. Suffixes that agree to some depth form a bucket, which has a 64-bit hash
as its name. A suffix's first bucket is named by its first 8 bytes. The name of a deeper
bucket, of twice the depth or less, is a hash of two names: that of the suffix's own
bucket and that of the suffix which starts some bytes later:

    bucket_16[p] = (bucket_8[p], bucket_8[p + 8])      bucket_24[p] = (bucket_16[p], bucket_8[p + 16])
    bucket_32[p] = (bucket_16[p], bucket_16[p + 16])   bucket_50[p] = (bucket_32[p], bucket_32[p + 18])

Suffixes are not sorted for this: ranks from a sort would hold in one task only, whereas
tasks that never meet give one bucket the same name. Only finished names are sorted, to
find equal ones. Different passages could share a name, which is very unlikely.

Comparing every suffix of the corpus would move many times its size. So each
stretch of passages is first compared by one anchor: of all passages' 24-byte strings
the one with the least hash. Equal passages have equal anchors. The documents are dealt
into chunks by ascending doc_id, and then:

1. Each chunk sends the bucket of each anchor once, with the bucket of the whole stretch
   around it. Anchors that only one chunk has are settled there. Of equal stretches the
   earliest chunk keeps its own and the others lose theirs.
2. Where different stretches around one anchor are left, their chunks send the depth-50
   buckets of the passages themselves, each once.
3. Each chunk removes what an earlier chunk or an earlier document of its own has.

A chunk sends any bucket at most once, however often a passage occurs, so that even a
passage in every document gives no large group.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrasana.operators.ordered import total_before

WIDTH, ANCHOR = 50, 24
CHUNK_BYTES = 2_000_000
MOST_CHUNKS = 4_000_000
HERE, GONE, DIFFERS = 0, 1, 2
SENT = "bucket int, chunk int, names binary, stretches binary"
SETTLED = "chunk int, step int, bucket int, codes binary"


def mixed(a: np.ndarray, b: np.ndarray | int = 0, later: int = 0) -> np.ndarray:
    """A 64-bit name for each pair of names, where the second lies ``later`` places on and is 0 beyond the end."""
    x = a * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(32)
    if later:
        x[:-later] += b[later:]
    else:
        x += b
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    return x


class Suffixes:
    """The buckets of one chunk's suffixes and the stretches of passages that share an anchor."""

    def __init__(self, texts: list[bytes], documents: np.ndarray):
        """``documents`` numbers the texts by ascending doc_id; equal ids have one number."""
        sizes = np.array([len(t) for t in texts], dtype=np.int64)
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes
        size = int(self.ends[-1]) if len(texts) else 0
        raw = b"".join(texts) + bytes(16)
        first = np.empty(size + 8, "<u8")
        for shift in range(8):
            part = np.frombuffer(raw, "<u8", (size + 8 - shift) // 8, shift)
            first[shift::8][:len(part)] = part
        # Each of these arrays has eight times the size of the texts, so none is kept longer than it is needed.
        bucket_8 = mixed(first[:size])
        del first
        bucket_16 = mixed(bucket_8, bucket_8, 8)
        bucket_24 = mixed(bucket_16, bucket_8, 16)
        del bucket_8
        bucket_32 = mixed(bucket_16, bucket_16, 16)
        del bucket_16
        self.passages = mixed(bucket_32, bucket_32, WIDTH - 32)
        del bucket_32

        # The anchor of each passage: the least of its strings' hashes, the leftmost of equals.
        least = bucket_24 & np.uint64(0xFFFFFFFF00000000)
        least |= np.arange(size, dtype=np.uint64)
        choices, reach = WIDTH - ANCHOR + 1, 1
        while 2 * reach <= choices:
            np.minimum(least[:-reach], least[reach:], out=least[:-reach])
            reach *= 2
        rest = choices - reach
        if rest and size > rest:
            np.minimum(least[:-rest], least[rest:], out=least[:-rest])
        least &= np.uint64(0xFFFFFFFF)
        # The last places of a document start no passage, so they part its stretches from those of the next one.
        whole = np.zeros(size + 1, np.int8)
        long = sizes >= WIDTH
        whole[self.starts[long]] = 1
        whole[self.ends[long] - WIDTH + 1] = -1
        whole = np.cumsum(whole, dtype=np.int8)[:size].astype(bool)
        same = whole[1:] & whole[:-1] & (least[1:] == least[:-1])  # one stretch has this place and the next
        self.first = np.flatnonzero(whole & ~np.append(False, same)[:size])  # of each stretch, the first passage,
        self.last = np.flatnonzero(whole & ~np.append(same, False)[:size])   # the last one
        self.document = documents[np.searchsorted(self.ends, self.first, side="right")]
        anchor = least[self.first].astype(np.int64)
        del least
        self.anchor = mixed(bucket_24[anchor])  # and its anchor's bucket, named anew as least hashes are uneven
        shape = ((self.last - self.first) << 8 | anchor - self.first).astype(np.uint64)
        self.stretch = mixed(mixed(self.passages[self.first], self.passages[self.last]), shape)

    def anchors_once(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each anchor's bucket once, ascending; the stretch around it (0 if stretches differ); each stretch's index there."""
        names, index = np.unique(self.anchor, return_inverse=True)
        low, high = np.full(len(names), np.iinfo(np.uint64).max, np.uint64), np.zeros(len(names), np.uint64)
        np.minimum.at(low, index, self.stretch)
        np.maximum.at(high, index, self.stretch)
        return names, np.where(low == high, low, 0), index

    def passages_of(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of all passages in the chosen stretches, and the number of each one's document."""
        sizes = (self.last - self.first + 1)[chosen]
        places = np.arange(sizes.sum()) + np.repeat(self.first[chosen] - np.cumsum(sizes) + sizes, sizes)
        return places, np.repeat(self.document[chosen], sizes)


def dealt(names: np.ndarray, stretches: np.ndarray, chunk: int, buckets: int) -> pa.RecordBatch:
    """Rows that take ascending names to the tasks that compare them; 4 further bytes tell a task's names apart."""
    high = names >> np.uint64(32)
    bucket = (high * np.uint64(buckets)) >> np.uint64(32)
    edges = np.flatnonzero(np.diff(bucket, prepend=np.uint64(buckets)))
    short = (names >> np.uint64(8)).astype("<u4") if len(stretches) else names
    cuts = list(zip(edges.tolist(), [*edges[1:].tolist(), len(names)]))
    return pa.RecordBatch.from_arrays([
        pa.array(bucket[edges].astype(np.int32)), pa.array(np.full(len(edges), chunk, np.int32)),
        pa.array([short[a:b].tobytes() for a, b in cuts], pa.binary()),
        pa.array([stretches[a:b].tobytes() for a, b in cuts], pa.binary()),
    ], ["bucket", "chunk", "names", "stretches"])


def compared(step: int, sent: pa.Table) -> pa.Table:
    """For each chunk's names, in their order: is the name settled there, gone to an earlier chunk, or in dispute?"""
    sent = sent.sort_by("chunk")
    kind = "<u4" if step == 1 else "<u8"
    lists = [np.frombuffer(x, kind) for x in sent["names"].to_pylist()]
    names = np.concatenate(lists)
    stretches = np.frombuffer(b"".join(sent["stretches"].to_pylist()), "<u8")
    # Equal names, and stretches within a name, stay in the order of their chunks.
    order = np.lexsort((stretches, names)) if step == 1 else np.argsort(names, kind="stable")
    first_of_name = np.append(True, np.diff(names[order]) != 0)[:len(names)]
    if step == 1:
        stretches = stretches[order]
        first = first_of_name | np.append(True, np.diff(stretches) != 0) | (stretches == 0)
        edges = np.flatnonzero(first_of_name)
        forms = np.repeat(np.add.reduceat(first, edges, dtype=np.int64), np.diff(np.append(edges, len(names))))
        codes = np.where(first, np.where(forms > 1, DIFFERS, HERE), GONE).astype(np.uint8)
    else:
        codes = np.where(first_of_name, HERE, GONE).astype(np.uint8)
    placed = np.empty_like(codes)
    placed[order] = codes
    cuts = np.cumsum([0, *map(len, lists)]).tolist()
    return pa.table({"chunk": sent["chunk"], "step": pa.array(np.full(len(lists), step, np.int32)), "bucket": sent["bucket"],
                     "codes": pa.array([placed[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())})


def loaded(docs: pa.Table) -> tuple[pa.Table, list[bytes], Suffixes]:
    """A chunk's rows by ascending doc_id, their texts and suffixes."""
    docs = docs.sort_by("doc_id")
    texts = docs["text"].to_pylist()
    _, documents = np.unique(docs["doc_id"].to_numpy(), return_inverse=True)
    return docs, texts, Suffixes(texts, documents)


def settled(codes: pa.Table, step: int) -> np.ndarray:
    """The codes of one step in the order of the names that the chunk sent."""
    rows = codes.filter(pa.compute.equal(codes["step"], step)).sort_by("bucket")
    return np.frombuffer(b"".join(rows["codes"].to_pylist()), np.uint8)


def send_anchors(buckets: int, docs: pa.Table) -> pa.Table:
    _, _, suffixes = loaded(docs)
    names, stretches, _ = suffixes.anchors_once()
    return pa.Table.from_batches([dealt(names, stretches, docs["chunk"][0].as_py(), buckets)])


def disputed(suffixes: Suffixes, codes: np.ndarray) -> np.ndarray:
    """The passages, each once, of stretches that other chunks have in another form."""
    _, _, index = suffixes.anchors_once()
    places, _ = suffixes.passages_of(np.flatnonzero(codes[index] == DIFFERS))
    return np.unique(suffixes.passages[places])


def send_passages(buckets: int, docs: pa.Table, codes: pa.Table) -> pa.Table:
    if not len(docs):
        return pa.Table.from_batches([], dealt(np.empty(0, np.uint64), np.empty(0, np.uint64), 0, 1).schema)
    _, _, suffixes = loaded(docs)
    names = disputed(suffixes, settled(codes, 1))
    return pa.Table.from_batches([dealt(names, np.empty(0, np.uint64), docs["chunk"][0].as_py(), buckets)])


def repeated_passages(suffixes: Suffixes, codes: pa.Table) -> np.ndarray:
    """The places of all passages that also start in an earlier document."""
    code = settled(codes, 1)
    names, _, index = suffixes.anchors_once()
    code_of = code[index]
    gone, _ = suffixes.passages_of(np.flatnonzero(code_of == GONE))
    # Anchors of several documents here: the earliest document that has a passage keeps it.
    low, high = np.full(len(names), np.iinfo(np.int64).max), np.full(len(names), -1)
    np.minimum.at(low, index, suffixes.document)
    np.maximum.at(high, index, suffixes.document)
    open_here = np.flatnonzero((code_of == DIFFERS) | ((code_of == HERE) & (low < high)[index]))
    places, document = suffixes.passages_of(open_here)
    passage, which = np.unique(suffixes.passages[places], return_inverse=True)
    earliest = np.full(len(passage), np.iinfo(np.int64).max)
    np.minimum.at(earliest, which, document)
    repeats = document > earliest[which]
    names = disputed(suffixes, code)
    if len(names):
        earlier = names[settled(codes, 2) == GONE]
        repeats |= np.isin(passage, earlier)[which]
    return np.concatenate([gone, places[repeats]])


def without_repeats(docs: pa.Table, codes: pa.Table) -> pa.Table:
    docs, texts, suffixes = loaded(docs)
    places = repeated_passages(suffixes, codes)
    size = int(suffixes.ends[-1]) if texts else 0
    depth = np.bincount(places, minlength=size + 1)[:size + 1] - np.bincount(places + WIDTH, minlength=size + 1)[:size + 1]
    covered = np.cumsum(depth) > 0
    kept, spans = [], []
    for text, start, end in zip(texts, suffixes.starts.tolist(), suffixes.ends.tolist()):
        flags = covered[start:end]
        if not flags.any():
            kept.append(text)
            spans.append([])
            continue
        edges = np.flatnonzero(np.diff(flags, prepend=False, append=False)).reshape(-1, 2)
        kept.append(np.frombuffer(text, np.uint8)[~flags].tobytes())
        spans.append([{"start": a, "length": b - a} for a, b in edges.tolist()])
    kinds = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
    return pa.table({"doc_id": docs["doc_id"], "kept": pa.array(kept, pa.binary()),
                     "n_bytes": pa.array(suffixes.ends - suffixes.starts), "removed": pa.array(spans, kinds),
                     "others": docs["others"]})


def chunk_starts(docs: DataFrame, chunk_bytes: int) -> np.ndarray:
    """The first doc_id of every chunk, ascending, where chunks are cut by the bytes that lie before a document.

    A chunk has at most ``chunk_bytes`` and one document or the rows of one doc_id more, however the ids are spread.
    Beyond ``MOST_CHUNKS`` chunks (8 TB of text at the usual size) they grow instead, so that this list stays bounded.
    """
    sizes = docs.select("doc_id", F.octet_length("text").alias("bytes"))
    placed = total_before(sizes, [F.col("doc_id")], "bytes")
    total = placed.agg(F.max(F.col("before") + F.col("bytes"))).first()[0] or 0
    chunk = F.floor(F.col("before") / max(chunk_bytes, -(-total // MOST_CHUNKS)))
    return np.unique(placed.groupBy(chunk).agg(F.min("doc_id").alias("first")).select("first").toPandas()["first"].to_numpy(np.int64))


def with_chunks(docs: DataFrame, chunk_bytes: int) -> tuple[DataFrame, int]:
    """Add a chunk number that ascends with doc_id; also returns the number of chunks.

    A binary search counts the starts up to a doc_id. A Python function would need the texts held back in memory meanwhile.
    """
    starts = chunk_starts(docs, chunk_bytes)
    held = F.split(F.lit(",".join(map(str, starts.tolist()))), ",").cast("array<long>") if len(starts) else F.array().cast("array<long>")
    steps = F.array(*[F.lit(1 << bit) for bit in reversed(range(max(1, len(starts).bit_length())))])
    found = F.aggregate(steps, F.lit(0), lambda count, step: F.when(
        F.get(held, count + step - 1) <= F.col("doc_id"), count + step).otherwise(count))
    return docs.withColumn("chunk", found - 1), max(1, len(starts))


def remove_repeats(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Remove each byte covered by a 50-byte string that also starts in a document with a smaller doc_id.

    ``docs`` has doc_id (a whole number) and text, which is taken as UTF-8 bytes. Strings are judged on the
    texts as given and never cross documents. Returns doc_id, ``kept`` (the remaining bytes), ``n_bytes``
    before, the ``removed`` spans and the ``others`` of the row's columns as a struct. A null text is empty;
    texts under 50 bytes stay whole; a missing doc_id counts as the smallest; rows of one doc_id don't
    remove from each other; an empty table gives no rows.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc_id"),
                       F.coalesce("text", F.lit("")).cast("binary").alias("text"),
                       (F.struct(*others) if others else F.struct(F.lit(None).cast("int").alias("none"))).alias("others"))
    docs, chunks = with_chunks(docs, chunk_bytes)
    buckets = -(-chunks // 8)
    anchors = docs.groupBy("chunk").applyInArrow(lambda rows: send_anchors(buckets, rows), SENT)
    codes = anchors.groupBy("bucket").applyInArrow(lambda sent: compared(1, sent), SETTLED)
    passages = (docs.groupBy("chunk").cogroup(codes.groupBy("chunk"))
                .applyInArrow(lambda rows, known: send_passages(buckets, rows, known), SENT))
    codes = codes.union(passages.groupBy("bucket").applyInArrow(lambda sent: compared(2, sent), SETTLED))
    result = (f"doc_id long, kept binary, n_bytes long, removed array<struct<start: long, length: long>>, "
              f"others {docs.schema['others'].dataType.simpleString()}")
    cleaned = docs.groupBy("chunk").cogroup(codes.groupBy("chunk")).applyInArrow(without_repeats, result)
    return cleaned.withColumn("doc_id", F.nullif("doc_id", F.lit(-(1 << 63))))
