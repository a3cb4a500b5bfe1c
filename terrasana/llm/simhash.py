"""Near-duplicate texts by SimHash fingerprints, linked through the Golay code.

A fingerprint has 64 bits; two texts are linked if theirs differ in few. The bits are
cut into three segments. If at most three bits differ in all, then in at least two of
the segments at most one differs. A segment is padded to the 23 bits of the binary
Golay code, in which each word lies within three bits of exactly one codeword. If two
words differ in one bit, the codeword nearest to either lies within four bits of the
other, and a word has at most six codewords so near. So for two segments A and B each
fingerprint sends the keys (nearest to A, each near B) and (each near A, nearest to B),
and fingerprints that should be linked share a key. All that share a key are compared.

A key that very many fingerprints share is split: of every fourth bit, starting at the first
to the fourth, at least one set has no difference, so equal sets are compared in its place.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasana.session import work_dir

MAX_DISTANCE = 3
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
GENERATOR = 0b101011100011  # of the cyclic Golay code
COMPARED_AT_ONCE = 2048
LARGEST_KEY = 50_000  # fingerprints
EVERY_FOURTH_BIT = [0x1111111111111111, 0x2222222222222222, 0x4444444444444444, 0x8888888888888888 - (1 << 64)]


def fingerprint(text: str | None, shingle_words: int) -> int:
    """A bit is 1 if it is set in more than half of the hashes of the text's shingles, repeats included."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()  # bytes: only A-Z change, and only ASCII space separates
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    last = ends[min(shingle_words, len(words)) - 1:].tolist()
    first = [0, *(ends[:len(last) - 1] + 1).tolist()]
    hashes = np.array([xxh64_intdigest(joined[a:b], 42) for a, b in zip(first, last)], ">u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id and the fingerprint of every whole text, as a signed 64-bit number with the same bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                found = np.array([fingerprint(t, shingle_words) for t in part.column(1).to_pylist()], np.uint64)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint long")


def remainders(words: np.ndarray) -> np.ndarray:
    """The remainder of each 23-bit word by the code's generator; it is 0 for codewords."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= np.where(words >> bit & 1, GENERATOR << (bit - 11), 0)
    return words


@lru_cache(maxsize=1)
def golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """By remainder: the differences to the nearest codeword and to all codewords within four bits (padded with the first)."""
    near: list[list[int]] = [[] for _ in range(2048)]
    words = np.arange(1 << 23, dtype=np.int64)
    light = words[np.bitwise_count(words) <= 4]
    light = light[np.argsort(np.bitwise_count(light), kind="stable")]
    for word, rest in zip(light.tolist(), remainders(light).tolist()):
        near[rest].append(word)
    return (np.array([x[0] for x in near]), np.array([(x + x[:1] * 6)[:6] for x in near]))


def keys(prints: np.ndarray) -> np.ndarray:
    """The keys of each fingerprint, one row each; rows may repeat a key."""
    nearest, near = golay_tables()
    own, around = [], []
    for first, width in SEGMENTS:
        segment = (prints >> np.uint64(first) & np.uint64((1 << width) - 1)).astype(np.int64)
        rest = remainders(segment)
        # A codeword is told from others by its 12 high bits.
        own.append((segment ^ nearest[rest]) >> 11)
        around.append((segment[:, None] ^ near[rest]) >> 11)
    columns = []
    for pair, (a, b) in enumerate(((0, 1), (0, 2), (1, 2))):
        columns.append(pair << 24 | own[a][:, None] << 12 | around[b])
        columns.append(pair << 24 | around[a] << 12 | own[b][:, None])
    return np.concatenate(columns, axis=1)


def roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The linked fingerprints and the least one that each reaches through the links."""
    nodes, index = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = index[:len(a)], index[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[x], root[y])
        new = root.copy()
        np.minimum.at(new, root[x], low)
        np.minimum.at(new, root[y], low)
        new = new[new]
        if (new == root).all():
            return nodes, nodes[root]
        root = new


def close_pairs(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links enough to join all of these fingerprints that are joined by links of at most ``distance`` bits."""
    found_a, found_b = [prints[:0]], [prints[:0]]
    for i in range(0, len(prints), COMPARED_AT_ONCE):
        for j in range(i, len(prints), COMPARED_AT_ONCE):
            p, q = prints[i:i + COMPARED_AT_ONCE], prints[j:j + COMPARED_AT_ONCE]
            x, y = np.nonzero(np.bitwise_count(p[:, None] ^ q[None, :]) <= distance)
            nodes, least = roots(p[x], q[y])
            found_a.append(nodes[nodes != least])
            found_b.append(least[nodes != least])
    return np.concatenate(found_a), np.concatenate(found_b)


def split_large_keys(sent: DataFrame, largest: int) -> DataFrame:
    """Replace keys that over ``largest`` fingerprints share by four finer ones for each fingerprint.

    Finer keys are hashes, so they may meet other keys by chance; that only adds comparisons.
    """
    path = work_dir(sent.sparkSession, "large-keys")
    sent.groupBy("key").count().filter(F.col("count") > largest).select("key", F.lit(True).alias("large")).write.parquet(path)
    large = sent.sparkSession.read.schema("key int, large boolean").parquet(path)
    finer = F.array(*[F.hash("key", F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(bits))).bitwiseAND(0x7FFFFFFF)
                      for i, bits in enumerate(EVERY_FOURTH_BIT)])
    return sent.join(large, "key", "left").select(
        F.explode(F.when(F.col("large"), finer).otherwise(F.array("key"))).alias("key"), "fingerprint")


def links(prints: DataFrame, distance: int, largest_key: int = LARGEST_KEY) -> DataFrame:
    """Links between different fingerprints (a > b) that join all those within ``distance`` bits of each other."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy(zero_copy_only=False)
            found = np.sort(keys(own.view(np.uint64)), axis=1)
            new = np.ones(found.shape, bool)
            new[:, 1:] = found[:, 1:] != found[:, :-1]
            yield pa.RecordBatch.from_arrays([pa.array(found[new].astype(np.int32)),
                                              pa.array(np.repeat(own, new.sum(axis=1)))], ["key", "fingerprint"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_keys, held = np.empty(0, np.int32), np.empty(0, np.int64)

        def linked(key: np.ndarray, own: np.ndarray) -> pa.RecordBatch:
            own = own.view(np.uint64)
            edges = np.flatnonzero(np.diff(key, prepend=-1, append=-1))
            sizes = np.diff(edges)
            a, b = [own[:0]], [own[:0]]
            run_size = np.repeat(sizes, sizes)
            place = np.arange(len(own)) - np.repeat(edges[:-1], sizes)
            for step in range(1, 32):  # short runs together, one step apart at a time
                at = np.flatnonzero((place + step < run_size) & (run_size <= 32))
                at = at[np.bitwise_count(own[at] ^ own[at + step]) <= distance]
                a.append(own[at])
                b.append(own[at + step])
            for k in np.flatnonzero(sizes > 32).tolist():
                x, y = close_pairs(own[edges[k]:edges[k + 1]], distance)
                a.append(x)
                b.append(y)
            nodes, least = roots(np.concatenate(a), np.concatenate(b))
            other = nodes != least
            return pa.RecordBatch.from_arrays([pa.array(nodes[other].view(np.int64)), pa.array(least[other].view(np.int64))],
                                              ["a", "b"])

        for batch in batches:
            held_keys = np.concatenate([held_keys, batch.column(0).to_numpy()])
            held = np.concatenate([held, batch.column(1).to_numpy()])
            whole = int(np.searchsorted(held_keys, held_keys[-1])) if len(held_keys) else 0  # the last key may go on
            if whole >= 500_000:
                yield linked(held_keys[:whole], held[:whole])
                held_keys, held = held_keys[whole:], held[whole:]
        if len(held):
            yield linked(held_keys, held)

    sent = prints.select("fingerprint").mapInArrow(send, "key int, fingerprint long")
    return split_large_keys(sent, largest_key).repartition("key").sortWithinPartitions("key").mapInArrow(compare, "a long, b long").distinct()


def components(spark: SparkSession, pairs: DataFrame) -> DataFrame:
    """Each linked value (node) and one value (root) that all of its component share.

    In turn, each node's larger neighbours and then its smaller ones are tied to the least of them, until
    nothing changes. Every state is a written table, so lost executors don't repeat the steps before it.
    """
    def saved(rows: DataFrame) -> tuple[DataFrame, tuple]:
        path = work_dir(spark, "links")
        rows.write.parquet(path)
        rows = spark.read.schema("a long, b long").parquet(path)
        return rows, tuple(rows.select(F.count("*"), F.expr("sum(cast(xxhash64(a, b) AS decimal(38, 0)))")).first())

    pairs, state = saved(pairs)
    while state[0]:
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("x"))
        pairs, new = saved(smaller.select("x.a", "x.b").filter("a != b").distinct())
        if new == state:
            break
        state = new
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The near-duplicate group of every text of ``docs`` (doc_id, text).

    Texts are linked if their fingerprints differ in at most ``max_distance`` bits, three at most. Returns
    doc_id, ``fingerprint`` (a signed number with the same bits) and ``component_id``, the smallest doc_id
    that is reached through links. Null and empty texts have the fingerprint 0; repeated rows get the same
    group; an empty table gives no rows; other columns are ignored.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError("the keys find fingerprints that differ in at most three bits")
    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "fingerprints")
    fingerprints(docs, shingle_words).write.parquet(path)
    rows = spark.read.parquet(path)
    prints = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    tied = components(spark, links(prints, max_distance))
    groups = prints.join(tied, prints["fingerprint"] == tied["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    least = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    of_print = groups.join(least, "root").select("fingerprint", "component_id")
    return rows.join(of_print, "fingerprint").select("doc_id", "fingerprint", "component_id")
