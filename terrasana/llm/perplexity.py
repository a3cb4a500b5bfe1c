"""Perplexity of texts under a character model trained on trusted text.

The model is an interpolated modified Kneser-Ney model of ``ORDER`` characters over all
n-grams of the trusted text. It grows with that text, so it is a table that no task holds
whole. An n-gram is one number, its last character in the lowest bits. The table has for
each n-gram its count less the discount, and as a context the sum of the counts that
follow it and the sum of their discounts.

To score texts, they are put together in chunks. A chunk sends each n-gram that it needs
once to the shard of the table that has it, and gets the shard's counts back:

    p(c | abcd) = (count(abcdc) - discount + discounts(abcd) * p(c | bcd)) / following(abcd)
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrasana.session import work_dir

ORDER, BITS = 5, 12
CHUNK_CHARACTERS = 8_000_000
HELD_GRAMS = 4_000_000
ASKED = "bucket int, chunk int, keys binary"
ANSWERED = "chunk int, bucket int, counts binary"


@lru_cache(maxsize=1)
def symbol_table() -> np.ndarray:
    """The symbol of each code point, never 0: cases, digits and spaces are alike; codes from 4095 on share symbols."""
    codes = np.arange(0x110000)
    for code in range(0x110000):
        character = chr(code)
        lower = character.lower()
        if character.isspace():
            codes[code] = 32
        elif character.isdigit():
            codes[code] = 48
        elif len(lower) == 1:
            codes[code] = ord(lower)
    return (1 + codes % ((1 << BITS) - 1)).astype("<u2")


def packed_symbols(docs: DataFrame) -> DataFrame:
    """Put the compressed symbols of each whole text in place of ``text``; they take fewer bytes to shuffle."""

    @F.pandas_udf("binary")
    def pack(texts: pd.Series) -> pd.Series:
        packer = zstandard.ZstdCompressor(level=3)
        found = (symbol_table()[np.frombuffer((t or "").encode("utf-32-le", "surrogatepass"), "<u4")] for t in texts)
        return pd.Series([packer.compress(symbols_as_bytes(s)) for s in found], dtype=object)

    return docs.withColumn("symbols", pack("text")).drop("text")


def symbols_as_bytes(symbols: np.ndarray) -> bytes:
    """All low bytes, then all high bytes, which compress better apart."""
    return symbols.view(np.uint8).reshape(-1, 2).T.tobytes()


def grams(packed: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each character of all texts in a row, and each text's number of characters."""
    unpacker = zstandard.ZstdDecompressor()
    start = np.full(ORDER - 1, symbol_table()[32], "<u2")
    row, sizes = [], []
    for raw in packed:
        halves = np.frombuffer(unpacker.decompress(raw), np.uint8).reshape(2, -1)
        row += [start, halves[0] | halves[1].astype("<u2") << 8]
        sizes.append(halves.shape[1])
    row, sizes = np.concatenate(row or [start]), np.array(sizes, dtype=np.int64)
    found = np.zeros(max(0, len(row) - ORDER + 1), np.int64)
    for i in range(ORDER):
        found <<= BITS
        found |= row[i:len(row) - ORDER + 1 + i]
    inside = np.ones(len(found), bool)  # all but those that end in the start of the next text
    ends = (np.cumsum(sizes + ORDER - 1) - ORDER + 1)[:-1]
    inside[(ends[:, None] + np.arange(ORDER - 1)).ravel()] = False
    return found[inside], sizes


def gram_counts(packed: DataFrame) -> DataFrame:
    """How often each n-gram of the full order occurs in all texts of ``packed``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, times, parts = np.empty(0, np.int64), np.empty(0, np.int64), []

        def summed() -> tuple[np.ndarray, np.ndarray]:
            keys, index = np.unique(np.concatenate([found, *(k for k, _ in parts)]), return_inverse=True)
            weights = np.concatenate([times, *(n for _, n in parts)])
            return keys, np.bincount(index, weights, len(keys)).astype(np.int64)

        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                parts.append(np.unique(grams(batch.column(0).slice(at, 500).to_pylist())[0], return_counts=True))
                if sum(len(k) for k, _ in parts) > HELD_GRAMS:
                    found, times = summed()
                    parts = []
                    if len(found) > HELD_GRAMS:
                        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(times)], ["gram", "n"])
                        found, times = found[:0], times[:0]
        found, times = summed()
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(times)], ["gram", "n"])

    return packed.select("symbols").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def discounts(counts: DataFrame) -> list[float]:
    """What modified Kneser-Ney takes from counts of 1, of 2, and of 3 or more."""
    n1, n2, n3, n4 = (x or 0 for x in counts.agg(*[F.count_if(F.col("n") == i) for i in (1, 2, 3, 4)]).first())
    y = n1 / (n1 + 2 * n2) if n1 else 0.5
    return [min(i, max(0.1, i - (i + 1) * y * more / less)) if less else 0.5 * i
            for i, less, more in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]


def train(trusted: DataFrame) -> DataFrame:
    """The model of all packed texts of ``trusted``: key, count, following and discounts of each n-gram of any order."""
    spark, seen, parts = trusted.sparkSession, gram_counts(trusted), []
    for order in range(ORDER, 0, -1):
        path = work_dir(spark, f"{order}-grams")
        seen.write.parquet(path)
        seen = spark.read.schema("gram long, n long").parquet(path)
        one, two, three = discounts(seen)
        taken = F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(three)
        none = F.lit(0.0)
        parts.append(seen.select(F.col("gram").alias("key"), (F.col("n") - taken).alias("count"),
                                 none.alias("following"), none.alias("discounts")))
        parts.append(seen.groupBy(F.shiftright("gram", BITS).alias("key")).agg(
            F.lit(0.0).alias("count"), F.sum("n").cast("double").alias("following"), F.sum(taken).alias("discounts")))
        # Shorter n-grams count by the different characters seen before them.
        seen = seen.groupBy(F.col("gram").bitwiseAND(F.lit((1 << BITS * (order - 1)) - 1)).alias("gram")).agg(
            F.count("*").alias("n"))
    model = parts[0]
    for part in parts[1:]:
        model = model.union(part)
    return model.groupBy("key").agg(*[F.sum(c).alias(c) for c in ("count", "following", "discounts")])


def needed_keys(longest: np.ndarray) -> np.ndarray:
    """All n-grams and contexts, ascending, that the probabilities of these n-grams of the full order depend on."""
    found, parts = longest, [longest, np.zeros(1, np.int64)]
    for order in range(ORDER - 1, 0, -1):
        parts.append(np.unique(found >> BITS))
        found = np.unique(found & ((1 << BITS * order) - 1))
        parts.append(found)
    return np.unique(np.concatenate(parts))


def ask(buckets: int, docs: pa.Table) -> pa.Table:
    """The n-grams that a chunk needs, for each shard of the model."""
    keys, packer = needed_keys(np.unique(grams(docs["symbols"].to_pylist())[0])), zstandard.ZstdCompressor(level=3)
    order = np.argsort(keys % buckets, kind="stable")
    wanted, edges = np.unique((keys % buckets)[order], return_index=True)
    steps = [np.diff(part, prepend=0).view(np.uint8).reshape(-1, 8).T for part in np.split(keys[order], edges[1:])]
    return pa.table({"bucket": pa.array(wanted, pa.int32()), "chunk": pa.array([docs["chunk"][0].as_py()] * len(wanted), pa.int32()),
                     "keys": pa.array([packer.compress(s.tobytes()) for s in steps], pa.binary())})


def answer(asked: pa.Table, model: pa.Table) -> pa.Table:
    """What one shard of the model has for the n-grams of each chunk; zeros for n-grams never seen."""
    model = model.sort_by("key")
    keys = np.append(model["key"].to_numpy(), -1)
    counts = np.stack([np.append(model[c].to_numpy(), 0) for c in ("count", "following", "discounts")]).astype("<f4")
    packer, unpacker, found = zstandard.ZstdCompressor(level=3), zstandard.ZstdDecompressor(), []
    for raw in asked["keys"].to_pylist():
        steps = np.frombuffer(unpacker.decompress(raw), np.uint8).reshape(8, -1).T
        wanted = np.cumsum(np.ascontiguousarray(steps).view("<i8").ravel())
        at = np.searchsorted(keys[:-1], wanted)
        at[keys[at] != wanted] = len(keys) - 1
        found.append(packer.compress(counts[:, at].tobytes()))
    return pa.table({"chunk": asked["chunk"], "bucket": asked["bucket"], "counts": pa.array(found, pa.binary())})


def log_probabilities(longest: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The log-probability of the last character of each n-gram after the others."""
    p = np.full(len(longest), 1 / (1 << BITS))
    for order in range(1, ORDER + 1):
        gram = longest & ((1 << BITS * order) - 1)
        count = counts[0, np.searchsorted(keys, gram)]
        _, following, taken = counts[:, np.searchsorted(keys, gram >> BITS)]
        p = np.where(following > 0, (count + taken * p) / np.maximum(following, 1), p)
    return np.log(p)


def score(buckets: int, docs: pa.Table, answers: pa.Table) -> pa.Table:
    """The perplexity of each text of a chunk."""
    found, sizes = grams(docs["symbols"].to_pylist())
    longest, unpacker = np.unique(found), zstandard.ZstdDecompressor()
    keys = needed_keys(longest)
    counts = np.empty((3, len(keys)))
    if len(docs):
        counts[:, np.argsort(keys % buckets, kind="stable")] = np.concatenate(
            [np.frombuffer(unpacker.decompress(raw), "<f4").reshape(3, -1) for raw in answers.sort_by("bucket")["counts"].to_pylist()],
            axis=1)
    logs, full, means = log_probabilities(longest, keys, counts), sizes > 0, np.zeros(len(sizes))
    if full.any():
        each = logs[np.searchsorted(longest, found)]
        means[full] = np.add.reduceat(each, (np.cumsum(sizes) - sizes)[full]) / sizes[full]
    return pa.table({"doc_id": docs["doc_id"], "lang": docs["lang"], "perplexity": pa.array(np.exp(-means), mask=~full)})


def perplexities(docs: DataFrame, model: DataFrame, chunk_characters: int = CHUNK_CHARACTERS) -> DataFrame:
    """The perplexity of each whole text of ``docs`` (doc_id, text, lang) per character; null for null and empty texts."""
    characters = docs.select(F.sum(F.char_length("text"))).first()[0] or 0
    chunks = characters // chunk_characters + 1
    buckets = chunks // 8 * 2 + 1
    # Rows that share only their doc_id or only their text go to different chunks.
    chunk = F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).cast("int")
    packed = packed_symbols(docs.select("doc_id", "lang", "text", chunk.alias("chunk")))
    asked = packed.groupBy("chunk").applyInArrow(lambda rows: ask(buckets, rows), ASKED)
    shards = model.withColumn("bucket", (F.col("key") % buckets).cast("int"))
    answers = asked.groupBy("bucket").cogroup(shards.groupBy("bucket")).applyInArrow(answer, ANSWERED)
    kinds = {f.name: f.dataType.simpleString() for f in docs.schema}
    return packed.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        lambda rows, known: score(buckets, rows, known), f"doc_id {kinds['doc_id']}, lang {kinds['lang']}, perplexity double")


def judge(docs: DataFrame, trusted_ids: DataFrame, quantile: float = 0.995, margin: float = 1.1) -> DataFrame:
    """Say of every row of ``docs`` (doc_id, text, lang) whether its perplexity is usual for trusted text.

    ``trusted_ids`` has the doc_id of trusted documents. The model learns from four fifths of them, and the others
    show how perplexing unseen trusted text is. A row is ``kept`` if its perplexity is at most ``margin`` times the
    ``quantile`` of those of its language, or of all of them if its language has none or is null. Returns doc_id,
    lang, perplexity, ``threshold`` and kept. Null and empty texts aren't kept; repeated rows get the same result;
    an empty table gives no rows; without trusted text no row has a threshold and all with text are kept; other
    columns are ignored.
    """
    spark, docs = docs.sparkSession, docs.select("doc_id", "text", "lang")
    trusted_ids = trusted_ids.select("doc_id").distinct()
    unseen = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    # Trusted ids grow with the corpus, so they are shuffled at any size.
    lessons = packed_symbols(docs.where(~unseen)).join(trusted_ids.hint("merge"), "doc_id", "left_semi")
    path = work_dir(spark, "perplexities")
    perplexities(docs, train(lessons)).write.parquet(path)
    scored = spark.read.parquet(path)
    usual = scored.where(unseen).join(trusted_ids, "doc_id", "left_semi")
    limit = F.percentile_approx("perplexity", quantile, 10_000) * margin
    overall = usual.agg(limit).first()[0]
    limits = usual.where("lang IS NOT NULL").groupBy("lang").agg(limit.alias("threshold"))
    return scored.join(limits, "lang", "left").select(
        "doc_id", "lang", "perplexity", F.coalesce("threshold", F.lit(overall).cast("double")).alias("threshold")).withColumn(
        "kept", F.col("perplexity").isNotNull() & F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True)))
