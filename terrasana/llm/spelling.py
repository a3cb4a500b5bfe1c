"""Spelling variants: words of a corpus that one inserted, deleted or replaced letter tells apart.

Of two such words, the first or the last half of the shorter one's letters is the same in both. So each word is
filed under its first and its last letters, and only words filed together are compared. They are compared in dense
tiles: the words of a tile are padded to matrices of code points, aligned at the front and at the end, and two
words are one edit apart if their common prefix and suffix together reach the longer length less one. Many words
filed together are dealt to blocks, and each pair of blocks is a tile of its own.
"""

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrasana.session import work_dir

LETTERS = "[A-Za-zÀ-ÿ]"
BLOCK_WORDS = 512
COUNTED_AT_ONCE = 300_000


def count_words(docs: DataFrame, shortest: int = 7, least: int = 2) -> DataFrame:
    """``word`` and how often it occurs (``n``) over all whole texts of ``docs``.

    Words are runs of Latin letters; only A-Z are lower-cased. Those with fewer letters than ``shortest`` or fewer
    occurrences than ``least`` are left out. A null text has no words; other columns than text are ignored.
    """
    runs = re.compile(LETTERS + f"{{{shortest},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()

        def counted() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])
            found.clear()
            return batch

        for batch in batches:
            for text in batch.column(0):
                # As bytes, only A-Z change when lower-cased.
                found.update(runs.findall((text.as_py() or "").encode().lower().decode()))
                if len(found) > COUNTED_AT_ONCE:
                    yield counted()
        yield counted()

    words = docs.select("text").mapInArrow(count, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def common_start(a: np.ndarray, b: np.ndarray, known: int, end: int) -> np.ndarray:
    """For each row of ``a`` against each of ``b``: up to where they agree, if they do before ``known``."""
    same = np.ones((len(a), len(b)), bool)
    agreed = np.full(same.shape, known, np.uint16)
    for at in range(known, end):
        same &= a[:, at, None] == b[None, :, at]
        agreed += same
    return agreed


def one_edit_apart(words: list[str], length: int, same_start: bool) -> np.ndarray:
    """Which words of ``length`` letters (rows, in order) are one edit from which of ``words``, all of that length or one more.

    All words have the first ``length // 2`` letters in common (``same_start``) or the others, counted from the
    end. A pair that has both in common belongs to the first case alone.
    """
    front = np.array(words).view(np.uint32).reshape(len(words), -1)
    back = np.array([w[::-1] for w in words]).view(np.uint32).reshape(len(words), -1)
    if front.max() < 256:
        front, back = front.astype(np.uint8), back.astype(np.uint8)
    sizes = np.array([len(w) for w in words])
    short, half = sizes == length, length // 2
    prefix = common_start(front[short], front, half if same_start else 0, length)
    suffix = common_start(back[short], back, 0 if same_start else length - half, length)
    near = (prefix + suffix >= sizes - 1) & ((prefix >= half) == same_start)
    near[np.arange(short.sum()), np.flatnonzero(short)] = False  # a word and itself
    return near


def near_words(words: DataFrame) -> DataFrame:
    """For each word with near words: their number ``n_near`` and, as ``best``, the most frequent one with its ``n``."""
    size = F.char_length("word")
    filed = words.select("word", "n", F.explode(F.array(size - 1, size)).alias("length"))
    half = F.expr("length div 2")
    filed = filed.select("word", "n", "length", F.explode(F.array(
        F.struct(F.lit(True).alias("same_start"), F.left("word", half).alias("part")),
        F.struct(F.lit(False).alias("same_start"), F.right("word", F.col("length") - half).alias("part")))).alias("file"))
    filed = filed.select("word", "n", "length", "file.*")
    keys = ["length", "same_start", "part"]
    large = filed.groupBy(*keys).agg(F.ceil(F.count("*") / BLOCK_WORDS).cast("int").alias("blocks")).where("blocks > 1")
    dealt = filed.join(large, keys, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("block", F.expr("cast(pmod(xxhash64(word), blocks) AS int)"))
    dealt = dealt.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    tiles = (dealt.groupBy(*keys, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
             .agg(F.sort_array(F.collect_list(F.struct((-F.col("n")).alias("less"), "word", "block"))).alias("words"))
             .where(F.size("words") > 1))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for length, same_start, low, high, members in zip(*[batch.column(i) for i in range(5)]):
                members, length = members.values, length.as_py()
                words, counts = members.field("word").to_pylist(), members.field("less").to_numpy()
                near = one_edit_apart(words, length, same_start.as_py())
                rows = np.flatnonzero([len(w) == length for w in words])
                if low.as_py() != high.as_py():
                    block = members.field("block").to_numpy()
                    near &= block[rows, None] != block[None, :]
                # Words are in order of the most frequent, so the first near one is the best.
                for i in np.flatnonzero(near.any(axis=1)):
                    best = near[i].argmax()
                    found.append((words[rows[i]], int(near[i].sum()), int(counts[best]), words[best]))
                for j in np.flatnonzero(near.any(axis=0)):
                    if len(words[j]) > length:
                        best = rows[near[:, j].argmax()]
                        found.append((words[j], int(near[:, j].sum()), int(counts[best]), words[best]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.string(), pa.int64(), pa.int64(), pa.string()))],
                ["word", "n_near", "less", "near"])

    compared = tiles.select("length", "same_start", "low", "high", "words").mapInArrow(
        compare, "word string, n_near long, less long, near string")
    best = compared.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("less", "near")).alias("best"))
    return best.select("word", "n_near", F.struct(F.col("best.near").alias("word"), (-F.col("best.less")).alias("n")).alias("best"))


def follow(links: DataFrame) -> DataFrame:
    """For each ``word`` that has a ``form``, the last word (``root``) reached by going on from form to form.

    Each pass doubles how far a word has gone, so chains of n links take about log2(n) passes.
    """
    spark = links.sparkSession
    found = links.select("word", F.col("form").alias("root"))
    while True:
        path = work_dir(spark, "spelling-roots")
        onward = found.select(F.col("word").alias("root"), F.col("root").alias("further"))
        found.join(onward, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")).write.parquet(path)
        found = spark.read.parquet(path)
        if found.where("moved").isEmpty():
            return found.select("word", "root")


def group_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Find each word's usual form, given all words with their numbers of occurrences (``word``, ``n``).

    Returns a row per word: n; ``n_near``, how many words are one edit away; ``form``, the most frequent of these
    (of equally frequent ones the first in code-point order) if it is at least ``ratio`` times as frequent, else
    null, with its number ``form_n``; and ``root``, the word reached by going on from form to form. ``ratio`` must
    be above 1, so that forms never lead back. Repeated rows of a word are added up; a null word is left out; an
    empty table gives no rows; other columns are ignored.
    """
    spark = words.sparkSession
    counted, judged = work_dir(spark, "word-counts"), work_dir(spark, "spelling-variants")
    words.where("word IS NOT NULL").groupBy("word").agg(F.sum("n").alias("n")).write.parquet(counted)
    words = spark.read.parquet(counted)
    usual = F.col("best.n") >= ratio * F.col("n")
    words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("best.word")).alias("form"), F.when(usual, F.col("best.n")).alias("form_n")).write.parquet(judged)
    variants = spark.read.parquet(judged)
    roots = follow(variants.where("form IS NOT NULL"))
    return variants.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
