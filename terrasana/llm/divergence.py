"""How the words of one language differ between the sources of its documents.

Terms are counted by sorting: in each task, pointers to the starts of all words are built over the Arrow buffer of
the texts and sorted by what they point to, eight bytes at a time; only runs that are still equal and not at their
end are sorted on. Equal runs are the terms, and as the texts lie in order of language and source, a run also gives
the term's documents and its occurrences in each source.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from terrasana.session import work_dir

SHARD_BYTES = 12 << 20  # of text sorted at once; a longer text is sorted alone
SCALE = 1_000_000_000
ADDED = 5  # to each count, so that no probability is 0

_BYTES = np.arange(256)
IN_TERM = (_BYTES >= 0x80) | ((_BYTES | 32) >= ord("a")) & ((_BYTES | 32) <= ord("z"))
LOWER = np.where((_BYTES >= ord("A")) & (_BYTES <= ord("Z")), _BYTES + 32, _BYTES).astype(np.uint8)


def words_in(text: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of all words in a buffer of texts, which begin and end at ``borders``."""
    inside = IN_TERM[text]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    ends = np.zeros(len(text) + 1, bool)
    ends[1:-1] = inside[:-1] & ~inside[1:]
    ends[-1] = inside[-1:].any()
    within = borders[(borders > 0) & (borders < len(text))]
    starts[within] = inside[within]  # a word ends with its text
    ends[within] |= inside[within - 1]
    return np.flatnonzero(starts), np.flatnonzero(ends)


def sort_pointers(text: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of words by their bytes, equal ones as they come, and where in it a new word begins."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    eight = np.lib.stride_tricks.sliding_window_view(padded, 8)

    def symbol(pointers: np.ndarray, left: np.ndarray) -> np.ndarray:
        """The next eight bytes of each word as a number, zeros after its end."""
        unused = (8 - np.minimum(left, 8)).astype(np.uint64) * np.uint64(8)
        value = eight[pointers].view(">u8").ravel().astype(np.uint64)
        return np.where(left > 0, value >> np.minimum(unused, 63) << np.minimum(unused, 63), 0)

    key = symbol(starts, sizes)
    order = np.argsort(key, kind="stable")
    fresh = np.ones(len(order), bool)
    fresh[1:] = key[order[1:]] != key[order[:-1]]
    read = 8
    at = np.flatnonzero(sizes[order] >= read)
    while len(at):
        run = np.cumsum(fresh)[at]
        # A word that is alone in its run needs no further look.
        several = np.zeros(len(at), bool)
        several[1:] = run[1:] == run[:-1]
        several[:-1] |= several[1:]
        at, run = at[several], run[several]
        pointers = order[at]
        key = symbol(starts[pointers] + read, sizes[pointers] - read)
        moved = np.lexsort((key, run))
        order[at] = pointers[moved]
        fresh[at[1:]] |= key[moved[1:]] != key[moved[:-1]]
        read += 8
        at = at[sizes[order[at]] >= read]
    return order, fresh


def count_shard(texts: pa.Array, groups: np.ndarray) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All terms of ``texts``, whose ``groups`` ascend, and for each term and group: both their numbers, occurrences, texts."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    text = LOWER[np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]]] if data else np.zeros(0, np.uint8)
    borders = offsets - offsets[0]
    starts, ends = words_in(text, borders)
    order, fresh = sort_pointers(text, starts, ends - starts)
    doc = np.searchsorted(borders, starts[order], side="right") - 1
    new_doc, new_group = fresh.copy(), fresh.copy()
    new_doc[1:] |= doc[1:] != doc[:-1]
    new_group[1:] |= groups[doc[1:]] != groups[doc[:-1]]
    firsts = np.flatnonzero(new_group)
    first_of_term = order[fresh]
    whole = text.tobytes()
    terms = [whole[a:b] for a, b in zip(starts[first_of_term].tolist(), ends[first_of_term].tolist())]
    in_docs = np.add.reduceat(new_doc, firsts, dtype=np.int64) if len(firsts) else firsts
    return terms, (np.cumsum(fresh) - 1)[firsts], groups[doc[firsts]], np.diff(np.append(firsts, len(order))), in_docs


def count_terms(docs: DataFrame) -> DataFrame:
    """Per lang, source and term of ``docs``: occurrences ``n`` and documents ``docs``, to be added up over the shards."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch]).sort_by([("lang", "ascending"), ("source", "ascending")]).combine_chunks()
            if not table.num_rows:
                continue
            lang, source, text = (table.column(c).chunk(0) for c in ("lang", "source", "text"))
            changed = np.ones(len(text), bool)
            for column in (lang, source):
                named = column.dictionary_encode().indices.to_numpy()
                changed[1:] &= named[1:] == named[:-1]
            changed[1:] = ~changed[1:]
            group, heads = np.cumsum(changed) - 1, np.flatnonzero(changed)
            sizes = np.cumsum([0, *pc.binary_length(text).to_pylist()])
            at = 0
            while at < len(text):
                end = max(at + 1, int(np.searchsorted(sizes, sizes[at] + SHARD_BYTES, side="right")) - 1)
                terms, term, where, n, in_docs = count_shard(text.slice(at, end - at), group[at:end])
                rows = pa.array(heads[where])
                yield pa.RecordBatch.from_arrays([lang.take(rows), source.take(rows), pa.array(terms, pa.binary()).take(pa.array(term)).cast(pa.string()),
                                                  pa.array(n), pa.array(in_docs)], ["lang", "source", "term", "n", "docs"])
                at = end

    return docs.mapInArrow(run, "lang string, source string, term string, n long, docs long")


def probability(n: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term, in billionths; as decimals, so that no product overflows."""
    scaled = (n + ADDED).cast("decimal(38,0)") * F.lit(SCALE)
    return F.lit(1) + F.call_function("div", scaled, (total + ADDED * terms).cast("decimal(38,0)"))


class Divergence:
    """Term statistics of a corpus by language and source, from which both reports are drawn.

    ``docs`` has text, lang and source; a null counts as an empty text, language or source, and other columns are
    ignored. Each language keeps the terms that at least ``least_docs`` of its documents have. Repeated rows count
    as often as they come; an empty table gives empty reports; a source without kept terms has every count 0.
    """

    def __init__(self, docs: DataFrame, least_docs: int = 30):
        spark = docs.sparkSession
        docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
        path = work_dir(spark, "term-counts")
        by_term = count_terms(docs).repartition("lang", "term").groupBy("lang", "term", "source").agg(
            F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        (by_term.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"),
                                             F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("counts"))
         .where(F.col("docs") >= least_docs).write.parquet(path))
        self.terms = spark.read.parquet(path)
        # One row per language with its sources in order and the sum of each one's counts.
        totals = self.terms.select("lang", F.explode("counts").alias("source", "n")).groupBy("lang", "source").agg(
            F.sum("n").alias("total"))
        sources = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").groupBy("lang").agg(
            F.sort_array(F.collect_list(F.struct("source", F.coalesce("total", F.lit(0)).alias("total")))).alias("sources"))
        kept = self.terms.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("n").alias("total"))
        path = work_dir(spark, "source-totals")
        sources.join(kept, "lang", "left").withColumn("kept", F.coalesce("kept", F.lit(0))).write.parquet(path)
        self.languages = spark.read.parquet(path)
        shares = F.transform("sources", lambda s: probability(
            F.coalesce(F.col("counts")[s["source"]], F.lit(0)), s["total"], F.col("kept")))
        path = work_dir(spark, "term-shares")
        self.terms.drop("docs").join(self.languages.withColumnRenamed("total", "of"), "lang").select(
            "lang", "term", probability(F.col("n"), F.col("of"), F.col("kept")).alias("overall"), shares.alias("shares"),
            F.transform("sources", lambda s: F.struct(s["source"].alias("source"), F.col("counts")[s["source"]].alias("n"))
                        ).alias("sources")).write.parquet(path)
        self.shares = spark.read.parquet(path)

    def between_sources(self) -> DataFrame:
        """For each lang and source, each other source (``item``) and how far their shares lie apart in all (``value``)."""

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                langs = batch.column(0).dictionary_encode()
                for number, lang in enumerate(langs.dictionary):
                    of = batch.column(1).filter(pc.equal(langs.indices, number))
                    shares = of.flatten().to_numpy().reshape(len(of), -1)
                    width = shares.shape[1]
                    apart = [np.abs(shares - shares[:, i:i + 1]).sum(axis=0) for i in range(width)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang.as_py()] * width ** 2), pa.array(np.repeat(np.arange(width), width)),
                         pa.array(np.tile(np.arange(width), width)), pa.array(np.concatenate(apart))], ["lang", "i", "j", "value"])

        apart = self.shares.select("lang", "shares").mapInArrow(sums, "lang string, i long, j long, value long")
        apart = apart.groupBy("lang", "i", "j").agg(F.sum("value").alias("value"))
        pairs = self.languages.select("lang", F.col("sources.source").alias("names"), F.posexplode("sources.source").alias("i", "source"))
        pairs = pairs.select("lang", "i", "source", F.posexplode("names").alias("j", "item")).where("i <> j")
        return pairs.join(apart, ["lang", "i", "j"], "left").select("lang", "source", "item", F.coalesce("value", F.lit(0)).alias("value"))

    def typical_terms(self) -> DataFrame:
        """For each lang and source, its terms (``item``) whose share is above the language's, and by how much (``value``)."""
        return (self.shares.select("lang", "term", "overall", F.explode(F.arrays_zip("shares", "sources")).alias("s"))
                .where((F.col("s.sources.n") > 0) & (F.col("s.shares") > F.col("overall")))
                .select("lang", "s.sources.source", F.col("term").alias("item"), (F.col("s.shares") - F.col("overall")).alias("value")))


def audit_sources(docs: DataFrame, least_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """Both reports on ``docs`` in one table: every pair of sources, and the ``top_terms`` most typical terms of each.

    Returns lang, source, ``part`` (pair or term), item, value and rank, which counts from 1 by value within each
    lang, source and part; of equal values the item that is first in code-point order comes first.
    """
    found = Divergence(docs, least_docs)
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    return ranked(found.between_sources(), "pair").unionByName(
        ranked(found.typical_terms(), "term").where(F.col("rank") <= top_terms))
