"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, tables_dir) and takes the documents that the
stage before it kept. ``run`` writes each result as Parquet and reads it back, so that a
stage never repeats the work of an earlier one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasana.llm import language, packing, repeats, simhash
from terrasana.llm.exact import DigestIndex
from terrasana.llm.queries import table, tokenizer_file
from terrasana.session import work_dir

LEAST_LANGUAGE_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language can't be told."""
    # The other columns travel as one, so that the model's can't replace them. The text travels once.
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    found = language.identify(docs.select("text", others.alias("document")), language.train(docs))
    kept = found.filter((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return kept.select("text", "document.*").select(*[F.col(f"`{c}`") for c in docs.columns])


def distinct_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents with equal texts, keep the one with the largest doc_id."""
    path = work_dir(spark, "digest-index")
    verdicts = DigestIndex(spark, path.rpartition("/")[2].replace("-", "_"), path).add(docs)
    return docs.join(verdicts.filter("doc_id <> keep_id"), "doc_id", "left_anti").select(docs.columns)


def distinct_fingerprints(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near copies, keep the document with the smallest doc_id."""
    groups = simhash.near_duplicates(docs, shingle_words=3, max_distance=3)
    return docs.join(groups.filter("doc_id <> component_id"), "doc_id", "left_anti").select(docs.columns)


def fresh_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; drop documents of which nothing stays."""
    cleaned = repeats.remove_repeats(docs)
    # A cut can leave part of a character at either end of a removed span.
    whole = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit(""))
    text = F.when(F.size("removed") == 0, F.col("kept").cast("string")).otherwise(whole)
    cleaned = cleaned.withColumn("text", text).filter((F.size("removed") == 0) | (F.trim("text") != ""))
    others = {c: F.col("others").getField(c) for c in docs.columns if c not in ("doc_id", "text")}
    if "n_chars" in others:
        others["n_chars"] = F.char_length("text").cast("long")
    return cleaned.withColumns(others).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' token ids into sequences of 2048."""
    return packing.pack_sequences(docs, tokenizer_file("word_bpe_49k.json"), length=2048, end_id=1)


STAGES = [
    ("language identification", known_language),
    ("exact deduplication", distinct_texts),
    ("near-duplicate removal", distinct_fingerprints),
    ("repeated-passage removal", fresh_passages),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; returns the pieces of the packed sequences."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
