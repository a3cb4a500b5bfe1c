"""The corpus operators applied to the tables of a folder.

Each function takes (spark, tables_dir) and returns one row per document, page or
piece, with digests in place of texts and ids so that results are easy to compare.
"""

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrasana.llm import (byte_pairs, divergence, exact, language, licenses, packing, perplexity, quality, repeats,
                           simhash, token_store, warc)
from terrasana.session import work_dir


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens; one row per piece with a checksum of its ids."""
    docs = table(spark, tables_dir, "documents")
    pieces = packing.pack_sequences(docs, tokenizer_file("word_bpe_49k.json"), length=2048, end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count words, symbols and repetitions of every document and say which documents the rules keep."""
    judged = quality.apply_rules(table(spark, tables_dir, "documents"))
    base_failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         base_failed.alias("base_failed"),
                         (~base_failed & F.col("failed_rule").isNull()).alias("kept"), "failed_rule")


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token ids to succinct files and read them back, with a checksum for each document."""
    docs = table(spark, tables_dir, "documents")
    files = token_store.write_token_files(docs, tokenizer_file("word_bpe_49k.json"), work_dir(spark, "token-ids"), end_id=2)
    return token_store.read_token_files(spark, files).select("doc_id", "start", "n_tokens",
                                                             F.crc32("ids").alias("ids_crc32"))


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document by byte pairs and decode it again, with digests of the ids and of the decoded bytes."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    decoded = byte_pairs.decode_ids(byte_pairs.encode_texts(table(spark, tables_dir, "documents"), ranks), ranks)
    return decoded.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Say for every document which document of equal text stays, through a new digest index."""
    index = exact.DigestIndex(spark, f"text_digests_{uuid.uuid4().hex[:12]}", work_dir(spark, "digest-index"))
    verdicts = index.add(table(spark, tables_dir, "documents"))
    return verdicts.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                           F.lower(F.hex("digest")).alias("text_sha256"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents whose SimHash fingerprints of three-word shingles link at three differing bits or fewer."""
    groups = simhash.near_duplicates(table(spark, tables_dir, "documents"), shingle_words=3, max_distance=3)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove from every document the 50-byte strings of earlier ones; sizes, spans and a digest of what stays."""
    cleaned = repeats.remove_repeats(table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                          F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document; a fifth of the documents, chosen by doc_id, teach nothing."""
    held_out = F.expr("crc32(CAST(CAST(doc_id AS string) AS binary)) % 5 = 0")
    docs = table(spark, tables_dir, "documents")
    model = language.train(docs.filter(~F.coalesce(held_out, F.lit(False))))
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives and read every record back through the index."""
    index = warc.write_archives(table(spark, tables_dir, "pages"), work_dir(spark, "archives"))
    return warc.read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_perplexity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document by a character model of the documents that are labelled good and not toxic."""
    trusted = table(spark, tables_dir, "labels").filter("quality = 1 AND toxic = 0")
    return perplexity.judge(table(spark, tables_dir, "documents"), trusted)


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the words of each source lie from those of its language's other sources, and which words set it apart."""
    return divergence.audit_sources(table(spark, tables_dir, "documents"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.scan_licenses(table(spark, tables_dir, "documents"))
