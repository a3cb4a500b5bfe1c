"""Find license notices in texts, by phrase and by an exact set-similarity join with notice templates.

A template is found in a block of text that has nearly all of its words. The join orders words by how rare they
are in the corpus. A block with enough of a template's words has one of its rarest few (the prefix), so only blocks
with one of those are looked at; of these, the ones that are too short, or whose words after the first shared one
are too few, are given up before their words are compared.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrasana.session import work_dir

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

# The opening words of common license notices, as their authors ask for them to be quoted.
TEMPLATES = {
    "apache-2.0": "licensed under the apache license version 2 0",
    "apache-2.0-header": "licensed under the apache license version 2 0 the license you may not use this file except in "
                         "compliance with the license you may obtain a copy of the license at",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided "
           "that the following conditions are met",
    "cc-by-4.0": "this work is licensed under a creative commons attribution 4 0 international license",
    "cc-by-nc-4.0": "licensed under cc by nc 4 0",
    "gpl-3.0": "this work is licensed under the gnu general public license version 3",
    "gpl-header": "this program is free software you can redistribute it and or modify it under the terms of the gnu "
                  "general public license as published by the free software foundation",
    "mit-header": "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                  "associated documentation files the software to deal in the software without restriction",
}
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def known_words(docs: DataFrame, wanted: Sequence[str]) -> DataFrame:
    """Add ``n_words`` and ``hits``, each place (from 0) of a wanted ASCII word in the whole text."""
    # The Kelvin sign is the only letter beyond ASCII that would be lower-cased to a single one within it.
    text = F.lower(F.replace(F.coalesce("text", F.lit("")), F.lit("\u212a"), F.lit("\ufffd")))
    docs = docs.withColumn("_words", F.array_remove(F.split(text, BETWEEN_WORDS), ""))
    placed = F.transform("_words", lambda word, i: F.struct(word.alias("word"), i.alias("place")))
    return docs.select("*", F.size("_words").cast("long").alias("n_words"),
                       F.filter(placed, lambda hit: hit["word"].isin(list(wanted))).alias("hits")).drop("_words")


def word_places(rows: DataFrame) -> DataFrame:
    """The ``hits`` of all rows: row, ``word`` and ``place``."""
    return rows.select("row", F.explode("hits").alias("hit")).select("row", "hit.*")


def phrase_places(hits: DataFrame, phrases: Mapping[str, str]) -> DataFrame:
    """Per row and label, all places where the phrase's words stand one after the other: ``label``, ``start``."""
    spark = hits.sparkSession
    parts = [(p, label, i, word, len(p.split())) for p, label in phrases.items() for i, word in enumerate(p.split())]
    parts = spark.createDataFrame(parts, "phrase string, label string, i int, word string, size int")
    start = (F.col("place") - F.col("i")).alias("start")
    starts = hits.join(F.broadcast(parts), "word").groupBy("row", "phrase", "label", "size", start)
    return starts.count().where(F.col("count") == F.col("size")).select("row", "label", F.col("start").cast("long"))


def similar_blocks(rows: DataFrame, templates: Mapping[str, str], containment: float) -> DataFrame:
    """Per row and template, the blocks that have at least the share ``containment`` of the template's different words.

    A template of n words is looked for in blocks of 2n words that begin every n words, so any n words lie whole in
    a block. Only rows with a word of some template's prefix are looked at, and the templates' tables are broadcast, as
    they don't grow with the texts. Returns row, label, ``block`` and ``score`` (the share).
    """
    spark = rows.sparkSession
    # At most one row per word of the templates, so the driver can order them.
    frequency = {r.word: r["count"] for r in word_places(rows).groupBy("word").count().collect()}
    rank = {w: i for i, w in enumerate(sorted({w for t in templates.values() for w in t.split()},
                                              key=lambda w: (frequency.get(w, 0), w)))}
    known, rare = [], set()
    for label, text in templates.items():
        ordered = sorted(set(text.split()), key=rank.get)
        least = math.ceil(containment * len(ordered) - 1e-9)
        known.append((label, [rank[w] for w in ordered], least, len(text.split())))
        rare |= set(ordered[:len(ordered) - least + 1])
    known = spark.createDataFrame(known, "label string, template array<int>, least int, step int")
    ranks = spark.createDataFrame(list(rank.items()), "word string, rank int")
    possible = rows.where(F.exists("hits", lambda hit: hit["word"].isin(sorted(rare))))
    places = word_places(possible).join(F.broadcast(ranks), "word").select("row", "place", "rank")

    blocks = F.expr("filter(array(place div step, place div step - 1), b -> b >= 0)")
    prefix = known.withColumn("rank", F.explode(F.expr("slice(template, 1, size(template) - least + 1)")))
    candidates = places.join(F.broadcast(prefix), "rank").select("row", "label", F.explode(blocks).alias("block")).distinct()
    path = work_dir(spark, "license-candidates")
    candidates.write.parquet(path)
    candidates = spark.read.parquet(path)

    near = places.join(candidates.join(F.broadcast(known.select("label", "step")), "label"), "row")
    near = near.where("place >= block * step AND place < (block + 2) * step")
    found = near.groupBy("row", "label", "block").agg(F.sort_array(F.collect_set("rank")).alias("words"))
    found = found.join(F.broadcast(known), "label").where("size(words) >= least")  # length filter
    first = F.expr("filter(template, r -> array_contains(words, r))[0]")
    after = F.least(F.size("template") - F.array_position("template", first), F.size("words") - F.array_position("words", first))
    found = found.where(after + 1 >= F.col("least"))  # positional filter
    shared = F.size(F.array_intersect("template", "words"))
    return found.where(shared >= F.col("least")).select("row", "label", "block", (shared / F.size("template")).alias("score"))


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, templates: Mapping[str, str] = TEMPLATES,
                  containment: float = 0.9) -> DataFrame:
    """Find license phrases and notices in every whole text of ``docs`` (doc_id, text).

    Returns a row per document: doc_id; n_words; ``n_base``, the places of all ``phrases``, with the smallest and
    largest of them (``first_word``, ``last_word``; null without any); ``base_labels``, the phrases' labels, and
    ``labels``, those and the labels of similar ``templates``, both sorted; and ``score``, the largest share of a
    template's words in one block, 1 for a phrase, 0 without any. Only A-Z are lower-cased. A null text has no
    words; repeated rows and rows without doc_id are judged one by one; an empty table gives no rows; other columns
    are ignored. Phrases and templates are lower-case ASCII words.
    """
    spark = docs.sparkSession
    wanted = sorted({w for text in [*phrases, *templates.values()] for w in text.split()})
    path = work_dir(spark, "license-words")
    known_words(docs.select("doc_id", "text"), wanted).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "n_words", "hits").write.parquet(path)
    rows = spark.read.parquet(path)
    places = phrase_places(word_places(rows), phrases).groupBy("row").agg(
        F.count("*").alias("n_base"), F.min("start").alias("first_word"), F.max("start").alias("last_word"),
        F.collect_set("label").alias("base"))
    notices = similar_blocks(rows, templates, containment).groupBy("row").agg(
        F.collect_set("label").alias("similar"), F.max("score").alias("best"))
    none = F.array().cast("array<string>")
    joined = rows.drop("hits").join(places, "row", "left").join(notices, "row", "left")
    base, similar = F.coalesce("base", none), F.coalesce("similar", none)
    return joined.select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.array_join(F.sort_array(base), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union(base, similar)), ",").alias("labels"),
        F.when(F.size(base) > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"))
