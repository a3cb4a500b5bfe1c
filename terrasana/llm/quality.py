"""Quality rules for texts, applied as a cascade that stops at the first rule a text fails."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"


class Rule(NamedTuple):
    """When a text fails, and how many characters or list items must be gone through to say so (both SQL)."""

    fails: str
    work: str = "1"


# Counts are those of text_counts; the rest is worked out when a rule is reached.
RULES = {
    "symbols": Rule("n_symbols > 0.1 * n_words"),
    "repeated_lines": Rule("n_dup_lines > 0.3 * n_lines"),
    "word_length": Rule("word_chars NOT BETWEEN 2 * n_words AND 15 * n_words"),
    "words_without_letters": Rule(r"size(filter(words, w -> w RLIKE '\\p{L}')) < 0.7 * n_words", "1 + n_words"),
    "shouting": Rule(r"char_length(regexp_replace(text, '\\P{Lu}', '')) > 0.5 * word_chars",
                     "1 + coalesce(char_length(text), 0)"),
}


def text_counts(docs: DataFrame) -> DataFrame:
    """Add the words of each text and counts of its words, lines, symbols and repetitions.

    ``n_repeat_words`` counts the words that lie in a run of three words that the text has twice or more. Each run
    is a number whose high digits are its hash and whose low digits are the place, so that one sort of plain
    numbers brings equal runs together. Runs that share the high digits are then compared by their words, as
    different runs can share them too. A null text has no words.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    docs = docs.withColumns({
        "words": F.filter(F.split(text, SPACE), lambda w: w != ""),
        "lines": lines,
        "n_symbols": (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("long"),
    })
    docs = docs.withColumns({
        "n_words": F.size("words").cast("long"),
        "word_chars": F.char_length(F.array_join("words", "")).cast("long"),
        "n_lines": F.size("lines").cast("long"),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        "_low": F.expr("shiftleft(1L, cast(ceil(log2(size(words) + 2)) AS int)) - 1"),
    }).drop("lines")
    docs = docs.withColumn("_runs", F.expr("""
        CASE WHEN n_words >= 3 THEN sort_array(transform(sequence(0, size(words) - 3),
            i -> xxhash64(words[i], words[i + 1], words[i + 2]) & ~_low | i)) ELSE array() END"""))
    docs = docs.withColumn("_alike", F.expr("""
        sort_array(transform(filter(_runs, (run, i) -> (run ^ get(_runs, i + 1)) <= _low AND (run ^ get(_runs, i + 1)) >= 0
            OR (run ^ get(_runs, i - 1)) <= _low AND (run ^ get(_runs, i - 1)) >= 0),
            run -> struct(slice(words, int(run & _low) + 1, 3) AS words, run & _low AS place)))"""))
    docs = docs.withColumn("_repeated", F.expr("""
        sort_array(transform(filter(_alike, (run, i) -> run.words = get(_alike, i + 1).words
            OR run.words = get(_alike, i - 1).words), run -> run.place))"""))
    return docs.withColumn("n_repeat_words", F.expr("""
        aggregate(transform(_repeated, (place, i) -> least(3L, coalesce(get(_repeated, i + 1) - place, 3L))),
            0L, (sum, n) -> sum + n)""")).drop("_low", "_runs", "_alike", "_repeated")


def sampled(docs: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` rows of ``docs``, spread over the whole table by hash of doc_id; all if there are no more."""
    share = min(1.0, rows / max(1, docs.select("doc_id").count()))
    return docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < int(share * (1 << 40)))


def cascade_order(counted: DataFrame, rules: Mapping[str, Rule]) -> list[str]:
    """The rules' names by how many of the ``counted`` texts each rejects for its work, most first; ties by name.

    Work is counted, not timed, so that the same texts always give the same order. The order changes how soon a
    text is given up, not which texts pass.
    """
    if not rules:
        return []
    found = counted.agg(*[F.struct(F.count_if(F.expr(rule.fails)), F.coalesce(F.sum(F.expr(rule.work)), F.lit(0)))
                          for rule in rules.values()]).first()
    gains = {name: (rejected + 1) / (work + 1) for name, (rejected, work) in zip(rules, found)}
    return sorted(rules, key=lambda name: (-gains[name], name))


def first_failure(rules: Mapping[str, Rule], order: list[str]) -> Column:
    """The name of the first rule in ``order`` that a row fails, or null; later rules aren't evaluated."""
    verdict = F
    for name in order:
        verdict = verdict.when(F.expr(rules[name].fails), F.lit(name))
    return verdict.otherwise(F.lit(None).cast("string")) if order else F.lit(None).cast("string")


def apply_rules(docs: DataFrame, rules: Mapping[str, Rule] = RULES, sample_rows: int = 1000) -> DataFrame:
    """Add the counts of each text and ``failed_rule``, the first rule of the cascade that it fails (null: none).

    The order of the cascade comes from a sample of about ``sample_rows`` texts; all texts are judged. ``docs`` has doc_id and text. A text without words fails no rule that compares shares of its words; repeated
    rows get the same verdict; an empty table gives no rows; other columns of ``docs`` are dropped.
    """
    docs = docs.select("doc_id", "text")
    order = cascade_order(text_counts(sampled(docs, sample_rows)), rules)
    return text_counts(docs).withColumn("failed_rule", first_failure(rules, order)).drop("words")
