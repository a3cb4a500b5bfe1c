"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIZES = (1, 2, 3)
FEATURE_BITS = 16
SMOOTHING = 0.1
TRAINING_ROWS = 20_000
BYTES_AT_ONCE = 200_000
UNKNOWN = "und"


@lru_cache(maxsize=1)
def folded_characters() -> np.ndarray:
    """For each code point, that of its lower-case letter, or a space for all but letters."""
    folded = np.full(0x110000, 32, np.uint32)
    for code in range(0x110000):
        character = chr(code)
        if character.isalpha():
            lower = character.lower()
            folded[code] = ord(lower) if len(lower) == 1 else code
    return folded


def features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The hashed n-grams of all texts in a row, and how many each text has (0: it has no letter)."""
    letters = [folded_characters()[np.frombuffer((t or "").encode("utf-32-le", "surrogatepass"), "<u4")] for t in texts]
    letters = [np.concatenate([[32], x[(x != 32) | np.append(True, x[:-1] != 32)], [32]]).astype(np.uint32)
               if (x != 32).any() else x[:0] for x in letters]
    sizes = np.array([max(0, len(x) - max(SIZES) + 1) for x in letters])
    if not sizes.sum():
        return np.empty(0, np.int64), sizes
    row = np.concatenate(letters)
    starts = np.repeat(np.cumsum([0, *map(len, letters[:-1])]), sizes)
    places = starts + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    found, name = np.empty((len(places), len(SIZES)), np.int64), np.zeros(len(places), np.uint32)
    for i in range(max(SIZES)):
        name = (name ^ row[places + i]) * np.uint32(0x9E3779B1)
        name ^= name >> np.uint32(15)
        if i + 1 in SIZES:
            found[:, SIZES.index(i + 1)] = (name * np.uint32(0x85EBCA6B)) >> np.uint32(32 - FEATURE_BITS)
    return found.ravel(), sizes * len(SIZES)


def few_at_once(texts: pa.Array) -> Iterator[list[str | None]]:
    """All texts in order, in lists of about ``BYTES_AT_ONCE``, as their n-grams take some fifty times the memory."""
    before = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    edges = np.flatnonzero(np.diff(before // BYTES_AT_ONCE, prepend=-1)).tolist()
    for a, b in zip(edges, [*edges[1:], len(texts)]):
        yield texts.slice(a, b - a).to_pylist()


class LanguageModel:
    """Log-probabilities of n-grams by language; its size is bounded by the number of hash values and languages."""

    def __init__(self, languages: list[str], counts: np.ndarray, documents: np.ndarray):
        self.languages = languages
        smooth = counts + SMOOTHING
        self.log_probability = np.log(smooth / smooth.sum(axis=0)).astype(np.float32)  # n-gram, language
        self.log_prior = np.log(documents / documents.sum())

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its share of the probability."""
        found, sizes = features(texts)
        full = sizes > 0
        scores = np.tile(self.log_prior, (len(texts), 1))
        if full.any():
            edges = (np.cumsum(sizes) - sizes)[full]
            for k in range(len(self.languages)):
                scores[full, k] += np.add.reduceat(self.log_probability[found, k], edges, dtype=np.float64)
        best = scores.argmax(axis=1)
        share = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
        return [self.languages[b] if f else UNKNOWN for b, f in zip(best, full)], np.where(full, share, 0.0)


def train(docs: DataFrame, rows: int = TRAINING_ROWS) -> LanguageModel:
    """Learn from about ``rows`` rows of ``docs`` (doc_id, text, lang), spread evenly by hash of doc_id.

    All rows are used if there are no more. Rows without lang or text teach nothing.
    """
    labelled = docs.filter("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    share = min(1.0, rows / max(1, labelled.select("lang").count()))
    sample = labelled.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        documents: dict[str, int] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                part = batch.slice(at, 100).to_pandas()
                for language, texts in part.groupby("lang")["text"]:
                    new = np.bincount(features(texts.tolist())[0], minlength=1 << FEATURE_BITS)
                    counts[language] = counts.get(language, 0) + new
                    documents[language] = documents.get(language, 0) + len(texts)
        for language, found in counts.items():
            yield pa.RecordBatch.from_pydict({"lang": [language], "documents": [documents[language]],
                                              "counts": [found.astype("<i8").tobytes()]})

    # The sample is bounded, so a few tasks and a few rows of counts from each hold it.
    parts = sample.repartition(8).mapInArrow(count, "lang string, documents long, counts binary").toPandas()
    if parts.empty:
        return LanguageModel([UNKNOWN], np.zeros((1 << FEATURE_BITS, 1)), np.ones(1))
    parts["counts"] = [np.frombuffer(c, "<i8") for c in parts["counts"]]
    whole = parts.groupby("lang").agg({"documents": "sum", "counts": lambda c: np.sum(np.stack(list(c)), axis=0)})
    return LanguageModel(whole.index.tolist(), np.stack(whole["counts"].tolist(), axis=1), whole["documents"].to_numpy())


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row of ``docs``, from its whole text alone.

    A text that is null or has no letter is ``und`` with score 0; of equally likely languages the first by name
    is taken; repeated rows get the same result; an empty table gives no rows; all columns are kept, but for earlier ones of these two names.
    """
    docs = docs.drop("lang_pred", "score")
    held = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        parts = [held.value.predict(part) for part in few_at_once(texts)]
        return pa.StructArray.from_arrays([pa.array([x for p in parts for x in p[0]], pa.string()),
                                           pa.array([x for p in parts for x in p[1].tolist()], pa.float64())],
                                          ["lang_pred", "score"])

    found = docs.select(F.struct("*").alias("row"), predict("text").alias("found"))
    return found.select("row.*", "found.lang_pred", "found.score")
