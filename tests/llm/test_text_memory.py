"""Memory that the text operators take beside the texts of one task; all texts here are made up."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from terrasana.llm import language, repeats


@pytest.fixture(scope="module")
def texts():
    random.seed(5)
    words = ["".join(random.choices("abcdefghij", k=random.randint(2, 9))) for _ in range(5000)]
    return [" ".join(random.choices(words, k=400)) for _ in range(500)]


def peak(run) -> int:
    tracemalloc.start()
    run()
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    return most


def test_naming_suffixes_takes_a_few_arrays_at_once(texts):
    raw = [t.encode() for t in texts]
    repeats.Suffixes(raw[:5], np.arange(5))
    assert peak(lambda: repeats.Suffixes(raw, np.arange(len(raw)))) < 50 * sum(map(len, raw))


def test_languages_are_told_for_few_texts_at_once(spark, texts):
    docs = spark.createDataFrame([(i, t, "xy"[i % 2]) for i, t in enumerate([None, "", *texts[:50], "7", "é" * 300_000])],
                                 "doc_id long, text string, lang string").coalesce(1)
    model = language.train(docs)
    rows = docs.collect()
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(docs, model).collect()}
    for r in rows:
        [name], [score] = model.predict([r.text])
        assert found[r.doc_id][0] == name and found[r.doc_id][1] == pytest.approx(score)

    column = pa.array(texts)
    assert [t for part in language.few_at_once(column) for t in part] == texts
    assert peak(lambda: [model.predict(part) for part in language.few_at_once(column)]) < 20_000_000 + 10 * column.nbytes
    assert list(language.few_at_once(pa.array([], pa.string()))) == []


def test_chunks_are_found_without_python_beside_the_texts(spark):
    ids = [-(1 << 63), -5, -5, 0, 3, 4, 4, 9, 1 << 40]
    docs = spark.createDataFrame([(i, b"x" * 10) for i in ids], "doc_id long, text binary")
    for size in (1, 10, 25, 1000):
        starts = repeats.chunk_starts(docs, size)
        got, chunks = repeats.with_chunks(docs, size)
        assert chunks == len(starts)
        assert sorted((r.doc_id, r.chunk) for r in got.collect()) == [(i, np.searchsorted(starts, i, side="right") - 1) for i in ids]
        assert "Python" not in got._jdf.queryExecution().toString()
    assert repeats.with_chunks(docs.limit(0), 10)[0].count() == 0
