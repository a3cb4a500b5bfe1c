"""The corpus operators against brute force, exact round trips and held-out accuracy; all texts here are made up."""

import io
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from terrasana.llm import byte_pairs, exact, language, packing, perplexity, quality, queries, repeats, simhash, token_store, warc
from terrasana.llm.wavelet import WaveletFile, wavelet_parts
from terrasana.session import work_dir

WORDS = queries.tokenizer_file("word_bpe_49k.json")
RANKS = queries.tokenizer_file("byte_bpe_multi_50k.tiktoken")
SCHEMA = "doc_id long, text string, lang string, ids string, kept string, words int"


@pytest.fixture(scope="module")
def texts():
    """Null, empty, repeated and long texts, odd spaces and signs, with shared passages."""
    random.seed(7)
    words = ["".join(random.choice("abcdeéß中") for _ in range(random.randint(1, 9))) for _ in range(200)]
    say = lambda n: " ".join(random.choice(words) for _ in range(n))
    shared = [say(40) for _ in range(5)]
    rows = [None, "", " ", "\n\t", "a b c a b c", "Don't!! It's 12 ,; \x1c q İ ΑΣ", "x" * 5000, say(9000), "!!! ..."]
    rows += [" ".join(random.choice([say(12), random.choice(shared)[random.randint(0, 60):], "ab" * 40])
                      for _ in range(random.randint(1, 6))) for _ in range(120)]
    return dict(enumerate([*rows, *rows[10:20], *shared]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "xx" if i % 2 else None, None, "k", i) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


@pytest.fixture(scope="module")
def word_tokens(texts):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(WORDS)
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}


def numbers(raw):
    return np.frombuffer(raw, "<u4").tolist()


def test_cheapest_cuts_against_all_cuts():
    rng = np.random.default_rng(1)
    for _ in range(100):
        places = [0, *np.cumsum(rng.integers(1, 8, rng.integers(3, 12))).tolist()]
        penalties = rng.integers(0, 5, len(places)).tolist()
        least = {0: 0}
        for j in range(1, len(places)):
            least[j] = min(least[i] + penalties[j] + 8 - places[j] + places[i] for i in range(j) if places[j] - places[i] <= 8)
        cuts = [0, *packing.cheapest_cuts(places, penalties, 8)]
        assert sum(penalties[places.index(b)] + 8 - b + a for a, b in zip(cuts, cuts[1:])) == least[len(places) - 1]


def test_packing_holds_each_token_once(docs, word_tokens, monkeypatch):
    pieces = packing.pack_sequences(docs, WORDS, 64).collect()
    found, fill = {}, Counter()
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(found.setdefault(p.doc_id, [])) and p.length == len(p.ids) // 4 > 0
        found[p.doc_id] += numbers(p.ids)
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == fill[p.sequence_id]
        fill[p.sequence_id] += p.length
    assert found == {i: [*ids, 1] for i, ids in word_tokens.items()}
    assert max(fill.values()) <= 64


def test_packing_needs_few_sequences(docs):
    tokens, sequences = Counter(), {}
    for p in packing.pack_sequences(docs, WORDS, 2048).collect():
        tokens[p.sequence_id >> 36] += p.length  # of each task
        sequences.setdefault(p.sequence_id >> 36, set()).add(p.sequence_id)
    assert sum(tokens.values()) > 20 * 2048
    for task, n in tokens.items():
        assert len(sequences[task]) <= -(-n // (2048 - packing.FREE_STEP))


def test_quality_counts_against_plain_python(docs, texts):
    split = lambda t: t.translate({c: " " for c in range(9, 14)}).split(" ")
    for r in quality.apply_rules(docs).collect():
        text = texts[r.doc_id] or ""
        words = [w for w in split(text) if w]
        runs = list(zip(words, words[1:], words[2:]))
        times = Counter(runs)
        repeated = {k for i, run in enumerate(runs) if times[run] > 1 for k in (i, i + 1, i + 2)}
        lines = [x for x in text.split("\n") if any(split(x))]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))


def test_runs_with_nearly_equal_hashes_are_not_repeats(spark):
    # The 64-bit hashes of "k58217847 b c" and "k40754570 b c" differ in their last 14 bits only.
    between = " ".join(f"w{i}" for i in range(9000))
    rows = [(1, f"k58217847 b c {between} k40754570 b c"), (2, f"k58217847 b c {between} k40754570 b c k58217847 b c")]
    got = quality.text_counts(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.n_repeat_words for r in got.select("doc_id", "n_repeat_words").collect()} == {1: 0, 2: 6}


def test_rule_order_does_not_change_verdicts(docs):
    counted = quality.text_counts(docs.select("doc_id", "text"))
    orders = [list(quality.RULES), list(quality.RULES)[::-1]]
    a, b = [{r.doc_id for r in counted.where(quality.first_failure(quality.RULES, o).isNull()).collect()} for o in orders]
    assert a == b and a


def test_rules_are_ordered_by_rejections_for_their_work(docs):
    rules = {"b": quality.Rule("n_words < 9"), "a": quality.Rule("n_words < 9"), "dear": quality.Rule("n_words < 9", "n_words"),
             "idle": quality.Rule("n_words < 0")}
    assert quality.cascade_order(quality.text_counts(docs), rules)[:2] == ["a", "b"]
    orders = {tuple(quality.cascade_order(quality.text_counts(quality.sampled(docs.repartition(n), 50)), quality.RULES))
              for n in (1, 4, 20)}
    assert len(orders) == 1
    assert 20 < quality.sampled(docs, 50).count() < 90 and quality.sampled(docs, 10 ** 6).count() == docs.count()


def test_quality_columns_of_documents(spark, odd_dir):
    rows = {}
    for r in queries.table(spark, odd_dir, "documents").collect():
        rows.setdefault(r.doc_id, []).append(r.text or "")
    for r in queries.document_quality(spark, odd_dir).collect():
        assert r.n_symbols in [sum(map(t.count, "#*$%&|<>")) for t in rows[r.doc_id]]
        assert r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words)
        assert r.kept == (not r.base_failed and r.failed_rule is None)


def test_near_duplicates_against_all_pairs(spark):
    random.seed(2)
    base = [random.choice("abcdefghij") * random.randint(1, 5) for _ in range(3000)]
    rows = [(i, " ".join(w if random.random() > i % 5 / 2000 else "new" for w in base)) for i in range(60)]
    rows += [(100 + i, t) for i, t in enumerate([None, "", "One", "one", "a b", *(f"{i} {i * 7} z" for i in range(40))])]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    prints = {r.doc_id: simhash.fingerprint(dict(rows)[r.doc_id], 3) for r in got}
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3)
    assert {r.doc_id: r.component_id for r in got} == group
    assert len(set(group.values())) < len(rows)


def test_golay_keys_meet_within_three_bits():
    rng = np.random.default_rng(0)
    a = rng.integers(0, 1 << 63, 3000).astype(np.uint64)
    b = a.copy()
    for _ in range(3):
        b ^= np.uint64(1) << rng.integers(0, 64, len(a)).astype(np.uint64)
    assert all(set(x) & set(y) for x, y in zip(simhash.keys(a).tolist(), simhash.keys(b).tolist()))


def test_large_keys_are_split_without_losing_links(spark):
    rng = np.random.default_rng(5)
    third = rng.integers(0, 1 << 21, 3000).astype(np.uint64) << np.uint64(43)  # the other two segments are equal
    prints = np.unique(np.concatenate([third, third[:300] ^ np.uint64(0b11 << 50), third[300:600] ^ np.uint64(1 << 43 | 1 << 3)]))
    rows = spark.createDataFrame([(int(x),) for x in prints.view(np.int64)], "fingerprint long")
    sent = spark.createDataFrame([(7, int(x)) for x in prints.view(np.int64)], "key int, fingerprint long")
    sizes = [r["count"] for r in simhash.split_large_keys(sent, 500).groupBy("key").count().collect()]
    assert max(sizes) < 500 and sum(sizes) == 4 * len(prints)

    def groups(pairs):
        a, b = (np.array([p[i] for p in pairs], np.int64).view(np.uint64) for i in (0, 1))
        return {k: v for k, v in zip(*(x.tolist() for x in simhash.roots(a, b)))}

    x, y = np.nonzero(np.triu(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3, 1))
    want = groups(list(zip(prints[x].view(np.int64).tolist(), prints[y].view(np.int64).tolist())))
    for largest in (500, 10 ** 6):
        assert groups([tuple(r) for r in simhash.links(rows, 3, largest).collect()]) == want


def test_language_of_held_out_documents(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    model = language.train(docs.where("doc_id % 5 > 0"))
    held_out = language.identify(docs.where("doc_id % 5 = 0"), model)
    assert held_out.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_language_of_texts_without_letters(docs):
    found = {r.doc_id: r for r in language.identify(docs, language.train(docs)).collect()}
    assert [found[i].lang_pred for i in (0, 1, 2, 8)] == ["und"] * 4
    assert all(0 <= r.score <= 1 for r in found.values())


@pytest.mark.parametrize("size,values", [(0, 5), (1, 1), (1000, 7), (600_000, 300), (50, 70_000)])
def test_wavelet_file_answers_like_the_list(size, values):
    ids = np.random.default_rng(0).integers(0, values, size).astype("<u4")
    file = io.BytesIO(b"".join(wavelet_parts(ids, [1], np.array([0]))))
    file.size = lambda: len(file.getvalue())
    held = WaveletFile(file)
    assert (held.all_tokens() == ids).all()
    for i in range(0, size, max(1, size // 7)):
        value = int(ids[i])
        before = int((ids[:i] == value).sum())
        assert (held.token(i), held.count(value, 0, i), held.occurrence(value, before)) == (value, before, i)


def test_token_files_round_trip(spark, docs, word_tokens):
    files = token_store.write_token_files(docs, WORDS, work_dir(spark, "test-tokens"))
    got, start = token_store.read_token_files(spark, files).orderBy("doc_id").collect(), 0
    assert len(got) == len(word_tokens)
    for r in got:
        assert (r.start, numbers(r.ids)) == (start, [*word_tokens[r.doc_id], 2])
        start += r.n_tokens


def test_archives_round_trip(spark, texts):
    rows = [(i, None if i == 3 else f"http://a.example/{i}", t) for i, t in texts.items()] + [(500, "u", texts[7])]
    index = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), work_dir(spark, "test-warc"))
    got = {r.page_id: r for r in warc.read_records(index).collect()}
    last = {}
    for i, _, html in rows:
        last[html or ""] = max(i, last.get(html or "", 0))
    assert len(got) == len(rows)
    for i, _, html in rows:
        other = last[html or ""] if len((html or "").encode()) >= 1000 else i
        assert (got[i].refers_to, got[i].payload) == ((None, (html or "").encode()) if other == i else (other, None))
    assert [r.page_id for r in warc.read_records(index.where("page_id = 500")).collect()] == [500]
    assert warc.read_records(index).rdd.getNumPartitions() == index.select("file").distinct().count()


def test_byte_pairs_like_the_library_and_back(docs, texts):
    library = byte_pairs.unit_ids(RANKS, byte_pairs.UNIT_PATTERN).encoding
    for r in byte_pairs.decode_ids(byte_pairs.encode_texts(docs, RANKS), RANKS).collect():
        assert numbers(r.ids) == library.encode_ordinary(texts[r.doc_id] or "")
        assert bytes(r.decoded) == (texts[r.doc_id] or "").encode()


def test_chunks_of_long_texts_join_to_the_same_ids(spark):
    random.seed(1)
    parts = ["a", "bc", " ", "  ", "\n", "1", "!", "'s", "'", "é", "x" * 30]
    texts = {i: "".join(random.choice(parts) for _ in range(random.randint(1, 150))) for i in range(200)}
    texts |= {200: texts[3], 201: "x" * 500, 202: " " * 500, 203: None, 204: ""}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    library = byte_pairs.unit_ids(RANKS, byte_pairs.UNIT_PATTERN).encoding
    got = byte_pairs.encode_texts(docs, RANKS, chunk=40, overlap=20).collect()
    assert {r.doc_id: numbers(r.ids) for r in got} == {i: library.encode_ordinary(t or "") for i, t in texts.items()}
    assert len(got) == len(texts)


@pytest.mark.parametrize("chunk_characters", [10 ** 9, 3000])
def test_perplexity_against_plain_python(spark, docs, texts, chunk_characters):
    order, symbol = perplexity.ORDER, perplexity.symbol_table()
    rows = {i: [int(symbol[32])] * (order - 1) + [int(symbol[ord(c)]) for c in t or ""] for i, t in texts.items()}
    runs = {i: [tuple(r[k:k + order]) for k in range(len(r) - order + 1)] for i, r in rows.items()}
    levels = {order: Counter(g for i, found in runs.items() if i % 2 for g in found)}
    for k in range(order - 1, 0, -1):
        levels[k] = Counter(g[1:] for g in levels[k + 1])
    following, taken = Counter(), Counter()
    cuts = {}
    for k, seen in levels.items():
        times = Counter(seen.values())
        y = times[1] / (times[1] + 2 * times[2])
        cuts[k] = [min(i, max(0.1, i - (i + 1) * y * times[i + 1] / times[i])) if times[i] else 0.5 * i for i in (1, 2, 3)]
        for g, n in seen.items():
            following[g[:-1]] += n
            taken[g[:-1]] += cuts[k][min(n, 3) - 1]

    def probability(g):
        if not g:
            return 1 / 4096
        shorter, n = probability(g[1:]), levels[len(g)][g]
        if not following[g[:-1]]:
            return shorter
        return (n - (cuts[len(g)][min(n, 3) - 1] if n else 0) + taken[g[:-1]] * shorter) / following[g[:-1]]

    model = perplexity.train(perplexity.packed_symbols(docs.where("doc_id % 2 = 1")))
    got = {r.doc_id: r.perplexity for r in perplexity.perplexities(docs, model, chunk_characters).collect()}
    assert set(got) == set(texts)
    for i, found in runs.items():
        want = np.exp(-np.mean(np.log([probability(g) for g in found]))) if found else None
        assert got[i] == (want and pytest.approx(want, rel=1e-4))
    context = max(following, key=len)
    assert sum(probability((*context, c)) for c in range(1, 4097)) == pytest.approx(1, abs=1e-3)


def test_perplexity_tells_noise_from_trusted_text(spark, small_dir):
    got = queries.document_perplexity(spark, small_dir).join(
        spark.read.parquet(os.path.join(small_dir, "labels.parquet")), "doc_id").where("toxic = 0")
    kept = {r.quality: r.share for r in got.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[1] > 0.95 and kept[0] < kept[1]


def test_digest_index_drops_texts_of_earlier_batches(spark):
    path = work_dir(spark, "test-index")
    index = exact.DigestIndex(spark, os.path.basename(path).replace("-", "_"), path)
    first = index.add(spark.createDataFrame([(1, "a"), (5, "a"), (2, None), (3, "")], "doc_id long, text string"))
    assert {r.doc_id: (r.keep_id, r.group_size) for r in first.collect()} == {1: (5, 2), 5: (5, 2), 2: (3, 2), 3: (3, 2)}
    again = index.add(spark.createDataFrame([(9, "a"), (8, "b"), (7, "b")], "doc_id long, text string"))
    assert {r.doc_id: r.keep_id for r in again.collect()} == {9: 5, 8: 8, 7: 8}


@pytest.mark.parametrize("chunk_bytes", [10 ** 9, 1500])
def test_repeats_against_all_passages(docs, texts, chunk_bytes):
    first, raw = {}, {i: (t or "").encode() for i, t in texts.items()}
    for i, t in raw.items():
        for p in range(len(t) - 49):
            first.setdefault(t[p:p + 50], i)
    got = {r.doc_id: r for r in repeats.remove_repeats(docs, chunk_bytes).collect()}
    assert set(got) == set(raw)
    for i, t in raw.items():
        covered = bytearray(len(t))
        for p in range(len(t) - 49):
            if first[t[p:p + 50]] < i:
                covered[p:p + 50] = b"\1" * 50
        assert bytes(got[i].kept) == bytes(b for b, gone in zip(t, covered) if not gone)
        assert sum(s.length for s in got[i].removed) == sum(covered)


def test_chunks_are_bounded_where_ids_are_crowded(spark, monkeypatch):
    ids = [*range(0, 10 ** 15, 10 ** 13), *range(5 * 10 ** 14 + 1, 5 * 10 ** 14 + 2001)]
    rows = spark.createDataFrame([(i, "x" * (50 + i % 50)) for i in ids], "doc_id long, text string").repartition(5)
    chunked, chunks = repeats.with_chunks(rows, 2000)
    found = chunked.groupBy("chunk").agg(F.sum(F.length("text")).alias("bytes"), F.min("doc_id").alias("low"),
                                         F.max("doc_id").alias("high")).orderBy("chunk").collect()
    assert [r.chunk for r in found] == list(range(chunks)) and max(r.bytes for r in found) < 2100
    assert all(a.high < b.low for a, b in zip(found, found[1:]))
    monkeypatch.setattr(repeats, "MOST_CHUNKS", 10)
    assert 1 < repeats.with_chunks(rows, 2000)[1] <= 10


def test_pipeline_drops_planted_copies_and_keeps_clashing_columns(spark, small_dir):
    table = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    random.seed(3)
    words = [f"{a}{b}" for a in ("river", "stone", "light", "garden", "market") for b in ("", "s", "side", "work", "less", "man")]
    say = lambda n: " ".join(random.choice(words) for _ in range(n))
    passage, near, alone = say(60), say(900).split(), say(300)
    changed = " ".join([*near[:450], "changed", *near[451:]])
    texts = {1: alone, 2: "copy " + alone[::-1], 3: "copy " + alone[::-1], 4: " ".join(near), 5: changed,
             6: say(200) + " " + passage, 7: say(150) + " " + passage + " " + say(150)}
    made = spark.createDataFrame([(-i, t, "en", 0.25, "mine") for i, t in texts.items()],
                                 "doc_id long, text string, lang string, score double, lang_pred string")
    docs = made.unionByName(table.select("doc_id", "text", "lang", F.lit(0.25).alias("score"), F.lit("mine").alias("lang_pred")))
    docs = docs.persist()
    steps = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = work_dir(spark, "test-stage")
        stage(spark, docs, small_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.filter("score <> 0.25 OR lang_pred <> 'mine'").isEmpty(), name
        steps[name] = {-r.doc_id: r.text for r in docs.filter("doc_id < 0").collect()}
    assert steps["language identification"] == texts
    assert set(steps["exact deduplication"]) == {1, 2, 4, 5, 6, 7}
    assert set(steps["near-duplicate removal"]) == {1, 2, 5, 6, 7}
    kept = steps["repeated-passage removal"]
    assert kept[1] == alone and kept[7] == texts[7] and passage not in kept[6] and kept[6].startswith(texts[6][:800])


def test_pipeline_on_odd_and_empty_tables(spark, docs, odd_dir):
    assert corpus_pipeline.run(spark, odd_dir).count() > 0
    for rows in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, rows, odd_dir)
            assert kept.columns == rows.columns and kept.count() <= rows.count(), name
