"""Spelling variants, source divergence and license notices against brute force; all texts here are made up."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from terrasana.llm import divergence, licenses, spelling


def distance_one(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_variants(counts, ratio=10):
    near = {w: [v for v in counts if distance_one(v, w)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= ratio * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


@pytest.mark.parametrize("block", [512, 4])
def test_variants_against_brute_force(spark, monkeypatch, block):
    """Also with so few words to a block that most groups need several tiles."""
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
    random.seed(block)
    words = ["".join(random.choice("abé") for _ in range(random.randint(4, 8))) for _ in range(300)]
    counts = {w: random.choice([1, 2, 9, 20, 200, 2000]) for w in words}
    counts |= {"colour": 5000, "color": 50, "colr": 5, "x": 3, "": 1, "中文字": 4, "中文": 40}
    rows = [(w, n, "k") for w, n in counts.items()] + [("colour", 1, None), (None, 9, None)]
    counts["colour"] += 1
    got = spelling.group_variants(spark.createDataFrame(rows, "word string, n long, root string")).collect()
    assert {tuple(r) for r in got} == brute_variants(counts) and len(got) == len(counts)
    assert spelling.group_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_words_are_counted_over_whole_texts(spark):
    texts = [None, "", "Straße straße, STRASSE", "Élan élan ÉLAN " * 3000 + "tail", "naïve—naïve tail", "x" * 90000, "中文 tail"]
    want = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if len(w) >= 4)
    docs = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, n int")
    assert {tuple(r) for r in spelling.count_words(docs, shortest=4, least=2).collect()} == {(w, n) for w, n in want.items() if n > 1}


TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def brute_audit(rows, least, top):
    """The same figures from dictionaries in plain Python."""
    count, docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source, found = lang or "", source or "", terms(text)
        groups[lang].add(source)
        count[lang, source].update(found)
        docs[lang].update(set(found))
    out = set()
    for lang, sources in groups.items():
        kept = sorted(t for t, n in docs[lang].items() if n >= least)
        whole = sum((count[lang, s] for s in sources), Counter())

        def shares(counter):
            total = sum(counter[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (counter[t] + 5) // (total + 5 * len(kept)) for t in kept}

        p, q = {s: shares(count[lang, s]) for s in sources}, shares(whole)
        for s in sources:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o) for o in sources if o != s]
            typical = [(q[t] - p[s][t], t) for t in kept if count[lang, s][t] and p[s][t] > q[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(typical)[:top])):
                out |= {(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return out


@pytest.fixture(scope="module")
def sourced():
    random.seed(3)
    words = ["".join(random.choice("abcDé中") for _ in range(random.randint(1, 20))) for _ in range(60)]
    rows = [(" ".join(random.choices(words, k=random.randint(0, 40))), random.choice(["en", "de", None]), random.choice("xyz"))
            for _ in range(150)]
    odd = [(None, "en", None), ("", None, "x"), ("1 2 3", "fr", "lone"), ("...", "fr", "other"), ("ab" * 4000 + " ab" * 3000, "en", "x")]
    return rows + odd + rows[:5]


@pytest.mark.parametrize("shard", [12 << 20, 300])
def test_audit_against_brute_force(spark, sourced, monkeypatch, shard):
    monkeypatch.setattr(divergence, "SHARD_BYTES", shard)
    docs = spark.createDataFrame([(*r, 1) for r in sourced], "text string, lang string, source string, n int").repartition(3)
    got = divergence.audit_sources(docs, least_docs=5, top_terms=7).collect()
    want = brute_audit(sourced, 5, 7)
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert {r[2] for r in want} == {"pair", "term"}
    assert divergence.audit_sources(docs.limit(0)).count() == 0


def test_pointers_are_sorted_by_whole_words():
    text = b"abcdefgh abcdefghi abcdefgh abcdefghijklmnopq b abcdefghi a abcdefghijklmnopr" + b" zz" * 4
    data, borders = np.frombuffer(text, np.uint8), np.array([0, 4, len(text)])
    starts, ends = divergence.words_in(data, borders)
    order, fresh = divergence.sort_pointers(data, starts, ends - starts)
    words = [text[a:b] for a, b in zip(starts, ends)]
    assert words[:2] == [b"abcd", b"efgh"]  # cut by the border
    assert [words[i] for i in order] == sorted(words)
    assert sorted(set(words)) == [words[i] for i in order[fresh]]
    assert order.tolist() == sorted(order.tolist(), key=lambda i: (words[i], i))


def brute_notices(text, containment=0.9):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places, base, best, similar = [], set(), 0.0, set()
    for phrase, label in licenses.PHRASES.items():
        p = phrase.split()
        found = [i for i in range(len(words)) if words[i:i + len(p)] == p]
        places += found
        base |= {label} if found else set()
    for label, template in licenses.TEMPLATES.items():
        n, wanted = len(template.split()), set(template.split())
        for at in range(0, max(1, len(words)), n):
            share = len(wanted & set(words[at:at + 2 * n])) / len(wanted)
            if share >= containment - 1e-9:
                similar.add(label)
                best = max(best, share)
    return (len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)),
            ",".join(sorted(base | similar)), 1.0 if base else best)


def test_notices_against_brute_force(spark):
    random.seed(5)
    filler = [w for t in licenses.TEMPLATES.values() for w in t.split()] + ["mit", "Über", "12", "K", "İ"] * 9
    texts = [None, "", "MIT License", "mit-license, CC BY; cc\nby", "MİT license", "Mit licenKe", "the Apache license " * 2000]
    for template in licenses.TEMPLATES.values():
        for dropped in (0, 1, 2, 5):
            notice = template.split()
            for _ in range(dropped):
                notice.pop(random.randrange(len(notice)))
            texts.append(" ".join([*random.choices("uvwxyz", k=random.randint(0, 50)), *notice, "z"]).title())
    texts += [" ".join(random.choices(filler, k=random.randint(1, 300))) for _ in range(60)]
    rows = [(i if i % 9 else None, t, "k") for i, t in enumerate(texts)]
    got = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, labels string").repartition(3)).collect()
    want = [(i, *brute_notices(t)) for i, t, _ in rows]
    key = lambda r: [str(x) for x in r]
    for g, w in zip(sorted(map(tuple, got), key=key), sorted(want, key=key), strict=True):
        assert g[:-1] == w[:-1] and abs(g[-1] - w[-1]) < 1e-9, (g, w)
    assert len({r.labels for r in got}) > 6
    assert licenses.scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_notices_shuffle_by_row_alone(spark):
    notice = licenses.TEMPLATES["gpl-3.0"]
    rows = [(1, notice), (1, notice), (2, "the work is the work"), (3, None), (None, "CC BY"), (None, "")]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((str(r.doc_id), r.labels) for r in found.collect()) == [
        ("1", "gpl,gpl-3.0"), ("1", "gpl,gpl-3.0"), ("2", ""), ("3", ""), ("None", ""), ("None", "cc-by")]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert set(re.findall(r"Exchange hashpartitioning\((\w+)", plan)) == {"row"}
    assert "exists(hits" in plan  # rows without a rare word of a template are left out first
