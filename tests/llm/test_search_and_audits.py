"""Ranked search, document fingerprints and the source audit against brute-force versions."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderlens.llm import divergence, fingerprints, search, secrets

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SCHEMA = "doc_id long, text string, lang string, source string, score string, rank string"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts of few words, so that many share terms and scores tie; copies, nulls, texts
    without terms, a long one, and columns with names that operators use themselves."""
    draw = random.Random(5)
    words = ["Ä", "b", "B2", "été", "7", "longer", "x", "rare", *[f"w{chr(97 + i)}" for i in range(15)]]
    texts = [draw.choice([" ", "-", "\n"]).join(draw.choices(words, range(len(words), 0, -1), k=draw.randint(1, 40))) for _ in range(150)]
    texts += [texts[0]] * 30 + [None, None, "", "!? _", "x " * 5000, "Éx éX"]
    return [(i, t, draw.choice(["en", "fr", None]), draw.choice(["a", "b", "é", None]), "?", "?") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


def test_search_ranks_like_a_full_scan(spark, docs, rows):
    asked = [(1, "b B2 x x"), (2, "rare longer"), (3, None), (4, "unseen"), (4, "unseen"), (5, "Ä ÉTÉ 7 w-a"), (None, "x")]
    items = spark.createDataFrame(asked, "item_id long, text string")
    terms = lambda text: Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER)))
    held = {r[0]: terms(r[1]) for r in rows}
    n_docs, n_terms = sum(bool(c) for c in held.values()), sum(c.total() for c in held.values())
    df = Counter(t for c in held.values() for t in c)
    expected = []
    for item, text in set(asked):
        scores = []
        for i, counts in held.items():
            norm = 75 + 25 * counts.total() * n_docs // n_terms
            score = sum(n * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10 ** 9 * counts[t] // (1000 * counts[t] + 12 * norm))
                        for t, n in terms(text).items() if t in counts)
            scores += [(-score, i)] * (score > 0)
        expected += [(item, rank, i, -minus) for rank, (minus, i) in enumerate(sorted(scores)[:20], 1)]
    assert sorted(map(str, map(tuple, search.ranked_search(docs, items).collect()))) == sorted(map(str, expected))
    assert search.ranked_search(docs.limit(0), items).count() == search.ranked_search(docs, items.limit(0)).count() == 0


@given(st.lists(st.tuples(st.integers(0, 11), st.integers(0, 5), st.integers(1, 9)), max_size=60),
       st.lists(st.integers(1, 50), min_size=6, max_size=6), st.integers(1, 4))
def test_no_best_row_is_lost_when_accumulators_close(held, weights, k):
    held = list({(row, term): (row, term, count) for row, term, count in held}.values())
    row, term, count = (np.array(c, np.int64) for c in (zip(*held) if held else ((), (), ())))
    postings = search.Postings.of(row, term, count, np.full(12, 80))
    full = np.zeros(12, np.int64)
    for r, t, c in held:
        full[r] += weights[t] * (10 ** 9 * c // (1000 * c + 960))
    found = dict(zip(*map(np.ndarray.tolist, search.best_rows(search.Query(np.arange(6), np.array(weights)), postings, 12, k, 0))))
    best = sorted((-s, r) for r, s in enumerate(full.tolist()) if s)[:k]
    assert all(found[r] == -minus for minus, r in best)


def test_audit_of_sources_is_exact(docs, rows, monkeypatch):
    monkeypatch.setattr(divergence, "TERMS_PER_SEGMENT", 4)
    monkeypatch.setattr(divergence, "SOURCES_PER_BLOCK", 2)
    counts, in_docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        counts[lang or "", source or ""].update(words)
        in_docs[lang or ""].update(set(words))
    expected, apart = [], lambda p, q: (p - q) ** 2 // (p + q)
    for lang in in_docs:
        kept = [t for t, n in in_docs[lang].items() if n >= 10]
        groups = {s: c for (of, s), c in counts.items() if of == lang}
        rate = lambda c: {t: 1 + 10 ** 9 * (c[t] + 2) // (sum(c[k] for k in kept) + 2 * len(kept)) for t in kept}
        rates, whole = {s: rate(c) for s, c in groups.items()}, rate(sum(groups.values(), Counter()))
        for s, p in rates.items():
            pairs = sorted((-sum(apart(p[t], rates[o][t]) for t in kept), o.encode()) for o in groups if o != s)
            terms = sorted((-apart(p[t], whole[t]), t.encode()) for t in kept if groups[s][t] and p[t] > whole[t])[:10]
            expected += [(lang, s, part, item.decode(), -minus, i) for part, found in (("pair", pairs), ("term", terms))
                         for i, (minus, item) in enumerate(found, 1)]
    assert sorted(map(tuple, divergence.source_divergence(docs).collect())) == sorted(expected)
    assert all(r.value == 0 and r.part == "pair" for r in divergence.source_divergence(docs, least_docs=10 ** 6).collect())
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_term_counts_are_passed_on_within_one_batch_of_documents():
    docs = pa.record_batch({"lang": ["en"] * 4, "source": ["a", "b", "a", "c"], "text": ["one two one", "three", "One four five", "-"]})
    parts = [part.to_pylist() for part in divergence.term_batches(iter([docs]), most=3)]
    assert [sum(row["term"] is not None for row in part) for part in parts] == [3, 3, 0]
    found = Counter()
    for row in sum(parts, []):
        found[row["source"], row["term"]] += complex(row["count"], row["docs"])
    assert found == {("a", "one"): 3 + 2j, ("a", "two"): 1 + 1j, ("a", "four"): 1 + 1j, ("a", "five"): 1 + 1j,
                     ("b", "three"): 1 + 1j, ("a", None): 0, ("b", None): 0, ("c", None): 0}


def test_equal_subtrees_are_one_node():
    trees = divergence.Trees(np.array([[0, 0], [0, 0], [1, 2], [1, 2], [1, 2], [1, 2]]))
    assert [len(left) for left, _ in trees.levels] == [4, 4, 2]  # without sharing: 8, 4, 2


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_fingerprints_estimate_likeness_containment_and_size(spark):
    draw = random.Random(2)
    say = lambda n: " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(n))
    base = say(3000)
    pairs = [(base, base + " " + say(1000)), (base, say(50)), (base, base), (None, ""), ("a b", "a b"), ("a b", "a c"), (base, None), (" \n", "x")]
    df = spark.createDataFrame([(i, *pair) for i, pair in enumerate(pairs)], "i long, text string, other string")
    df = fingerprints.fingerprints(fingerprints.fingerprints(df, k=256), k=256, text_col="other", out_col="of_other")
    one, two = F.col("fingerprint"), F.col("of_other")
    found = df.select("i", fingerprints.resemblance(one, two, 256).alias("alike"), fingerprints.containment(one, two, 256).alias("within"),
                      fingerprints.distinct_shingles(one, 256).alias("size"), fingerprints.as_text(one).alias("said")).orderBy("i").collect()
    for r, (text, other) in zip(found, pairs, strict=True):
        a, b = shingles(text), shingles(other)
        assert abs(r.alike - (len(a & b) / len(a | b) if a | b else 1)) < 0.1
        assert abs(r.within - (len(a & b) / len(a) if a else 1)) < 0.2
        assert abs(r.size - len(a)) <= 0.2 * len(a) and len(r.said) == 16 * min(256, len(a))


def test_merged_fingerprints_are_those_of_all_texts(spark, docs, rows):
    made = fingerprints.fingerprints(docs.withColumn("text", F.regexp_replace("text", "[-\n]", " ")))
    hashes = defaultdict(set)
    for r in fingerprints.fingerprints(made, k=10 ** 6, out_col="all").collect():
        hashes[r.source].update(r["all"])
    merged = {r.source: r.fingerprint for r in fingerprints.merged_by(made, "source").collect()}
    assert merged == {source: sorted(held)[:64] for source, held in hashes.items()}


def test_entropy_windows_match_a_plain_scan_also_in_long_strings(spark):
    draw = random.Random(4)
    letters = "ABCXYZabcxyz0189+/"
    texts = ["".join(draw.choices(letters[:draw.randint(4, 18)], k=draw.randint(20, 70))) for _ in range(80)]
    texts.append("".join(draw.choices(letters, k=50_000)))
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    found = df.select("text", secrets.random_part(F.col("text"), F.lit(3.3)).alias("part")).collect()
    for r in found:
        hits = [end for end in range(20, len(r.text) + 1)
                if -sum(c / 20 * math.log2(c / 20) for c in Counter(r.text[end - 20:end]).values()) >= 3.3]
        assert (r.part.first, r.part.last) == ((hits[0], hits[-1]) if hits else (None, None))
