"""Resampling, license scan and source audit against brute-force versions, on small texts made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from shoplens.llm import license_scan, resampling, source_audit
from shoplens.llm.perfect_hash import PerfectHash

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
SCHEMA = "doc_id long, text string, lang string, source string, rank string, row_id string, slot string, `a.b` string"


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def corpus():
    rng = random.Random(5)
    words = ["Ab", "ça", "de,", "la", "x9", "the", "ÉTÉ", "o'k", "Straße", "中文", "q" * 40, "b\x00c"]
    rows = []
    for i in range(150):
        lang, source = rng.choice(["en", "fr", None]), rng.choice(["s1", "s2", "s3", None])
        chosen = rng.sample(words, 6)
        rows.append((i, " ".join(rng.choice(chosen) for _ in range(rng.randint(0, 60))), lang, source))
    rows += [(150, None, "en", "only null"), (151, "", "xx", "s1"), (152, "rare words", "xx", "s2"), (153, "la the " * 40_000, "en", "s1"),
             (154, rows[3][1], "", ""), (None, rows[4][1] + " the la" * 20, "fr", "s2"), rows[7], rows[7], (8, rows[9][1], "en", "s1")]
    return [(*r, "x", "y", "z", "w") for r in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(4).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def buckets(text):
    words = re.findall(WORD, lower(text))
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]


def importance(rows, target):
    """Rows of id, features, weight, score and rank."""
    parts = [(r[0], *buckets(r[1])) for r in rows]
    s, t = Counter(b for p in parts for b in p[2]), Counter(b for x in target for b in buckets(x)[1])
    s_all, t_all = sum(s.values()), sum(t.values())
    out = []
    for i, n, found in parts:
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (s_all + 10_000) / ((s[b] + 1) * (t_all + 10_000)))) for b in found)
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        out.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, n])
    order = sorted((r for r in out if r[5] >= 20), key=lambda r: (-r[3], -1 if r[0] is None else r[0], r[1]))
    for rank, r in enumerate(order[:len(order) * 5 // 100], 1):
        r[4] = rank
    return [tuple(r[:5]) for r in out]


def test_resampling_matches_brute_force(spark, docs, nothing):
    texts = ["the ça la Straße", None, "", "The LA " * 30]
    target = spark.createDataFrame([(t,) for t in texts], "text string")
    got = resampling.importance_ranks(docs, target).select("doc_id", "n_features", "weight", "score", "rank").collect()
    want = importance(corpus(), texts)
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    drawn = resampling.resample(docs, target)
    assert drawn.columns == docs.columns
    assert Counter(r.doc_id for r in drawn.collect()) == Counter(r[0] for r in want if r[4])
    assert resampling.importance_ranks(nothing, target).count() == resampling.resample(nothing, target).count() == 0
    assert resampling.importance_ranks(docs, nothing).count() == len(corpus())


def test_radix_sort_places_rows_in_order(spark, monkeypatch):
    monkeypatch.setattr(resampling, "DIGIT_BITS", 3)
    monkeypatch.setattr(resampling, "BLOCK_BITS", 4)
    rng = random.Random(1)
    rows = [(rng.choice([-5, 7, 7, 7, rng.randint(-900, 900)]), rng.choice([None, rng.randint(0, 99)]), 1) for _ in range(400)]
    got = resampling.sorted_places(spark.createDataFrame(rows, "a long, b long, c long").repartition(3), ["a", "b", "c"]).collect()
    got.sort(key=lambda r: r.place)
    assert [r.place for r in got] == list(range(400))
    assert [(r.a, r.b, r.c) for r in got] == sorted(rows, key=lambda r: (r[0], -1 if r[1] is None else r[1]))


MIT = next(t for t in license_scan.NOTICES if t.startswith("Permission is hereby granted, free"))


def licensed():
    """Texts that name or quote licenses, and some that only look like it."""
    rng = random.Random(3)
    other = ["under", "the", "mit", "license", "cc", "by", "nc", "apache", "version", "2", "ça"]
    texts = [" ".join(rng.choice(other) for _ in range(rng.randint(0, 300))) for _ in range(60)]
    cut = MIT.split()
    texts += ["Released under the MIT License.", "CC BY-NC CC-BY NC", None, "", "by nc", "x " * 50_000 + "cc by nc",
              "Ça: " + MIT.upper(), " ".join(cut[:20] + ["really"] + cut[20:33] + cut[36:]), " ".join(cut[:12])]
    return list(enumerate(texts)) + [(60, texts[60]), (None, texts[60]), (60, "cc by nc")]


def test_license_phrases_match_brute_force_and_quotes_are_found(spark, nothing):
    docs = spark.createDataFrame([(*r, "x", "y", "z") for r in licensed()], "doc_id long, text string, label string, id string, licenses string")
    got = license_scan.scan_licenses(docs.repartition(3)).collect()
    want = []
    for doc_id, text in licensed():
        words = re.findall(WORD, lower(text))
        found = [(i, label) for phrase, label in license_scan.PHRASES.items()
                 for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
        want.append((doc_id, len(words), sorted(found)))
    assert sorted(map(str, want)) == sorted(str((r.doc_id, r.n_words, [(x["first"], x.label) for x in r.licenses if x.phrase])) for r in got)
    quoted = {r.doc_id: [(x["first"], x["last"], x.label) for x in r.licenses if not x.phrase] for r in got}
    n = len(re.findall(WORD, MIT))
    assert quoted[66] == [(1, n, "mit")] and quoted[67] == [(0, n - 3, "mit")] and quoted[68] == []
    assert all(0 <= r.score <= 1 for r in got)
    assert license_scan.scan_licenses(nothing).count() == 0


def chance(count, total, terms):
    return 1 + 1_000_000_000 * (count + 2) // (total + 2 * terms)


def divergence(rows):
    docs, uses = defaultdict(Counter), defaultdict(lambda: defaultdict(Counter))
    for _, text, lang, source, *_ in rows:
        terms = re.findall(TERM, lower(text))
        docs[lang or ""].update(set(terms))
        uses[lang or ""][source or ""].update(terms)
    out = []
    for lang, sources in uses.items():
        kept = [t for t, n in docs[lang].items() if n >= 10]
        probability = lambda c: {t: chance(c[t], sum(c[x] for x in kept), len(kept)) for t in kept}
        p, q = {s: probability(c) for s, c in sources.items()}, probability(sum(sources.values(), Counter()))
        far = lambda a, b: (a - b) ** 2 // (a + b)
        for s in sources:
            pairs = [(-sum(far(p[s][t], p[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(-far(p[s][t], q[t]), t.encode()) for t in kept if sources[s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                out += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return out


def test_source_audit_matches_brute_force(docs, nothing, monkeypatch):
    want = sorted(divergence(corpus()))
    assert {r[2] for r in want} == {"pair", "term"}
    assert sorted(map(tuple, source_audit.source_divergence(docs).collect())) == want
    # Many shards, a pass for each, and counters emptied often.
    for name, value in {"TERMS_HELD": 5, "SHARD_TERMS": 4, "SHARDS_AT_ONCE": 1, "CHUNK_WORDS": 100, "PENDING_WORDS": 150}.items():
        monkeypatch.setattr(source_audit, name, value)
    assert sorted(map(tuple, source_audit.source_divergence(docs).collect())) == want
    assert source_audit.source_divergence(nothing).count() == 0


def test_probabilities_are_exact_for_large_counts():
    counts = np.array([[0, 7, 10**15, 3 * 10**14 + 1]])
    totals = np.array([5, 10**6, 10**15 + 9, 8 * 10**15])
    want = [chance(int(c), int(t), 12_345) for c, t in zip(counts[0], totals)]
    assert source_audit.probabilities(counts, totals, 12_345)[0].tolist() == want


def test_perfect_hash_numbers_keys_without_gaps():
    keys = [f"key {i}".encode() for i in range(20_000)]
    known = PerfectHash(keys)
    numbers = known.numbers(keys)
    assert sorted(numbers.tolist()) == list(range(len(keys)))
    assert [known.keys()[i] for i in numbers[:50]] == keys[:50]
    assert (known.numbers([b"stranger %d" % i for i in range(5000)]) == -1).all()
    assert PerfectHash([]).numbers([b"x"]).tolist() == [-1]
