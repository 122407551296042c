"""Sharding, mixing, URL filter, embedding links, classifier and pipeline on small tables made up for the tests."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shoplens.llm import hash_tree, source_mix, storage, toxicity, url_filter, vector_groups


def test_growing_the_tree_only_moves_rows_to_the_new_shard(spark):
    tree = hash_tree.even_tree(2, 2, 3)
    rows = spark.range(6000).select(hash_tree.shard_of(tree, F.col("id")).alias("old"),
                                    hash_tree.shard_of(hash_tree.with_new_shard(tree), F.col("id")).alias("new")).collect()
    assert all(r.new in (r.old, 12) for r in rows)
    assert all(350 < n < 650 for n in Counter(r.old for r in rows).values())
    assert 300 < sum(r.new == 12 for r in rows) < 650


def test_a_heavier_rack_draws_rows_only_into_its_region(spark):
    tree = hash_tree.even_tree(2, 2, 2)
    heavier = {**tree, "region-1": {**tree["region-1"], "rack-1-0": {4: 3.0, 5: 1.0}}}
    rows = spark.range(3000).select(hash_tree.shard_of(tree, F.col("id")).alias("old"),
                                    hash_tree.shard_of(heavier, F.col("id")).alias("new")).collect()
    assert all(r.old == r.new or r.new >= 4 for r in rows)


def test_slots_have_no_gaps(spark):
    rows = [(i % 50 or None, None if i % 7 == 0 else i % 3, "old") for i in range(300)]
    df = spark.createDataFrame(rows, "doc_id long, shard int, slot string")
    for shard, slots in df.transform(lambda d: hash_tree.number_slots(d, "shard", ["doc_id"])).groupBy("shard").agg(
            F.sort_array(F.collect_list("slot"))).collect():
        assert slots == list(range(len(slots)))
    assert hash_tree.number_slots(df.limit(0), "shard", ["doc_id"]).count() == 0


def mix_docs(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(f"w{i}_{j}" for j in range(rng.randint(1, 400))), rng.choice(["a", "a", "a", "b", "c", None]), "x") for i in range(300)]
    rows += [(900, None, "a", "x"), (901, " ", "d", "x"), rows[0], (902, "only few words", "e", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, start string")


def test_mix_meets_its_targets(spark):
    docs = mix_docs(spark)
    rows = source_mix.mix_report(docs).collect()
    assert len(rows) == docs.count()
    sizes, taken, target = Counter(), Counter(), {}
    for r in rows:
        assert r.taken <= 3 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    # Sources in order: a, b, c, d, e, null with weights 5, 2, 1, 5, 2, 1; d is empty and e tiny.
    left = sum(sizes.values()) - 3 * sizes["e"]
    weights, fixed = {"a": 5, "b": 2, "c": 1, None: 1}, {}
    for _ in weights:
        level = (left - sum(fixed.values())) / sum(w for s, w in weights.items() if s not in fixed)
        fixed |= {s: 3 * sizes[s] for s, w in weights.items() if s not in fixed and w * level > 3 * sizes[s]}
    want = {s: fixed.get(s, w * level) for s, w in weights.items()} | {"d": 0, "e": 3 * sizes["e"]}
    assert target == pytest.approx(want)
    assert all(abs(taken[s] - target[s]) <= 0.1 * target[s] + 130 for s in want)
    assert sorted(map(str, rows)) == sorted(map(str, source_mix.mix_report(docs.repartition(3)).collect()))
    assert source_mix.mix_report(docs.limit(0)).count() == 0


def test_mix_depends_on_no_setting_and_its_blocks_give_the_report(spark, monkeypatch):
    monkeypatch.setattr(storage, "PART_ROWS", 40)
    docs = mix_docs(spark).dropDuplicates(["doc_id"])
    taken = {r.doc_id: r.taken for r in source_mix.mix_report(docs).collect()}
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        assert {r.doc_id: r.taken for r in source_mix.mix_report(docs).collect()} == taken
        blocks = source_mix.mixed_blocks(docs).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted((b.shard, b.slot) for b in blocks) == [(0, i) for i in range(len(blocks))]
    read = Counter()
    for b in blocks:
        read.update({p.doc_id: p.words for p in b.pieces})
    assert read == {i: n for i, n in taken.items() if n}


def test_mixed_documents_hold_the_words_taken(spark):
    docs = mix_docs(spark).dropDuplicates(["doc_id"])
    taken = {r.doc_id: r.taken for r in source_mix.mix_report(docs).collect() if r.taken}
    mixed = source_mix.mixed_documents(docs)
    assert mixed.columns == docs.columns
    texts = {r.doc_id: r.text.split() for r in mixed.collect()}
    assert {i: len(w) for i, w in texts.items()} == taken
    assert all(w.startswith(f"w{i}_") for i, words in texts.items() if i < 900 for w in words)


def test_index_permutation_is_one_to_one(spark):
    from shoplens.llm.feistel import permute_index

    for size in (1, 2, 7, 100, 5000):
        got = spark.range(size).select(permute_index(F.col("id"), F.lit(size), F.lit(3)).alias("x")).collect()
        assert sorted(r.x for r in got) == list(range(size))


def test_urls_are_judged_by_rules_then_by_spelling(spark):
    rules = {"good.org/": "allow", "bad.org/": "block", "sub.bad.org/ok/": "allow"}
    urls = [f"http://good.org/story/{i}" for i in range(60)] + [f"http://bad.org/casino/win-{i}" for i in range(60)]
    urls += ["https://SUB.bad.org/ok/1?q=/no", "http://a.sub.bad.org/ok", "http://xbad.org/story/77", "http://new.org/casino/win-77",
             "http://good.org", None, "", "no scheme", "http://é.org/ü", "http://good.org/" + "a" * 5000]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)] + [(0, urls[0], "x")], "page_id long, url string, score string")
    rows = url_filter.filter_urls(pages, rules).collect()
    got = {r.page_id: r for r in rows}
    assert len(rows) == len(urls) + 1
    assert all(got[i].verdict == ("allow" if i < 60 else "block") for i in range(120))
    assert (got[120].host, got[120].path, got[120].rule, got[120].verdict) == ("sub.bad.org", "/ok/1", "sub.bad.org/ok/", "allow")
    assert got[121].rule == "bad.org/" and got[124].rule is None
    assert (got[122].verdict, got[123].verdict) == ("allow", "block")
    assert all((got[i].host, got[i].path, got[i].rule) == ("", "", None) for i in (125, 126, 127))
    assert url_filter.filter_urls(pages.limit(0), rules).count() == 0


def test_rare_spellings_stay_in_the_url_model(spark, monkeypatch):
    rows = [("http://news.org/" + "abcdefgh" * 10, True)] * 500 + [("http://shop.org/zqxwvk", False)] * 2
    labelled = spark.createDataFrame(rows, "spelling string, accepted boolean")
    model = url_filter.fit_models(labelled)
    assert {"zqx", "zqxwv", "/zqxwv"} <= {r.context for r in model.collect()}
    urls = spark.createDataFrame([(1, "http://new.org/zqxwvk"), (2, "http://new.org/abcdefgh"), (3, "")], "id int, spelling string")
    scores = {r.id: r.score for r in url_filter.score_urls(urls, model).collect()}
    assert scores[1] < scores[3] == 0 < scores[2]
    monkeypatch.setattr(url_filter, "BROADCAST_ROWS", 0)
    assert {r.id: r.score for r in url_filter.score_urls(urls, url_filter.fit_models(labelled)).collect()} == scores


def test_filters_for_a_vector_stay_few_as_tables_and_vectors_grow():
    rng = np.random.default_rng(3)
    for size, rows in ((64, 10_000), (768, 10_000), (768, 100_000_000)):
        codes, passed, met = vector_groups.codes_for(rows), 0, 0
        for _ in range(60):
            x, other = rng.standard_normal((2, size))
            x /= np.linalg.norm(x)
            other -= (other @ x) * x
            near = 0.98 * x + np.sqrt(1 - 0.98 ** 2) * other / np.linalg.norm(other)
            mine = vector_groups.passed_filters(x, codes)
            passed += len(mine)
            met += bool(set(mine.tolist()) & set(vector_groups.passed_filters(near, codes).tolist()))
        assert passed < 25 * 60 and met >= 0.9 * 60


def test_embedding_links_match_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((30, 24))
    x = np.concatenate([base, base[:20] + 0.04 * rng.standard_normal((20, 24)), base[:5], np.tile(base[0], (40, 1)) + 0.02 * rng.standard_normal((40, 24))])
    rows = [(i, [float(np.float32(v)) for v in r], i % 30 % 2, "x") for i, r in enumerate(x)]
    odd = [(200, None, 0), (201, [0.0] * 24, 0), (202, rows[0][1], None), (203, [None] + rows[0][1][1:], 0), (204, [float("nan")] * 24, 0), (205, [], 0),
           (206, rows[0][1][:5], 0)]
    df = spark.createDataFrame(rows + [(*r, "x") for r in odd], "vec_id long, embedding array<float>, label int, links string")
    got = {r.vec_id: r for r in vector_groups.linked_vectors(df).collect()}
    m = np.array([r[1] for r in rows])
    m /= np.linalg.norm(m, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows])
    near = (m @ m.T >= 0.98) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    assert len(got) == len(rows) + len(odd)
    assert sum(got[i].n_links for i in range(len(rows))) >= 0.9 * near.sum() > 0
    assert all(got[i].n_links <= near[i].sum() for i in range(len(rows)))
    assert all(got[r[0]].n_links == 0 and got[r[0]].kept for r in odd)
    assert got[50].component_id == 0 and not got[50].kept
    assert vector_groups.linked_vectors(df.limit(0)).count() == 0


def toxic_docs(spark):
    rng = random.Random(6)
    plain = [f"word{i}" for i in range(40)]
    rows = []
    for i in range(900):
        words = [rng.choice(plain) for _ in range(rng.randint(5, 80))]
        if i % 5 == 0:  # made-up insults stand for toxic words
            words[2:2] = ["you", rng.choice(["Grobnik!", "grobnikest", "zulfar"])]
        rows.append((i, " ".join(words), "x"))
    docs = spark.createDataFrame(rows + [(1000, None, "x"), (1001, "", "x"), (1002, "you GR0BNIK", "x")], "doc_id long, text string, score string")
    return docs, spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)] + [(None, 1), (5, None)], "doc_id long, toxic int")


def test_toxic_texts_are_told_apart(spark):
    docs, labels = toxic_docs(spark)
    model = toxicity.fit_toxicity(docs, labels)
    got = {r.doc_id: r.score for r in model.score(docs).collect()}
    right = sum((got[i] >= 0.7) == (i % 5 == 0) for i in range(600, 900))
    assert right >= 290 and all(0 <= s <= 1 for s in got.values())
    assert got[1000] < 0.7 and got[1001] < 0.7 and got[1002] >= 0.7
    assert toxicity.without_toxic(docs, model).columns == docs.columns
    alone = toxicity.fit_toxicity(docs, labels.limit(0))
    assert alone.score(docs).agg(F.max("score")).first()[0] == 0.0


def test_few_labels_and_odd_columns_condemn_no_text(spark):
    docs, labels = toxic_docs(spark)
    docs = docs.withColumn("a.b", F.lit(1)).unionByName(spark.createDataFrame([(2000, "word1 " * 200_000, "x", 1)], "doc_id long, text string, score string, `a.b` int"))
    for some in (labels.filter("doc_id in (0, 1)"), labels.filter("doc_id = 0"), labels.filter("toxic = 1"), labels):
        model = toxicity.fit_toxicity(docs, some)
        kept = toxicity.without_toxic(docs, model)
        assert kept.columns == docs.columns
        assert kept.filter("doc_id in (1, 1000, 1001, 2000)").count() == 4


def test_pipeline_runs_over_odd_tables(spark, odd):
    out = corpus_pipeline.run(spark, odd)
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", "shard", "slot"]
    assert out.count() > 100
