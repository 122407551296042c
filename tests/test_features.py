import math

import pytest
from oracle import assert_same_rows, duck_rows
from murmur import bucket, murmur3_bytewise_tail, murmur3_standard
from pyspark.sql import functions as F
from shoplens.plans import features
from shoplens.plans import features_sql as FS
from shoplens.sources.schemas import MONTHLY_KEYS

ORACLES = [
    (features.period_key_query, FS.PERIOD_KEY_SQL),
    (features.numeric_feature_scaling, FS.NUMERIC_FEATURE_SCALING_SQL),
    (features.numeric_scaler_state, FS.NUMERIC_SCALER_STATE_SQL),
    (features.category_indexing, FS.CATEGORY_INDEXING_SQL),
    (features.category_one_hot_slots, FS.CATEGORY_ONE_HOT_SLOTS_SQL),
    (features.unseen_category_check, FS.UNSEEN_CATEGORY_CHECK_SQL),
    (features.name_tokens, FS.NAME_TOKENS_SQL),
    (features.feature_slot_layout, FS.FEATURE_SLOT_LAYOUT_SQL),
    (features.monthly_feature_drift, FS.MONTHLY_FEATURE_DRIFT_SQL),
]


@pytest.mark.parametrize("query,sql", ORACLES, ids=[q.__name__ for q, _ in ORACLES])
def test_features_match_sql(spark, small, query, sql):
    assert_same_rows(query(spark, small).collect(), duck_rows(small, sql))


def _tokens_and_counts(spark, folder, query):
    tokens = {tuple(r[:3]): r for r in features.name_tokens(spark, folder).collect()}
    counts = {tuple(r[:3]): r for r in query(spark, folder).collect()}
    assert tokens.keys() == counts.keys()
    return tokens, counts


@pytest.mark.parametrize("query,hasher", [
    (features.name_term_hashing, murmur3_standard),
    (features.name_term_hashing_legacy, murmur3_bytewise_tail),
])
def test_term_buckets_match_independent_murmur3(spark, small, query, hasher):
    tokens, counts = _tokens_and_counts(spark, small, query)
    for key, t in tokens.items():
        for column in ("shop_name", "item_name"):
            want = [0.0] * 5
            for tok in t[f"{column}_tokens"]:
                want[bucket(hasher(tok.encode("utf-8")), 5)] += 1
            assert counts[key][f"{column}_tf"] == want


def test_hash_variants_differ_only_in_tail_handling():
    assert murmur3_standard(b"abcd") == murmur3_bytewise_tail(b"abcd")
    assert murmur3_standard(b"") == murmur3_bytewise_tail(b"")
    assert murmur3_standard(b"abc") != murmur3_bytewise_tail(b"abc")


def test_idf_state_and_weights(spark, small):
    state = {(r.column_name, r.bucket): r for r in features.name_idf_state(spark, small).collect()}
    assert len(state) == 10
    tf = features.name_term_hashing(spark, small).collect()
    n = len(tf)
    for (column, b), r in state.items():
        df = sum(1 for row in tf if row[f"{column}_tf"][b] > 0)
        assert r.doc_freq == df
        assert r.idf == pytest.approx(math.log((n + 1) / (df + 1)))
    weights = {tuple(r[:3]): r for r in features.name_tfidf(spark, small).collect()}
    for row in tf:
        w = weights[tuple(row[:3])]
        for column in ("shop_name", "item_name"):
            for b in range(5):
                want = row[f"{column}_tf"][b] * state[(column, b)].idf
                assert w[f"{column}_idf"][b] == pytest.approx(want)


def test_feature_vectors_and_saved_encoding(spark, small):
    vectors = features.feature_vectors_job(spark, small)
    layout = features.feature_slot_layout(spark, small).collect()
    widths = {len(r.features) for r in vectors.select("features").collect()}
    assert widths == {len(layout)}
    assert vectors.count() == features.monthly_table(spark, small).count()
    encoded = features.encode_with_saved_state(spark, small)
    assert encoded.where(F.col("date_block_num") != features.NEW_MONTH).count() == 0
    assert set(encoded.columns) >= {*MONTHLY_KEYS, "features", "item_cnt_month"}


def test_legacy_hashing_pipeline_saves_and_reloads(spark, small, tmp_path):
    from pyspark.ml import PipelineModel

    from shoplens.ml.encoders import fit_features
    from shoplens.plans.sales import monthly_table

    monthly = monthly_table(spark, small).limit(2000).cache()
    model = fit_features(monthly, legacy_hashing=True)
    model.save(str(tmp_path / "legacy"))
    again = PipelineModel.load(str(tmp_path / "legacy"))
    a = {tuple(r[:3]): r.features for r in model.transform(monthly).collect()}
    b = {tuple(r[:3]): r.features for r in again.transform(monthly).collect()}
    assert a == b and len(a) == monthly.count()
    legacy = {tuple(r[:3]): r for r in features.name_term_hashing_legacy(spark, small).collect()}
    tokens = {tuple(r[:3]): r for r in features.name_tokens(spark, small).collect()}
    key = next(iter(a))
    want = [0.0] * 5
    for tok in tokens[key].item_name_tokens:
        want[bucket(murmur3_bytewise_tail(tok.encode("utf-8")), 5)] += 1
    assert legacy[key].item_name_tf == want


def test_encoders_are_fitted_with_short_generated_methods(spark):
    """The JVM interprets long methods, so Spark must not make them while rows are encoded."""
    from shoplens.plans.features import _fit_save

    class Encoder:
        def fit(self, rows):
            self.limit = int(rows.sparkSession.conf.get("spark.sql.codegen.hugeMethodLimit"))
            return self

        def save(self, path):
            self.path = path

    before = spark.conf.get("spark.sql.codegen.hugeMethodLimit")
    assert _fit_save(Encoder(), spark.range(1), "unused").limit <= 8000
    assert spark.conf.get("spark.sql.codegen.hugeMethodLimit") == before
