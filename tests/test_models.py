import pytest
from pyspark.ml.linalg import DenseVector, SparseVector
from pyspark.sql import functions as F

from shoplens.ml import models as M
from shoplens.plans import features
from shoplens.plans.features import run_feature_vectors, stored_monthly
from shoplens.session import run_folder, settings


@pytest.fixture(scope="module")
def vectors(spark, small):
    root = run_folder(spark, "model-tests")
    encoder, path = run_feature_vectors(spark, stored_monthly(spark, small, root), root)
    return spark.read.parquet(path).cache()


def test_boosted_beats_constant_and_reloads(spark, vectors, tmp_path):
    train, holdout = M.split(vectors)
    model = M.train_boosted(train)
    mean = train.agg(F.avg("item_cnt_month")).first()[0]
    constant = holdout.select("item_cnt_month", F.lit(mean).alias("prediction"))
    scored = M.score(model, holdout)
    assert M.rmse(scored).first().rmse < M.rmse(constant).first().rmse
    model.write().overwrite().save(str(tmp_path / "gbt"))
    again = M.score(M.load_boosted(str(tmp_path / "gbt")), holdout)
    before = {tuple(r[:3]): r.prediction for r in scored.collect()}
    assert {tuple(r[:3]): r.prediction for r in again.collect()} == before
    imps = model.featureImportances.toArray()
    assert min(imps) >= 0 and sum(imps) == pytest.approx(1.0)
    # Changing a slot the trees never use leaves every prediction unchanged.
    unused = [i for i, v in enumerate(imps) if v == 0]
    assert unused
    row = holdout.first()
    dense = row.features.toArray()
    changed = dense.copy()
    changed[unused] = 1e6
    a = model.predict(DenseVector(dense))
    b = model.predict(DenseVector(changed))
    assert a == b


def test_linear_prediction_is_intercept_plus_dot(spark, vectors):
    train, holdout = M.split(vectors)
    fit = M.train_linear(train)
    assert fit.iterations <= 30 and fit.objective_history
    coef, icpt = fit.model.coefficients.toArray(), fit.model.intercept
    for r in M.score(fit.model, holdout).join(holdout.select("date_block_num", "shop_id", "item_id", "features"),
                                             ["date_block_num", "shop_id", "item_id"]).limit(50).collect():
        x = r.features.toArray() if not isinstance(r.features, SparseVector) else r.features.toArray()
        assert r.prediction == pytest.approx(icpt + float(coef @ x), rel=1e-9, abs=1e-9)
    mean = train.agg(F.avg("item_cnt_month")).first()[0]
    constant = M.rmse(holdout.select("item_cnt_month", F.lit(mean).alias("prediction"))).first().rmse
    assert M.rmse(M.score(fit.model, holdout)).first().rmse <= constant * 1.01


def test_training_reads_large_vector_tables_in_small_parts(spark, small, monkeypatch):
    """A task of the training holds all rows that it reads, so their number must not grow with the table."""
    monkeypatch.setattr(features, "FILE_ROWS", 1000)
    root = run_folder(spark, "small-parts")
    _, path = run_feature_vectors(spark, stored_monthly(spark, small, root), root)
    stored = spark.read.parquet(path)
    assert stored.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0] <= 1000
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    monkeypatch.setattr(M, "TRAINING_READS", {"spark.sql.files.maxPartitionBytes": "1k", "spark.sql.files.openCostInBytes": "1k"})
    seen = []
    fit = M.GBTRegressor.fit
    monkeypatch.setattr(M.GBTRegressor, "fit", lambda learner, rows: seen.append(rows.rdd.getNumPartitions()) or fit(learner, rows))
    M.train_boosted(stored, M.BoostedSettings(max_iter=1, max_depth=1))
    assert seen[0] >= stored.count() / 1000
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before


def test_settings_return_after_an_error(spark):
    key = "shoplens.test.setting"
    with pytest.raises(ValueError), settings(spark, {key: "1"}):
        assert spark.conf.get(key) == "1"
        raise ValueError
    assert spark.conf.get(key, None) is None
