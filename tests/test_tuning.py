import pytest
from helpers import fresh_dir
from pyspark.ml.functions import array_to_vector

from shoplens.__main__ import main
from shoplens.ml.encoders import feature_pipeline_for, fit_prepared, prepared_rows
from shoplens.ml.models import BoostedSettings, rmse, score, train_boosted
from shoplens.plans.features import stored_monthly


def test_errors_of_fewer_iterations_equal_those_of_a_smaller_model(spark):
    rows = spark.range(300).selectExpr("id as date_block_num", "id as shop_id", "id as item_id", "pow(id % 17, 2) as item_cnt_month",
                                       "array(double(id % 17), double(id % 5)) as x")
    rows = rows.withColumn("features", array_to_vector("x"))
    errors = train_boosted(rows, BoostedSettings(max_iter=6, max_depth=2)).evaluateEachIteration(rows, "squared")
    small_model = train_boosted(rows, BoostedSettings(max_iter=3, max_depth=2))
    assert rmse(score(small_model, rows)).first()["rmse"] == pytest.approx(errors[2] ** 0.5)


def test_new_month_is_scored_from_saved_state_alone(spark, small):
    """Later rows never change the fitted state, and scoring reads it by path."""
    root = fresh_dir()
    monthly = stored_monthly(spark, small, root)
    monthly.where("date_block_num < 33").write.parquet(f"{root}/earlier")
    monthly.where("date_block_num = 33").write.parquet(f"{root}/new")
    main(["vectors", "--monthly", f"{root}/earlier", "--output", f"{root}/fit", "--keep-unseen"])
    main(["boosted", "--vectors", f"{root}/fit/vectors", "--output", f"{root}/boosted"])
    main(["encode", "--monthly", f"{root}/new", "--encoder", f"{root}/fit/feature_encoder", "--output", f"{root}/vectors"])
    main(["score", "--vectors", f"{root}/vectors", "--model", f"{root}/boosted/model", "--output", f"{root}/scores"])
    scores = spark.read.parquet(f"{root}/scores")
    assert scores.count() == spark.read.parquet(f"{root}/new").count() > 0
    assert scores.where("prediction is null or isnan(prediction)").isEmpty()


def test_encoders_fitted_on_prepared_rows_give_the_same_vectors(spark, small):
    """Several fits share the filled inputs and name counts of one table; each still learns from its own rows alone."""
    monthly = stored_monthly(spark, small, fresh_dir())
    earlier = monthly.where("date_block_num < 33")
    expected = feature_pipeline_for(earlier, "keep").fit(earlier).transform(monthly)
    prepared = prepared_rows(monthly)
    vectors = fit_prepared(prepared.where("date_block_num < 33"), "keep").transform(prepared)
    assert vectors.columns == expected.columns
    assert vectors.count() == expected.count() > 0
    assert vectors.exceptAll(expected).isEmpty()
