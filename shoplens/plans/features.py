"""Queries over the feature encoders of the monthly table.

Each query builds the monthly table from the input tables, writes it once to
a folder of this run (encoder fits read it several times), fits the encoder
stages it needs, saves the fitted state next to it, and returns its report.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IDFModel, StandardScalerModel, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.dates import period_key
from shoplens.ml import encoders as enc
from shoplens.ml.layout import slot_layout
from shoplens.plans.sales import monthly_table
from shoplens.session import run_folder, settings
from shoplens.sources.schemas import MONTHLY_KEYS
from shoplens.sources.sinks import materialize, write_table

NEW_MONTH = 33
# The stages of an encoder make one long generated method.  The JVM interprets methods above 8,000 bytes
# instead of compiling them, so Spark is told to split the work where it would make a longer one.
ENCODING = {"spark.sql.codegen.hugeMethodLimit": "8000"}
# Rows in one file of a vector table, so that a training task can read few rows.
FILE_ROWS = 200_000


def stored_monthly(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """The monthly table of ``folder``, written under ``root`` and read back."""
    return materialize(spark, monthly_table(spark, folder), f"{root}/monthly")


def _fit_save(pipeline: Pipeline, df: DataFrame, path: str) -> PipelineModel:
    with settings(df.sparkSession, ENCODING):
        model = pipeline.fit(df)
    model.save(path)
    return model


# Numeric block ---------------------------------------------------------------

def numeric_pipeline() -> Pipeline:
    return Pipeline(stages=[enc.fill_stage(categories=[], names=[]), *enc.numeric_stages()])


def numeric_feature_scaling(spark: SparkSession, folder: str) -> DataFrame:
    """The eleven filled numeric inputs divided by their sample deviation, not centred."""
    root = run_folder(spark, "numeric_scaling")
    monthly = stored_monthly(spark, folder, root)
    model = _fit_save(numeric_pipeline(), monthly, f"{root}/numeric_encoder")
    arr = vector_to_array(F.col("scaled_features"))
    return model.transform(monthly).select(
        *MONTHLY_KEYS, *[arr[i].alias(f"scaled_features_{i}") for i in range(len(enc.NUMERIC_INPUTS))])


def numeric_scaler_state(spark: SparkSession, folder: str) -> DataFrame:
    """Each numeric input's sample deviation over the monthly table, as saved for reuse."""
    root = run_folder(spark, "numeric_state")
    monthly = stored_monthly(spark, folder, root)
    model = _fit_save(numeric_pipeline(), monthly, f"{root}/numeric_encoder")
    scaler = next(s for s in model.stages if isinstance(s, StandardScalerModel))
    # A deviation needs at least two rows; with fewer it is undefined.
    defined = monthly.limit(2).count() >= 2
    stds = [float(v) if defined else None for v in scaler.std.toArray()]
    return spark.createDataFrame(
        [(i, name, std) for i, (name, std) in enumerate(zip(enc.NUMERIC_INPUTS, stds))],
        "slot int, input_name string, std double")


def monthly_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per month and numeric input: mean and sample deviation of the scaled values.

    The deviations come from one fit over all months, so a month whose scaled
    deviation moves far from 1, or whose mean moves, is one the saved scaler
    describes poorly: a sign to refit the encoders.
    """
    scaled = numeric_feature_scaling(spark, folder)
    long = scaled.select("date_block_num", F.explode(F.array(*[
        F.struct(F.lit(name).alias("input_name"), F.col(f"scaled_features_{i}").alias("v"))
        for i, name in enumerate(enc.NUMERIC_INPUTS)])).alias("x")).select("date_block_num", "x.*")
    return long.groupBy("date_block_num", "input_name").agg(
        F.count("v").alias("rows"), F.avg("v").alias("mean_scaled"),
        F.stddev_samp("v").alias("std_scaled"))


# Categorical block -----------------------------------------------------------

def indexer_pipeline(handle_invalid: str = "error") -> Pipeline:
    return Pipeline(stages=[enc.fill_stage(numeric=[], names=[]),
                            enc.indexer_stage(handle_invalid=handle_invalid)])


def vocabularies(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """(column_name, value, index) of each fitted category vocabulary."""
    indexer = next(s for s in model.stages if isinstance(s, StringIndexerModel))
    rows = [(c, v, i) for c, labels in zip(enc.CATEGORY_INPUTS, indexer.labelsArray)
            for i, v in enumerate(labels)]
    return spark.createDataFrame(rows, "column_name string, value string, index int")


def filled_values(monthly: DataFrame) -> DataFrame:
    """(keys, column_name, value) for each monthly row and category column, after filling."""
    filled = enc.fill_stage(numeric=[], names=[]).transform(monthly)
    return filled.select(*MONTHLY_KEYS, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(enc.filled(c)).alias("value"))
        for c in enc.CATEGORY_INPUTS])).alias("v")).select(*MONTHLY_KEYS, "v.*")


def value_counts(monthly: DataFrame) -> DataFrame:
    return filled_values(monthly).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("row_count"))


def category_indexing(spark: SparkSession, folder: str) -> DataFrame:
    """Category vocabularies indexed by descending frequency, ties by value."""
    root = run_folder(spark, "category_indexing")
    monthly = stored_monthly(spark, folder, root)
    model = _fit_save(indexer_pipeline(), monthly, f"{root}/category_encoder")
    return value_counts(monthly).join(
        F.broadcast(vocabularies(spark, model)), ["column_name", "value"], "left"
    ).select("column_name", "value", "row_count", "index")


def category_one_hot_slots(spark: SparkSession, folder: str) -> DataFrame:
    """For each monthly row and category column, the one-hot slot its value owns, if any."""
    root = run_folder(spark, "one_hot_slots")
    monthly = stored_monthly(spark, folder, root)
    model = _fit_save(indexer_pipeline(), monthly, f"{root}/category_encoder")
    vocab = vocabularies(spark, model)
    sizes = vocab.groupBy("column_name").agg(F.count(F.lit(1)).alias("k"))
    order = F.array_position(F.array(*[F.lit(c) for c in enc.CATEGORY_INPUTS]), F.col("column_name"))
    earlier = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn(
        "offset", F.coalesce(F.sum(F.col("k") - 1).over(earlier), F.lit(0)))
    slots = (vocab.join(offsets, "column_name")
             .where(F.col("index") < F.col("k") - 1)
             .select("column_name", "value",
                     (len(enc.NUMERIC_INPUTS) + F.col("offset") + F.col("index")).cast("int")
                     .alias("slot")))
    return filled_values(monthly).join(F.broadcast(slots), ["column_name", "value"]).select(
        *MONTHLY_KEYS, "column_name", "value", "slot")


def unseen_values(new_rows: DataFrame, vocab: DataFrame) -> DataFrame:
    """Filled category values of ``new_rows`` missing from ``vocab``, with their row counts."""
    return (value_counts(new_rows)
            .join(F.broadcast(vocab.select("column_name", "value")), ["column_name", "value"],
                  "left_anti")
            .select("column_name", "value", F.col("row_count").alias("new_rows")))


def unseen_category_check(spark: SparkSession, folder: str, new_month: int = NEW_MONTH) -> DataFrame:
    """Category values of the newest month that vocabularies fitted on earlier months lack."""
    root = run_folder(spark, "unseen_categories")
    monthly = stored_monthly(spark, folder, root)
    earlier = monthly.where(F.col("date_block_num") < new_month)
    _fit_save(indexer_pipeline(), earlier, f"{root}/category_encoder")
    saved = PipelineModel.load(f"{root}/category_encoder")
    return unseen_values(monthly.where(F.col("date_block_num") == new_month),
                         vocabularies(spark, saved))


# Text block ------------------------------------------------------------------

def _names_filled(monthly: DataFrame) -> DataFrame:
    return enc.fill_stage(numeric=[], categories=[]).transform(monthly)


def name_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-cased whitespace tokens of the shop and item names of each monthly row."""
    tokenizer = PipelineModel(stages=enc.tokenize_stages())
    return tokenizer.transform(_names_filled(monthly_table(spark, folder))).select(
        *MONTHLY_KEYS, "shop_name_tokens", "item_name_tokens")


def _hashed(monthly: DataFrame) -> DataFrame:
    stages = [*enc.tokenize_stages(), *enc.hashing_stages()]
    return PipelineModel(stages=stages).transform(_names_filled(monthly))


def name_term_hashing(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each name's tokens in five buckets of the standard 32-bit MurmurHash3."""
    return _hashed(monthly_table(spark, folder)).select(
        *MONTHLY_KEYS, *[vector_to_array(F.col(f"{c}_tf")).alias(f"{c}_tf") for c in enc.NAME_INPUTS])


def name_term_hashing_legacy(spark: SparkSession, folder: str) -> DataFrame:
    """Name token counts in five buckets of the older hash variant."""
    stages = [*enc.tokenize_stages(), *enc.hashing_stages(legacy=True)]
    hashed = PipelineModel(stages=stages).transform(_names_filled(monthly_table(spark, folder)))
    return hashed.select(
        *MONTHLY_KEYS, *[vector_to_array(F.col(f"{c}_tf")).alias(f"{c}_tf") for c in enc.NAME_INPUTS])


def text_pipeline() -> Pipeline:
    return Pipeline(stages=[enc.fill_stage(numeric=[], categories=[]), *enc.tokenize_stages(),
                            *enc.hashing_stages(), *enc.idf_stages()])


def name_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """Hashed name counts weighted by inverse document frequency over monthly rows."""
    root = run_folder(spark, "name_tfidf")
    monthly = stored_monthly(spark, folder, root)
    model = _fit_save(text_pipeline(), monthly, f"{root}/text_encoder")
    return model.transform(monthly).select(
        *MONTHLY_KEYS, *[vector_to_array(F.col(f"{c}_idf")).alias(f"{c}_idf") for c in enc.NAME_INPUTS])


def name_idf_state(spark: SparkSession, folder: str) -> DataFrame:
    """Document frequency and weight of each hashed bucket of each name column."""
    root = run_folder(spark, "name_idf_state")
    monthly = stored_monthly(spark, folder, root)
    model = _fit_save(text_pipeline(), monthly, f"{root}/text_encoder")
    idfs = [s for s in model.stages if isinstance(s, IDFModel)]
    rows = [(c, b, int(m.docFreq[b]), float(m.idf[b]))
            for c, m in zip(enc.NAME_INPUTS, idfs) for b in range(enc.NAME_BUCKETS)]
    return spark.createDataFrame(rows, "column_name string, bucket int, doc_freq bigint, idf double")


# Whole vector ------------------------------------------------------------------

def period_key_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each monthly row's yyyyMM period of its first sale day."""
    return monthly_table(spark, folder).select(*MONTHLY_KEYS, period_key("min_date").alias("date"))



def fit_full(spark: SparkSession, folder: str, root: str, handle_invalid: str = "error"):
    monthly = stored_monthly(spark, folder, root)
    model = _fit_save(enc.feature_pipeline_for(monthly, handle_invalid), monthly,
                      f"{root}/feature_encoder")
    return monthly, model


def feature_slot_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Every slot of the full feature vector in order, with its name and source column."""
    root = run_folder(spark, "slot_layout")
    monthly, model = fit_full(spark, folder, root)
    return slot_layout(spark, model, model.transform(monthly.limit(0)))


def run_feature_vectors(spark: SparkSession, monthly: DataFrame, out_root: str,
                        handle_invalid: str = "error") -> tuple[PipelineModel, str]:
    """Fit the encoders on ``monthly``, save them and write the vector table.

    Returns the fitted model and the path of the vector table (keys, date,
    features, item_cnt_month).
    """
    model = _fit_save(enc.feature_pipeline_for(monthly, handle_invalid), monthly,
                      f"{out_root}/feature_encoder")
    write_vectors(model.transform(monthly), f"{out_root}/vectors")
    return model, f"{out_root}/vectors"


def write_vectors(vectors: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write encoded rows in files of few rows."""
    with settings(vectors.sparkSession, ENCODING):
        write_table(vectors, path, mode, maxRecordsPerFile=FILE_ROWS)


def encode_rows(spark: SparkSession, monthly: DataFrame, encoder_path: str, out_path: str,
                mode: str = "errorifexists") -> DataFrame:
    """Write the vectors of ``monthly`` made with the encoders saved at ``encoder_path``; nothing is fitted.

    Category values that the encoders have not seen fail the run, unless they were fitted
    with ``handle_invalid="keep"``.
    """
    write_vectors(PipelineModel.load(encoder_path).transform(monthly), out_path, mode)
    return spark.read.parquet(out_path)


def as_arrays(vectors: DataFrame) -> DataFrame:
    return vectors.select(*MONTHLY_KEYS, "date", vector_to_array("features").alias("features"),
                          enc.LABEL)


def feature_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """Feature vector and label per monthly row, with the fitted encoders saved."""
    root = run_folder(spark, "feature_vectors")
    monthly = stored_monthly(spark, folder, root)
    _, path = run_feature_vectors(spark, monthly, root)
    return as_arrays(spark.read.parquet(path))


def encode_with_saved_state(spark: SparkSession, folder: str, new_month: int = NEW_MONTH) -> DataFrame:
    """Encode the newest month with encoders fitted on earlier months, loaded from where they were saved.

    Values the saved vocabularies lack get the extra slot of each category
    column instead of failing the encoding.
    """
    root = run_folder(spark, "encode_saved")
    monthly = stored_monthly(spark, folder, root)
    earlier = monthly.where(F.col("date_block_num") < new_month)
    _fit_save(enc.feature_pipeline_for(earlier, "keep"), earlier, f"{root}/feature_encoder")
    arrived = monthly.where(F.col("date_block_num") == new_month)
    return as_arrays(encode_rows(spark, arrived, f"{root}/feature_encoder", f"{root}/new_vectors"))
