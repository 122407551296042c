"""Feature encoders of the monthly table, as MLlib pipelines of built-in stages.

The feature vector has three blocks, in this slot order:

* numeric: eleven columns, nulls and NaN filled with 0, divided by their
  sample standard deviation without centring (``scaled_features_<i>``);
* categorical: shop type, city and category, indexed by descending frequency
  and one-hot encoded with the last (rarest) value dropped
  (``categorical_features_<column>_oh_<value>``);
* text: shop and item names, lower-cased and split at whitespace, counted
  into five hashed buckets and weighted by inverse document frequency
  (``nlp_features_<column>_idf_<b>``).

Fitting runs distributed aggregations (deviations, value counts, document
frequencies); only the fitted state, whose size is bounded by the vector
width and the category vocabularies, reaches the driver.  Fitted pipelines
save and load with the standard MLlib writers, so a later job encodes new
rows identically without refitting.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import (
    IDF, HashingTF, OneHotEncoder, SQLTransformer, StandardScaler, StringIndexer, StringIndexerModel,
    Tokenizer, VectorAssembler,
)
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.sources.schemas import MONTHLY_KEYS

NUMERIC_INPUTS = ["lat", "long", "holidays", "weekend_sales", "month", "year", "dayofyear",
                  "weekofyear", "usd_rate", "days_range", "avg_item_price"]
CATEGORY_INPUTS = ["shop_type", "city_name", "item_category_name"]
NAME_INPUTS = ["shop_name", "item_name"]
NAME_BUCKETS = 5
LABEL = "item_cnt_month"

# All characters at or below U+0020, as a SQL literal.
_EDGE_SQL = "'" + "".join(f"\\u{i:04x}" for i in range(0x21)) + "'"


def fill_number_sql(column: str) -> str:
    """SQL: the column as a double with null and NaN replaced by 0."""
    return f"coalesce(nanvl(CAST(`{column}` AS DOUBLE), 0D), 0D)"


def fill_text_sql(column: str) -> str:
    """SQL: edge characters at or below U+0020 removed; null or empty text becomes NA.

    ``trim`` looks at the edges only, where a pattern would be tried at every character.
    """
    return f"coalesce(nullif(trim(BOTH {_EDGE_SQL} FROM `{column}`), ''), 'NA')"


def filled(column: str) -> str:
    return f"{column}_filled"


def fill_stage(numeric=NUMERIC_INPUTS, categories=CATEGORY_INPUTS, names=NAME_INPUTS) -> SQLTransformer:
    """Adds ``<column>_filled`` for every encoder input.

    Names are lower-cased here: the tokenizer's own lower-casing depends on the JVM's locale.
    """
    exprs = [f"{fill_number_sql(c)} AS {filled(c)}" for c in numeric]
    exprs += [f"{fill_text_sql(c)} AS {filled(c)}" for c in categories]
    exprs += [f"lower({fill_text_sql(c)}) AS {filled(c)}" for c in names]
    return SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__")


def numeric_stages(numeric=NUMERIC_INPUTS) -> list:
    """Assemble the filled numbers and scale them by sample deviation, without centring."""
    return [
        VectorAssembler(inputCols=[filled(c) for c in numeric], outputCol="numeric_raw"),
        StandardScaler(inputCol="numeric_raw", outputCol="scaled_features",
                       withStd=True, withMean=False),
    ]


def indexer_stage(categories=CATEGORY_INPUTS, handle_invalid: str = "error") -> StringIndexer:
    """Index each category column by descending frequency, ties by value."""
    return StringIndexer(inputCols=[filled(c) for c in categories],
                         outputCols=[f"{c}_index" for c in categories],
                         stringOrderType="frequencyDesc", handleInvalid=handle_invalid)


def category_stages(categories=CATEGORY_INPUTS, handle_invalid: str = "error",
                    one_hot=None, indexer=None) -> list:
    """Index categories, then one-hot encode dropping the last value.

    ``one_hot`` lists the columns that get slots (default: all).  A column
    with a single value owns no slot, and one-hot encoding rejects it, so
    callers leave such columns out (see :func:`feature_pipeline_for`).
    ``handle_invalid="keep"`` gives unseen values their own extra index
    instead of failing, which adds one slot per column.  ``indexer`` is an
    indexer fitted before, used instead of fitting one.
    """
    one_hot = list(categories) if one_hot is None else [c for c in categories if c in one_hot]
    stages = [indexer or indexer_stage(categories, handle_invalid)]
    if one_hot:
        stages += [
            OneHotEncoder(inputCols=[f"{c}_index" for c in one_hot],
                          outputCols=[f"{c}_oh" for c in one_hot],
                          dropLast=True, handleInvalid=handle_invalid),
            VectorAssembler(inputCols=[f"{c}_oh" for c in one_hot], outputCol="categorical_features"),
        ]
    return stages


def tokenize_stages(names=NAME_INPUTS) -> list:
    return [Tokenizer(inputCol=filled(c), outputCol=f"{c}_tokens") for c in names]


def legacy_bucket_counts(tokens: Column, buckets: int = NAME_BUCKETS) -> Column:
    """Token counts per bucket with the older hash variant: Spark SQL's ``hash``, mod buckets.

    Vectors made with older Spark versions used this hash, which treats
    the trailing bytes of a token differently from the standard MurmurHash3.
    """
    def in_bucket(b):
        return lambda t: F.pmod(F.hash(t), F.lit(buckets)) == b

    return F.array(*[F.size(F.filter(tokens, in_bucket(b))).cast("double") for b in range(buckets)])


class LegacyHashingTF(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable,
                      DefaultParamsWritable):
    """Term counts in ``numFeatures`` buckets of the older hash variant, as a vector.

    It plays the part of ``HashingTF`` in a pipeline that must reproduce
    vectors made with the older hash; the work stays in Spark SQL functions.
    """

    numFeatures = Param(Params._dummy(), "numFeatures", "number of buckets",
                        typeConverter=TypeConverters.toInt)

    def __init__(self, inputCol: str | None = None, outputCol: str | None = None,
                 numFeatures: int = NAME_BUCKETS):
        super().__init__()
        self._setDefault(numFeatures=NAME_BUCKETS)
        self._set(numFeatures=numFeatures)
        if inputCol is not None:
            self._set(inputCol=inputCol)
        if outputCol is not None:
            self._set(outputCol=outputCol)

    def _transform(self, dataset):
        counts = legacy_bucket_counts(F.col(self.getInputCol()), self.getOrDefault(self.numFeatures))
        return dataset.withColumn(self.getOutputCol(), array_to_vector(counts))


def hashing_stages(names=NAME_INPUTS, buckets: int = NAME_BUCKETS, legacy: bool = False) -> list:
    """Hashed term counts per name column; ``legacy`` uses the older hash variant."""
    if legacy:
        return [LegacyHashingTF(inputCol=f"{c}_tokens", outputCol=f"{c}_tf", numFeatures=buckets)
                for c in names]
    return [HashingTF(inputCol=f"{c}_tokens", outputCol=f"{c}_tf", numFeatures=buckets)
            for c in names]


def idf_stages(names=NAME_INPUTS) -> list:
    return [IDF(inputCol=f"{c}_tf", outputCol=f"{c}_idf", minDocFreq=0) for c in names]


def text_stages(names=NAME_INPUTS) -> list:
    """Weight the hashed counts of the names and assemble them."""
    return [*idf_stages(names), VectorAssembler(inputCols=[f"{c}_idf" for c in names], outputCol="nlp_features")]


def preparing_stages(legacy: bool = False) -> list:
    """The stages that learn nothing: filled inputs, and the hashed counts of each name's tokens."""
    return [fill_stage(), *tokenize_stages(), *hashing_stages(legacy=legacy)]


def prepared_rows(monthly: DataFrame) -> DataFrame:
    """What the learning stages need of each monthly row, for several fits on parts of one table."""
    return PipelineModel(preparing_stages()).transform(monthly).select(
        *MONTHLY_KEYS, "min_date", LABEL, *[filled(c) for c in (*NUMERIC_INPUTS, *CATEGORY_INPUTS)],
        *[f"{c}_tf" for c in NAME_INPUTS])


def output_stage() -> SQLTransformer:
    """Keys, the yyyyMM period of the first sale day, features and label."""
    keys = ", ".join(MONTHLY_KEYS)
    return SQLTransformer(statement=(
        f"SELECT {keys}, CAST(year(min_date) * 100 + month(min_date) AS INT) AS date, "
        f"features, {LABEL} FROM __THIS__"))


def learning_stages(handle_invalid: str = "error", one_hot=None, indexer=None) -> list:
    """The stages after :func:`preparing_stages`, which also read :func:`prepared_rows`."""
    one_hot = list(CATEGORY_INPUTS) if one_hot is None else list(one_hot)
    blocks = ["scaled_features", *(["categorical_features"] if one_hot else []), "nlp_features"]
    return [
        *numeric_stages(),
        *category_stages(handle_invalid=handle_invalid, one_hot=one_hot, indexer=indexer),
        *text_stages(),
        VectorAssembler(inputCols=blocks, outputCol="features"),
        output_stage(),
    ]


def feature_pipeline(handle_invalid: str = "error", legacy_hashing: bool = False,
                     one_hot=None, indexer=None) -> Pipeline:
    """The full encoder: fills, the three blocks, one assembled vector, and the output columns.

    ``one_hot`` lists the category columns that get one-hot slots (default:
    all), and ``indexer`` is an already fitted category indexer (see
    :func:`feature_pipeline_for`).  ``legacy_hashing`` counts name
    tokens with the older hash variant, to reproduce vectors made with older
    Spark versions.
    """
    return Pipeline(stages=[*preparing_stages(legacy_hashing), *learning_stages(handle_invalid, one_hot, indexer)])


def feature_pipeline_for(monthly, handle_invalid: str = "error",
                         legacy_hashing: bool = False) -> Pipeline:
    """:func:`feature_pipeline` with one-hot slots for the multi-valued category columns only.

    The indexer is fitted here, since its vocabularies tell which columns have several
    values; the pipeline then uses it as it is.
    """
    one_hot, indexer = fitted_indexer(fill_stage(numeric=[], names=[]).transform(monthly), handle_invalid)
    return feature_pipeline(handle_invalid, legacy_hashing, one_hot, indexer)


def fitted_indexer(rows: DataFrame, handle_invalid: str) -> tuple[list[str], StringIndexerModel]:
    """The category columns of filled ``rows`` with several values, and the indexer of all of them."""
    indexer = indexer_stage(handle_invalid=handle_invalid).fit(rows)
    return [c for c, values in zip(CATEGORY_INPUTS, indexer.labelsArray) if len(values) > 1], indexer


def fit_prepared(rows: DataFrame, handle_invalid: str = "error") -> PipelineModel:
    """The learning stages of :func:`fit_features`, fitted on :func:`prepared_rows`."""
    return Pipeline(stages=learning_stages(handle_invalid, *fitted_indexer(rows, handle_invalid))).fit(rows)


def fit_features(monthly, handle_invalid: str = "error", legacy_hashing: bool = False) -> PipelineModel:
    return feature_pipeline_for(monthly, handle_invalid, legacy_hashing).fit(monthly)
