"""Read the input tables by name from a folder of Parquet files.

Each known table is bound to its declared schema: a missing column is an
error, a column of a narrower numeric type is widened, and any other type
mismatch is an error rather than a silent cast to null.  Only the declared
columns are selected, so Catalyst prunes the scan to what a query uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.sources.schemas import INPUT_SCHEMAS

_WIDENING = {
    T.LongType: (T.IntegerType, T.ShortType, T.ByteType),
    T.IntegerType: (T.ShortType, T.ByteType),
    T.DoubleType: (T.FloatType, T.IntegerType, T.LongType, T.ShortType, T.ByteType),
}


class SchemaMismatch(ValueError):
    """A table lacks a declared column or holds it with an incompatible type."""


def conform(df: DataFrame, schema: T.StructType, table: str = "table") -> DataFrame:
    """Select the declared columns of ``schema`` from ``df`` with their declared types."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in actual]
    if missing:
        raise SchemaMismatch(f"{table} lacks column(s) {missing}; it has {sorted(actual)}")
    cols = []
    for field in schema.fields:
        have = actual[field.name]
        if have != field.dataType and not isinstance(have, _WIDENING.get(type(field.dataType), ())):
            raise SchemaMismatch(
                f"{table}.{field.name} is {have.simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
        cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
    return df.select(cols)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` and bind it to its declared schema."""
    return conform(spark.read.parquet(table_path(folder, name)), INPUT_SCHEMAS[name], name)


class Tables:
    """The input tables of one folder, read lazily by attribute or key."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUT_SCHEMAS:
            return self[name]
        raise AttributeError(name)
