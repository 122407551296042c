"""Intermediate tables in the run's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.session import run_folder


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared checkpoint folder and read back.

    Later steps then read one finished table: nothing upstream runs twice, and a
    lost executor costs only the tasks of the current step.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_row(df: DataFrame) -> Column:
    """All columns of ``df`` as one struct ``row``, so that no helper column can clash with them."""
    return F.struct(*[df[f"`{c}`"] for c in df.columns]).alias("row")


PART_ROWS = 10_000


def parts_of(rows: DataFrame) -> int:
    """Parts of about PART_ROWS rows to deal ``rows`` out to; it depends on the data alone, not on any setting."""
    return rows.count() // PART_ROWS + 1
