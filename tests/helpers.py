"""Folders and small tables for tests."""

import tempfile


def write_tables(spark, folder: str, tables: dict) -> str:
    """Write small made-up tables as ``<name>.parquet`` folders under ``folder``."""
    from shoplens.sources.schemas import INPUT_SCHEMAS

    for name, schema in INPUT_SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="run-")
