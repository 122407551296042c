"""Batch jobs that write the fixed category, rich and monthly tables.

Each job reads its input by path, counts rows read and written during the
write itself (no separate counting pass), and writes with a save mode that
refuses an existing target unless ``overwrite`` is asked.  The chain runner
runs the three jobs in order and resumes after a stop: every stage writes to
a fresh attempt folder and is marked complete only once that write has
committed, so a partial attempt is never read, appended to or reused.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators.enrich import clustered_by_item, fix_categories, rich_sales
from shoplens.operators.joins import DEFAULT_LIMIT, BroadcastLimit
from shoplens.operators.rollup import sorted_monthly_rollup, stored_attributes
from shoplens.session import run_folder
from shoplens.sources.csv_ingest import ingest_tables, write_csv
from shoplens.sources.schemas import INPUT_SCHEMAS, RICH
from shoplens.sources.sinks import (
    counted, is_complete, observed_rows, read_text_file, write_table, write_text_file,
)
from shoplens.sources.tables import Tables, conform, read_table


@dataclass(frozen=True)
class JobReport:
    """Row audit of one job run."""

    job: str
    path: str
    rows_read: int
    rows_written: int


def run_category_fix(spark: SparkSession, input_folder: str, out_path: str,
                     mode: str = "errorifexists") -> JobReport:
    """Write the fixed category table (coarse labels by id range) to ``out_path``."""
    raw, read_obs = counted(read_table(spark, input_folder, "item_categories"), "categories read")
    written = write_table(fix_categories(raw), out_path, mode)
    return JobReport("category_fix", out_path, observed_rows(read_obs), written)


def run_rich_sales(spark: SparkSession, input_folder: str, out_path: str,
                   categories_path: str | None = None, mode: str = "errorifexists",
                   limit: BroadcastLimit = DEFAULT_LIMIT) -> JobReport:
    """Write the rich table of the sales lines in ``input_folder`` to ``out_path``.

    The sales table must have its six declared columns.  With
    ``categories_path``, the fixed category table written by
    :func:`run_category_fix` is used instead of relabelling on the fly.
    """
    tables = Tables(spark, input_folder)
    sales, read_obs = counted(tables.daily_sales, "sales lines read")
    cats = None
    if categories_path:
        cats = conform(spark.read.parquet(categories_path), INPUT_SCHEMAS["item_categories"],
                       "fixed categories")
    rich = rich_sales(tables, limit, sales=clustered_by_item(sales), fixed_categories=cats)
    written = write_table(rich, out_path, mode)
    return JobReport("rich_sales", out_path, observed_rows(read_obs), written)


def read_rich(spark: SparkSession, path: str) -> DataFrame:
    return conform(spark.read.parquet(path), RICH, "rich table")


def run_monthly_sales(spark: SparkSession, rich_path: str, out_path: str,
                      mode: str = "errorifexists") -> JobReport:
    """Roll the rich table at ``rich_path`` up by month, shop and item; write it sorted by key."""
    stored = read_rich(spark, rich_path)
    rich, read_obs = counted(stored, "rich rows read")
    shops, items = [texts.persist() for texts in stored_attributes(stored)]
    try:
        written = write_table(sorted_monthly_rollup(rich, shops, items), out_path, mode)
    finally:
        shops.unpersist()
        items.unpersist()
    return JobReport("monthly_sales", out_path, observed_rows(read_obs), written)


CHAIN_STAGES = ("category_fix", "rich_sales", "monthly_sales")
COMPLETE_MARKER = "_COMPLETE"


def _stage_output(spark: SparkSession, out_root: str, stage: str) -> str | None:
    """The committed output folder of ``stage``, or None when it has not completed."""
    done = read_text_file(spark, f"{out_root}/{stage}/{COMPLETE_MARKER}")
    if done:
        path = f"{out_root}/{stage}/{done.strip()}"
        if is_complete(spark, path):
            return path
    return None


def run_chain(spark: SparkSession, input_folder: str, out_root: str,
              stages: tuple[str, ...] = CHAIN_STAGES) -> dict[str, str]:
    """Run the chosen stages in order, skipping those already complete.

    Returns the committed output folder of each stage run or skipped.  A stage
    whose earlier attempt stopped midway is redone in a new attempt folder;
    the marker naming the attempt is written only after its write committed.
    """
    unknown = [s for s in stages if s not in CHAIN_STAGES]
    if unknown:
        raise ValueError(f"unknown stage(s) {unknown}; choose from {CHAIN_STAGES}")
    outputs: dict[str, str] = {}
    for stage in CHAIN_STAGES:
        if stage not in stages:
            continue
        done = _stage_output(spark, out_root, stage)
        if done:
            outputs[stage] = done
            continue
        attempt = f"attempt-{uuid.uuid4().hex[:12]}"
        target = f"{out_root}/{stage}/{attempt}"
        if stage == "category_fix":
            run_category_fix(spark, input_folder, target)
        elif stage == "rich_sales":
            cats = outputs.get("category_fix") or _stage_output(spark, out_root, "category_fix")
            run_rich_sales(spark, input_folder, target, categories_path=cats)
        else:
            rich = outputs.get("rich_sales") or _stage_output(spark, out_root, "rich_sales")
            if rich is None:
                raise RuntimeError("monthly_sales needs a completed rich_sales stage")
            run_monthly_sales(spark, rich, target)
        write_text_file(spark, f"{out_root}/{stage}/{COMPLETE_MARKER}", attempt)
        outputs[stage] = target
    return outputs


def run_csv_chain(spark: SparkSession, csv_folder: str, out_root: str,
                  mode: str = "errorifexists", compression: str = "none") -> dict[str, dict[str, int]]:
    """Build the rich and monthly tables from ``<name>.csv`` files and deliver both as CSV.

    They are written to ``rich_csv`` and ``monthly_csv`` under ``out_root``, beside the Parquet
    tables they come from.  Returns each input file's counts of lines and malformed lines.
    """
    counts = ingest_tables(spark, csv_folder, f"{out_root}/tables", write_mode=mode)
    run_category_fix(spark, f"{out_root}/tables", f"{out_root}/categories", mode)
    run_rich_sales(spark, f"{out_root}/tables", f"{out_root}/rich", f"{out_root}/categories", mode)
    run_monthly_sales(spark, f"{out_root}/rich", f"{out_root}/monthly", mode)
    for name in ("rich", "monthly"):
        write_csv(spark.read.parquet(f"{out_root}/{name}"), f"{out_root}/{name}_csv", mode, compression)
    return counts


# Queries of (spark, folder) that run a job into a fresh folder of this run and
# return the table it wrote.

def category_fix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fixed category table, written and read back."""
    out = run_folder(spark, "category_fix")
    run_category_fix(spark, folder, out)
    return spark.read.parquet(out)


def rich_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rich table, written and read back."""
    out = run_folder(spark, "rich_sales")
    run_rich_sales(spark, folder, out)
    return read_rich(spark, out)


def monthly_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly table built from a written rich table, written sorted and read back."""
    root = run_folder(spark, "monthly_sales")
    run_rich_sales(spark, folder, f"{root}/rich")
    run_monthly_sales(spark, f"{root}/rich", f"{root}/monthly")
    return spark.read.parquet(f"{root}/monthly")


def chain_runner_job(spark: SparkSession, folder: str) -> DataFrame:
    """The final monthly table of the category fix, rich and monthly chain."""
    outputs = run_chain(spark, folder, run_folder(spark, "chain"))
    return spark.read.parquet(outputs["monthly_sales"])
