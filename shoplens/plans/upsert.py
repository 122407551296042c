"""A monthly table kept current by merging batches of new sales lines.

The store keeps mergeable partial measures (sums, counts, first and last
day) per month, shop and item, so a batch of lines, late ones for past
months included, is folded in without rereading old lines.  The state is
split into parts by month and by a hash bucket of (shop, item); a merge
rewrites only the parts its lines fall into, so a few late lines for an old
month rewrite a few buckets of that month, not the month.  A month that has
outgrown its buckets twofold gets more of them in the merge that finds it so.
Shop and item attributes attach when the table is read, as in the batch
monthly table.

Commits are atomic through numbered manifests: a merge writes the new parts
to a fresh folder and then publishes a new manifest naming every part's
current folder and every batch applied so far.  If a merge stops midway, the
previous manifest still describes a whole table; a batch whose id the
manifest lists is skipped, so applying it again after a restart changes
nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.enrich import attach_monthly_attributes, dated_lines
from shoplens.operators.rollup import combine_key_partials, line_partials
from shoplens.sources.manifests import latest_manifest, publish_manifest
from shoplens.sources.tables import Tables

_NULL_MONTH = "null"
# Groups that a part should hold; each part is one file.
TARGET_PART_ROWS = 2_000_000


class MonthlyStore:
    """The monthly table under ``root``, fed by batches of sales lines enriched with ``lookups``."""

    def __init__(self, spark: SparkSession, root: str, lookups: Tables, part_rows: int = TARGET_PART_ROWS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.lookups = lookups
        self.part_rows = part_rows

    # Manifests -------------------------------------------------------------

    def _manifest_dir(self) -> str:
        return f"{self.root}/_manifests"

    def manifest(self) -> dict:
        """The latest committed manifest.

        ``parts`` maps ``month-bucket`` to a folder and its number of groups, ``buckets`` each month
        to its number of buckets, and ``batches`` lists the ids of applied batches.
        """
        return latest_manifest(self.spark, self._manifest_dir()) or {"version": 0, "buckets": {}, "parts": {}, "batches": []}

    # Reading ---------------------------------------------------------------

    def _read(self, parts: list) -> DataFrame | None:
        return self.spark.read.parquet(*[folder for folder, _ in parts]) if parts else None

    def partials(self) -> DataFrame | None:
        """All stored partial measures, or None while the store is empty."""
        return self._read(list(self.manifest()["parts"].values()))

    def monthly(self) -> DataFrame:
        """The current monthly table (22 columns, one row per month, shop and item)."""
        partials = self.partials()
        if partials is None:
            raise RuntimeError("the store is empty; merge an initial batch first")
        return attach_monthly_attributes(self.lookups, partials)

    # Merging ---------------------------------------------------------------

    def applied(self, batch_id: str) -> bool:
        return batch_id in self.manifest()["batches"]

    def merge(self, batch_id: str, lines: DataFrame) -> bool:
        """Fold a batch of raw sales lines into the store; False if it was applied before."""
        manifest = self.manifest()
        if batch_id in manifest["batches"]:
            return False
        # Sizing, listing the touched parts and the write all read the batch's
        # partials, so they are kept for the length of the merge.
        new = line_partials(dated_lines(self.lookups, lines)).persist()
        try:
            parts, buckets = self._merged_parts(manifest, new)
        finally:
            new.unpersist()
        publish_manifest(self.spark, self._manifest_dir(), {
            "version": manifest["version"] + 1, "buckets": buckets, "parts": parts,
            "batches": [*manifest["batches"], batch_id]})
        return True

    def _merged_parts(self, manifest: dict, new: DataFrame) -> tuple[dict, dict]:
        """Write the parts that ``new`` changes; returns all parts and bucket counts after it."""
        parts, buckets = manifest["parts"], dict(manifest["buckets"])
        month = F.coalesce(F.col("date_block_num").cast("string"), F.lit(_NULL_MONTH))
        touched, sizes = set(), []
        for name, arriving in new.groupBy(month).count().collect():  # one row for each month
            own = [p for p in parts if p.rpartition("-")[0] == name]
            needed = -(-(arriving + sum(parts[p][1] for p in own)) // self.part_rows)
            if name not in buckets or needed >= 2 * buckets[name]:
                buckets[name] = needed
                touched.update(own)  # rows change their bucket, so all of the month is written anew
            sizes += [F.lit(name), F.lit(buckets[name])]
        if not sizes:
            return parts, buckets
        bucket = F.pmod(F.xxhash64("shop_id", "item_id"), F.create_map(*sizes)[month])
        part = F.concat_ws("-", month, bucket.cast("string"))
        touched.update(r[0] for r in new.select(part).distinct().collect())
        old = self._read([parts[p] for p in touched if p in parts])
        merged = combine_key_partials(new if old is None else old.unionByName(new)).withColumn("part", part)
        out = f"{self.root}/data/{uuid.uuid4().hex}"
        merged.repartition("part").write.partitionBy("part").parquet(out)
        written = self.spark.read.schema(merged.schema).parquet(out).groupBy("part").count().collect()
        kept = {p: v for p, v in parts.items() if p not in touched}
        return kept | {p: [f"{out}/part={p}", rows] for p, rows in written}, buckets
