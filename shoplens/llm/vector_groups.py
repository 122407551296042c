"""Link embeddings that point almost the same way, by filters that are spherical caps.

A filter is a direction; a vector passes it when their inner product comes close to that of the
vector's best direction.  The directions form a product code: vectors are rotated and cut into
blocks, each block has a few random code vectors, and every combination of them is one direction.
All directions that a vector passes can so be listed from a few inner products.  Vectors are
compared, in double precision, where they pass the same filter.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.llm.grouped import complete_groups
from shoplens.llm.storage import saved

COSINE = 0.98
BLOCKS = 3
FILTERS = 64  # filters for each vector of the table, so that a filter's group does not grow with the table
# How far below its best inner product a unit vector still passes filters; more finds more.  It is divided by the root
# of the vector's length, as inner products with random directions are, and by that of the logarithm of the block's
# codes, as the best of them lie closer together the more there are.
SLACK = 0.6
TOGETHER = 1_000  # larger groups are compared in pairs of parts of about this size
SEED = 7

_codes: dict[tuple[int, int], tuple] = {}


def codes_for(rows: int) -> int:
    """Code vectors of a block, for a table of so many rows; every combination over the blocks is a filter."""
    return max(8, math.ceil((FILTERS * rows) ** (1 / BLOCKS)))


def _product_code(size: int, count: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Signs and rotation for vectors of ``size`` numbers, and ``count`` code vectors for each block."""
    if (size, count) not in _codes:
        rng = np.random.default_rng(SEED)
        width = max(4, 1 << (size - 1).bit_length())
        turn = np.ones((1, 1))
        while len(turn) < width:
            turn = np.block([[turn, turn], [turn, -turn]])
        signs = rng.choice([-1.0, 1.0], width)
        codes = [rng.standard_normal((count, len(part))) for part in np.array_split(np.arange(width), BLOCKS)]
        codes = [c / np.linalg.norm(c, axis=1, keepdims=True) / np.sqrt(BLOCKS) for c in codes]
        _codes[size, count] = signs, turn / np.sqrt(width), codes
    return _codes[size, count]


def passed_filters(vector: np.ndarray, count: int) -> np.ndarray:
    """The numbers of all filters that the unit vector passes, its best one included; blocks have ``count`` codes."""
    signs, turn, codes = _product_code(len(vector), count)
    turned = turn @ (np.pad(vector, (0, len(signs) - len(vector))) * signs)
    cuts = np.cumsum([0] + [c.shape[1] for c in codes])
    own = [c @ turned[a:b] for c, a, b in zip(codes, cuts, cuts[1:])]
    best = [o.max() for o in own]
    numbers, sums = np.zeros(1, np.int64), np.zeros(1)
    threshold = sum(best) - SLACK / np.sqrt(len(signs) * np.log(count))
    for i, values in enumerate(own):  # only beginnings that can still reach the threshold are carried on
        sums, numbers = (sums[:, None] + values).ravel(), (numbers[:, None] * count + np.arange(count)).ravel()
        alive = sums + sum(best[i + 1:]) >= threshold
        sums, numbers = sums[alive], numbers[alive]
    return numbers


def _filters(batches: Iterable[pa.RecordBatch], count: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            vector = np.array(row["embedding"], np.float64)
            unit = vector / np.linalg.norm(vector)
            filters = passed_filters(unit, count)
            rows.extend({**row, "filter": f, "filters": filters.tolist()} for f in filters.tolist())
        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(
            [("id", pa.int64()), ("copies", pa.int64()), ("kind", pa.int64()), ("embedding", pa.list_(pa.float32())),
             ("filter", pa.int64()), ("filters", pa.list_(pa.int64()))]))


def _spanning(near: np.ndarray) -> np.ndarray:
    """For each row of a symmetric table of links, the first row of its component."""
    label = np.arange(len(near))
    while True:
        least = np.minimum(np.where(near, label, len(near)).min(1), label)
        least = least[least]
        if (least == label).all():
            return label
        label = least


def _compare(batches: Iterable[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    """Links found in each group: how many copies each vector links with, and a tie to its component there.

    Two vectors may meet in several filters; the link counts in the smallest filter that both pass.
    """
    for table in complete_groups(batches, "part"):
        part = table.column("part").to_numpy()
        edges = [*np.flatnonzero(np.diff(part, prepend=part[0] - 1)).tolist(), len(part)]
        groups = [(a, b) for a, b in zip(edges, edges[1:]) if b - a > 1]
        ids, copies, sides = (table.column(c).to_numpy() for c in ("id", "copies", "side"))
        out: list[tuple[np.ndarray, ...]] = []
        for a, b in groups:
            rows = table.slice(a, b - a)
            vectors = rows.column("embedding").combine_chunks()
            x = vectors.flatten().to_numpy().astype(np.float64).reshape(b - a, -1)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            near = x @ x.T >= cosine
            np.fill_diagonal(near, False)
            side = sides[a:b]
            if side.any():  # two parts of a large group: only links from one to the other
                near &= side[:, None] != side
            if not near.any():
                continue
            filters = rows.column("filters").combine_chunks()
            owner = np.repeat(np.arange(b - a), filters.value_lengths().to_numpy())
            passed = filters.flatten().to_numpy()
            smaller = passed < rows.column("filter")[0].as_py()
            names, number = np.unique(passed[smaller], return_inverse=True)
            both = np.zeros((b - a, len(names)), np.float32)
            both[owner[smaller], number] = 1
            counted = near & (both @ both.T == 0) if len(names) else near
            links = counted @ copies[a:b]
            tied = _spanning(near)
            used = near.any(1)
            out.append((ids[a:b][used], links[used], ids[a:b][tied[used]]))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*out)], names=["id", "links", "tied"])


def linked_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row with ``vec_id``, ``embedding`` and ``label``.

    Two vectors link when their labels are equal and their cosine is at least ``cosine``.  Vectors without a
    label, without length, of different lengths, or with null or non-finite numbers link with nothing.  Equal
    vectors are compared once and counted as often as they occur.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<float>").alias("embedding"), F.col("label"))
    fine = (F.col("label").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
            & F.exists("embedding", lambda x: x != 0))
    rows = rows.withColumn("fine", F.coalesce(fine, F.lit(False)))
    distinct = saved(rows.filter("fine").groupBy("label", "embedding").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    kind = F.xxhash64("label", F.size("embedding")).alias("kind")
    count = codes_for(distinct.count())
    filtered = saved(distinct.select("id", "copies", kind, "embedding").mapInArrow(
        lambda batches: _filters(batches, count), "id long, copies long, kind long, embedding array<float>, filter long, filters array<long>"), "vector-filters")
    sizes = filtered.groupBy("kind", "filter").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    parts = F.ceil(F.col("size") / TOGETHER).cast("int")
    sizes = saved(sizes.select(F.col("kind").alias("_kind"), F.col("filter").alias("_filter"), parts.alias("parts")), "filter-sizes")
    met = filtered.join(sizes, (F.col("kind") == F.col("_kind")) & (F.col("filter") == F.col("_filter")))
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    met = met.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    part = F.xxhash64("kind", "filter", F.least("own", "other"), F.greatest("own", "other"))
    met = met.select("id", "copies", "embedding", "filter", "filters", part.alias("part"), (F.col("own") > F.col("other")).cast("int").alias("side"),
                     (F.col("own") != F.col("other")).alias("across"))
    found = saved(met.repartition("part").sortWithinPartitions("part").mapInArrow(
        lambda batches: _compare(batches, cosine), "id long, links long, tied long"), "vector-links")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("tied").alias("b")))
    known = distinct.join(links, "id", "left").join(groups, F.col("id") == F.col("node"), "left").select(
        F.col("label").alias("_label"), F.col("embedding").alias("_embedding"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    known = saved(known, "vector-groups")
    joined = rows.join(known, F.col("fine") & (F.col("label") == F.col("_label")) & (F.col("embedding") == F.col("_embedding")), "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                         F.col("vec_id").eqNullSafe(component).alias("kept"))
