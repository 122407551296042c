"""Group near-duplicate documents by fingerprints that differ in few bits.

A 64-bit fingerprint is cut into three segments.  If two fingerprints differ in two bits at
most, at least one segment is the same in both, and so close in the next that both lie within
four bits of one codeword of the binary Golay code.  A segment together with the codewords near
the following one so gives keys of which such fingerprints always share one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components, forest
from shoplens.llm.grouped import complete_groups
from shoplens.llm.storage import saved, whole_row

SHINGLE = 3
MAX_BITS = 2  # what the keys are built for
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and length
COMPARED = 64  # keys with more fingerprints than this are taken apart by neighbouring values
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_COLUMNS = np.arange(8) * 256

GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, of the [23, 12] Golay code


def _remainder(word: int) -> int:
    for bit in range(22, 10, -1):
        if word >> bit & 1:
            word ^= GENERATOR << bit - 11
    return word


def _golay_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remainders of the low 12 and the high 11 bits; for each remainder, what to add to get nearby codewords' numbers.

    The code is perfect: each remainder belongs to exactly one error of at most three bits.  A word with
    three errors also lies four bits from five other codewords; any other has one codeword within four bits.
    """
    low = np.array([_remainder(w) for w in range(1 << 12)], np.int64)
    high = np.array([_remainder(w << 12) for w in range(1 << 11)], np.int64)
    codewords = [m << 11 | _remainder(m << 11) for m in range(1 << 12)]
    light = [c for c in codewords if c.bit_count() == 7]
    near = np.full((1 << 11, 6), -1, np.int64)
    ones = [1 << i for i in range(23)]
    errors = {0} | {a | b | c for a in ones for b in ones for c in ones}
    for e in errors:
        around = [0, *(c for c in light if (c ^ e).bit_count() == 4)] if e.bit_count() == 3 else [0]
        near[low[e & 4095] ^ high[e >> 12], :len(around)] = [(c ^ e) for c in around]
    return low, high, near


_tables: list = []


def near_codewords(words: np.ndarray) -> np.ndarray:
    """The numbers of all codewords within four bits of each 23-bit word, in six columns; -1 fills up."""
    if not _tables:
        _tables.extend(_golay_tables())
    low, high, near = _tables
    flips = near[low[words & 4095] ^ high[words >> 12]]
    return np.where(flips < 0, -1, (words[:, None] ^ flips) >> 11)


def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> int:
    """A bit is 1 if it is set in more than half of the shingles' hashes; 0 without words."""
    words = text.translate(_LOWER).split() if text else []
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle:
        return digest(b" ".join(words), 42)
    runs = zip(*[words[i:] for i in range(shingle)])
    hashes = np.fromiter([digest(b" ".join(r), 42) for r in runs], np.uint64, len(words) - shingle + 1)
    octets = hashes.astype("<u8").view(np.uint8).reshape(-1, 8) + _COLUMNS
    seen = np.bincount(octets.ravel(), minlength=2048).reshape(8, 256) @ _BITS
    return int.from_bytes(np.packbits(seen.ravel() * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id``, ``row_key`` (a hash of the text) and ``fingerprint`` as a signed number."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column(2)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(prints.view(np.int64))],
                                             names=["doc_id", "row_key", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text"), F.col("text").cast("binary"))
    return rows.mapInArrow(run, "doc_id long, row_key long, fingerprint long")


def _keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy()
        parts = [(prints.view(np.uint64) >> np.uint64(a)).astype(np.int64) & ((1 << n) - 1) for a, n in SEGMENTS]
        for i, same in enumerate(parts):
            near = near_codewords(parts[(i + 1) % 3])
            row, column = np.nonzero(near >= 0)
            key = (i << 40) | (same[row] << 12) | near[row, column]
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(prints[row])], names=["key", "fingerprint"])


def _links(batches: Iterable[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Links within each key, only as many as connect them; a fingerprint of a large group is linked to itself."""
    for table in complete_groups(batches, "key"):
        keys, prints = table.column("key").to_numpy(), table.column("fingerprint").to_numpy()
        starts = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1))
        sizes = np.repeat(np.diff(starts, append=len(keys)), np.diff(starts, append=len(keys)))
        large = np.unique(prints[sizes > COMPARED])
        keys, prints = keys[sizes <= COMPARED], prints[sizes <= COMPARED]
        found: list[tuple[int, int]] = []
        for gap in range(1, int(sizes[sizes <= COMPARED].max(initial=1))):
            a, b = prints[:-gap], prints[gap:]
            close = (keys[:-gap] == keys[gap:]) & (np.bitwise_count((a ^ b).view(np.uint64)) <= bits)
            found.extend(zip(a[close].tolist(), b[close].tolist()))
        pairs = np.array(forest(found), np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([pairs[:, 0], large])), pa.array(np.concatenate([pairs[:, 1], large]))],
                                         names=["a", "b"])


def link_fingerprints(prints: DataFrame, bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints with up to ``bits`` differing bits, 2 at most.

    Under one key of many fingerprints no pairs are compared.  Instead each fingerprint is listed under the
    values that differ from it in one bit: two that share such a value differ in two bits at most, and at most 64
    can share one.
    """
    if not 0 <= bits <= MAX_BITS:
        raise ValueError(f"the keys find fingerprints with up to {MAX_BITS} differing bits")
    keyed = prints.select("fingerprint").mapInArrow(_keys, "key long, fingerprint long")
    ordered = keyed.repartition("key").sortWithinPartitions("key")
    links = saved(ordered.mapInArrow(lambda batches: _links(batches, bits), "a long, b long"), "fingerprint-links")
    crowded = links.filter("a = b").select("a").distinct()
    flips = F.explode(F.array(F.lit(0).cast("long"), *[F.lit(1 << i if i < 63 else -(1 << 63)).cast("long") for i in range(64)]))
    around = crowded.select("a", flips.alias("flip")).select("a", "flip", F.col("a").bitwiseXOR(F.col("flip")).alias("value"))
    if bits < 2:  # then one of the two must be the shared value itself
        near = around.filter("flip <> 0").join(crowded.withColumnRenamed("a", "b"), F.col("value") == F.col("b")) if bits else around.limit(0)
        more = near.select("a", F.col("value").alias("b"))
    else:
        shared = around.groupBy("value").agg(F.collect_list("a").alias("all"), F.min("a").alias("b"))
        more = shared.filter(F.size("all") > 1).select(F.explode("all").alias("a"), "b").filter("a <> b")
    return links.filter("a <> b").unionByName(more)


def near_duplicate_groups(docs: DataFrame, shingle: int = SHINGLE, bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``row_key``, ``fingerprint``, ``component`` and ``component_id``, the smallest ``doc_id`` reachable by links.

    ``component`` is a fingerprint of the group and belongs to it alone, while groups can share a ``component_id``
    where documents share an id or have none.
    Texts without words have fingerprint 0 and are linked like any other.  A null ``doc_id`` is never a
    component's id unless no other row is in it.
    """
    rows = saved(fingerprints(docs, shingle), "fingerprints")
    prints = saved(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    groups = saved(connected_components(link_fingerprints(prints, bits)), "fingerprint-components")
    named = prints.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    least = named.groupBy("component").agg(F.min("first").alias("component_id"))
    names = saved(named.join(least, "component").select(F.col("fingerprint").alias("_print"), "component", "component_id"), "component-names")
    return rows.join(names, F.col("fingerprint") == F.col("_print")).drop("_print")


def first_of_each_group(docs: DataFrame, shingle: int = SHINGLE, bits: int = MAX_BITS) -> DataFrame:
    """One document of each group, the one with the smallest ``doc_id``, with the columns of ``docs``.

    Rows that share that id and the text are all the same document; one of them stays.
    """
    groups = near_duplicate_groups(docs, shingle, bits)
    kept = groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("component", "component_id").agg(
        F.min("row_key").alias("row_key"))
    rows = docs.select(whole_row(docs), F.col("doc_id").alias("id"), F.xxhash64("text").alias("key"))
    found = rows.join(kept, F.col("id").eqNullSafe(F.col("component_id")) & (F.col("key") == F.col("row_key")), "left_semi")
    return found.dropDuplicates(["id", "key"]).select("row.*")
