"""Compare how the sources of a corpus use words, to see which ones stand out and by which terms.

The first pass counts in how many documents each term occurs, and keeps the frequent ones.  They
are numbered by minimal perfect hashes, in shards that every task holds whole; the second pass
then only adds to the dense row of counters of each source.  Probabilities are whole numbers in
billionths, so that the same corpus gives the same figures whatever the order of its rows.
"""

from __future__ import annotations

import pickle
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.perfect_hash import PerfectHash
from shoplens.llm.storage import saved
from shoplens.operators.joins import lookup_join

MIN_DOCS = 10  # of a language, for a term to be kept
TOP_TERMS = 10
TERMS_HELD = 1_000_000
SHARD_TERMS = 500_000
SHARDS_AT_ONCE = 8  # held by every task in a pass over the texts, about 60 MB of hashes and terms
CHUNK_WORDS = 1_000_000  # looked up together
PENDING_WORDS = 16_000_000  # numbers kept before they are counted
UNIT = 1_000_000_000

# Terms are runs of letters and of characters outside ASCII, with A-Z lower-cased; all others become blanks.
_TO_TERMS = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))

_COUNTS = pa.schema([("source", pa.string()), ("slot", pa.int64()), ("n", pa.int64())])
_HASHES = pa.schema([("shard", pa.int64()), ("hash", pa.binary())])
_VALUES = pa.schema([("part", pa.string()), ("lang", pa.string()), ("source", pa.string()), ("item", pa.string()), ("value", pa.int64())])


def _occurrences(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents of each language a term occurs, added up for about TERMS_HELD terms at a time."""
    seen: defaultdict[str, Counter] = defaultdict(Counter)

    def counts() -> Iterator[pa.RecordBatch]:
        for lang, terms in seen.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(terms), pa.string()), pa.array(terms, pa.binary()).cast(pa.string()),
                                              pa.array(terms.values(), pa.int64())], names=["lang", "term", "docs"])
        seen.clear()

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            if (text := text.as_py()) is not None:
                seen[lang].update(set(text.translate(_TO_TERMS).split()))
        if sum(map(len, seen.values())) >= TERMS_HELD:
            yield from counts()
    yield from counts()


def frequent_terms(rows: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """``lang`` and ``term`` of the terms that occur in at least ``min_docs`` documents of the language."""
    each = rows.select("lang", F.col("text").cast("binary")).mapInArrow(_occurrences, "lang string, term string, docs long")
    return each.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).filter(F.col("docs") >= min_docs).select("lang", "term")


def _hash_of_shard(table: pa.Table) -> pa.Table:
    keys = [k.as_py() for k in table.column("key")]
    return pa.table([[table.column("shard")[0].as_py()], [pickle.dumps(PerfectHash(keys))]], schema=_HASHES)


def _names(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            keys = [k.decode().rpartition("\0") for k in pickle.loads(row["hash"]).keys()]
            slots = np.arange(len(keys)) + (row["shard"] << 32)
            yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array([k[0] for k in keys]), pa.array([k[2] for k in keys])],
                                             names=["slot", "lang", "term"])


def _count(batches: Iterable[pa.RecordBatch], shards: int, block) -> Iterator[pa.RecordBatch]:
    """How often each source uses each numbered term: ``source``, ``slot``, ``n``."""
    hashes = {number: pickle.loads(data) for number, data in block.value}
    words: defaultdict[tuple[str, str], list[bytes]] = defaultdict(list)  # by language and source
    pending: defaultdict[str, list[np.ndarray]] = defaultdict(list)  # slots by source
    read = kept = 0

    def slots_of(lang: str, terms: list[bytes]) -> np.ndarray:
        keys = [lang.encode() + b"\0" + t for t in terms]
        shard = np.fromiter(map(crc32, keys), np.int64, len(keys)) % shards
        out = np.full(len(keys), -1, np.int64)
        for number, known in hashes.items():
            mine = np.flatnonzero(shard == number)
            found = known.numbers([keys[i] for i in mine])
            out[mine] = np.where(found < 0, -1, found + (number << 32))
        return out

    def look_up() -> int:
        slots: dict[str, dict[bytes, int]] = {}
        for lang in {g[0] for g in words}:
            terms = list(set().union(*(w for g, w in words.items() if g[0] == lang)))
            slots[lang] = dict(zip(terms, slots_of(lang, terms).tolist()))
        new = 0
        for (lang, source), own in words.items():
            found = np.fromiter(map(slots[lang].__getitem__, own), np.int64, len(own))
            pending[source].append(found[found >= 0])
            new += len(pending[source][-1])
        words.clear()
        return new

    def counters() -> Iterator[pa.RecordBatch]:
        for source, parts in pending.items():
            every = np.concatenate(parts)
            for number, known in hashes.items():
                dense = np.bincount(every[every >> 32 == number] & 0xFFFFFFFF, minlength=len(known))
                used = np.flatnonzero(dense)
                yield pa.RecordBatch.from_arrays([pa.array([source] * len(used), pa.string()), pa.array(used + (number << 32)),
                                                  pa.array(dense[used].astype(np.int64))], schema=_COUNTS)
        pending.clear()

    for batch in batches:
        for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            if (text := text.as_py()) is not None:
                found = text.translate(_TO_TERMS).split()
                words[lang, source] += found
                read += len(found)
            if read >= CHUNK_WORDS:
                kept, read = kept + look_up(), 0
            if kept >= PENDING_WORDS:
                yield from counters()
                kept = 0
    look_up()
    yield from counters()


def term_counts(rows: DataFrame, terms: DataFrame) -> DataFrame:
    """``lang``, ``term`` and ``counts``, a map of each source that uses the term to how often it does."""
    spark = rows.sparkSession
    shards = terms.count() // SHARD_TERMS + 1
    key = F.concat("lang", F.lit("\0"), "term").cast("binary")
    keys = terms.select(key.alias("key"), F.pmod(F.crc32(key), F.lit(shards)).alias("shard"))
    hashes = saved(keys.groupBy("shard").applyInArrow(_hash_of_shard, "shard long, hash binary"), "term-hashes")
    counted = None
    for first in range(0, shards, SHARDS_AT_ONCE):
        held = hashes.filter(F.col("shard").between(first, first + SHARDS_AT_ONCE - 1)).collect()
        block = spark.sparkContext.broadcast([(r["shard"], bytes(r["hash"])) for r in held])
        part = rows.select("lang", "source", F.col("text").cast("binary")).mapInArrow(
            lambda batches, block=block: _count(batches, shards, block), "source string, slot long, n long")
        counted = part if counted is None else counted.unionByName(part)
    totals = counted.groupBy("slot", "source").agg(F.sum("n").alias("n"))
    by_slot = totals.groupBy("slot").agg(F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("counts"))
    return hashes.mapInArrow(_names, "slot long, lang string, term string").join(by_slot, "slot").drop("slot")


def probabilities(counts: np.ndarray, totals: np.ndarray, terms: int) -> np.ndarray:
    """1 + floor(UNIT * (count + 2) / (total + 2 * terms)), exact for totals of up to 9e15."""
    rest, whole, out = counts + 2, totals + 2 * terms, np.zeros_like(counts)
    for _ in range(3):  # long division, three decimals at a time
        rest = rest * 1000
        out, rest = out * 1000 + rest // whole, rest % whole
    return out + 1


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _compare(batches: Iterable[pa.RecordBatch], top: int) -> Iterator[pa.RecordBatch]:
    """Sums of distances for pairs of sources, and each source's best terms among those of a batch."""
    pairs: dict[str, tuple[list[str], np.ndarray]] = {}
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        for lang in set(langs.tolist()):
            rows = batch.filter(pa.array(langs == lang))
            sources, terms = rows.column("sources")[0].as_py(), rows.column("term").to_pylist()
            counts = rows.column("counts").flatten().to_numpy().reshape(len(terms), len(sources))
            totals = np.array(rows.column("totals")[0].as_py(), np.int64)
            size = rows.column("terms")[0].as_py()
            p = probabilities(counts, totals, size)
            sums = np.stack([distance(p[:, [i]], p).sum(axis=0) for i in range(len(sources))])
            pairs[lang] = (sources, sums + (pairs[lang][1] if lang in pairs else 0))
            q = probabilities(counts.sum(axis=1), totals.sum(), size)
            out = []
            for i, source in enumerate(sources):
                more = np.flatnonzero((counts[:, i] > 0) & (p[:, i] > q))
                value = distance(p[more, i], q[more])
                if len(more) > top:
                    high = value >= np.partition(value, -top)[-top]
                    more, value = more[high], value[high]
                best = sorted(zip((-value).tolist(), (terms[k].encode() for k in more)))[:top]
                out += [{"part": "term", "lang": lang, "source": source, "item": t.decode(), "value": -v} for v, t in best]
            yield pa.RecordBatch.from_pylist(out, schema=_VALUES)
    for lang, (sources, sums) in pairs.items():
        yield pa.RecordBatch.from_pylist([
            {"part": "pair", "lang": lang, "source": a, "item": b, "value": int(sums[i, j])}
            for i, a in enumerate(sources) for j, b in enumerate(sources) if i != j], schema=_VALUES)


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """How far the sources of each language differ, and the terms that set each one apart.

    ``docs`` has ``text``, ``lang`` and ``source``; nulls count as empty.  Returns ``lang``, ``source``, ``part``,
    ``item``, ``value`` and ``rank``.  Part ``pair`` has a row for every other source of the language, the most
    different first; part ``term`` the ``top`` terms that the source uses more than the whole language does.  Sources
    without kept terms are compared too.  Ties go by item.  Repeated rows count each time.
    """
    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")], "text")
    terms = saved(frequent_terms(rows, min_docs), "frequent-terms")
    counted = saved(term_counts(rows, terms), "term-counts")
    used = counted.select("lang", F.explode("counts").alias("source", "n"))
    groups = (rows.select("lang", "source", F.lit(0).cast("long").alias("n")).unionByName(used)
              .groupBy("lang", "source").agg(F.sum("n").alias("n")))
    # The result has a row for any two sources of a language, so one row can hold them all.
    listed = F.array_sort(F.collect_list(F.struct("source", "n")))
    langs = saved(groups.groupBy("lang").agg(listed.alias("groups")).join(
        terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms")), "lang", "left"), "sources")
    totals = langs.select("lang", "terms", F.col("groups.source").alias("sources"), F.col("groups.n").alias("totals"))
    dense = F.transform("sources", lambda s: F.coalesce(F.col("counts")[s], F.lit(0)))
    compared = lookup_join(counted, totals, "lang").select("lang", "term", dense.alias("counts"), "sources", "totals", "terms").mapInArrow(
        lambda batches: _compare(batches, top), "part string, lang string, source string, item string, value long")
    every = langs.select(F.lit("pair").alias("part"), "lang", F.explode("groups.source").alias("source"), F.col("groups.source").alias("others"))
    none = every.select("part", "lang", "source", F.explode("others").alias("item"), F.lit(0).cast("long").alias("value")).filter("source <> item")
    values = compared.unionByName(none).groupBy("part", "lang", "source", "item").agg(F.sum("value").alias("value"))
    best = Window.partitionBy("part", "lang", "source").orderBy(F.desc("value"), "item")
    return (values.withColumn("rank", F.row_number().over(best)).filter((F.col("part") == "pair") | (F.col("rank") <= top))
            .select("lang", "source", "part", "item", "value", "rank"))
