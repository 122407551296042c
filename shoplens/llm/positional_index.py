"""Find benchmark passages in documents with a positional inverted index.

The documents' words are indexed in segments: for every term of a segment, the sorted
places where it stands.  A phrase is found by taking the places of its rarest term and
intersecting them with those of its other terms, each moved back by its offset.  Segments
are independent, so the index is built and searched without moving texts between tasks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import saved, whole_row

SEGMENT_WORDS = 1_000_000
WINDOW = 13
QUERY_WORDS = 1_000_000  # benchmark words that are searched for, and broadcast, at a time

# Words are runs of characters other than these, after A-Z are lower-cased; on UTF-8 bytes
# that makes every separator a blank and leaves all bytes of other alphabets alone.
_SEPARATORS = [*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]
_TO_WORDS = bytearray(range(256))
for _b in _SEPARATORS:
    _TO_WORDS[_b] = 0x20
for _b in range(ord("A"), ord("Z") + 1):
    _TO_WORDS[_b] = _b + 32
_TO_WORDS = bytes(_TO_WORDS)

SEGMENT_SCHEMA = ("segment long, doc_ids array<bigint>, row_keys array<bigint>, n_words array<bigint>, "
                  "terms binary, starts binary, places binary")
_ARROW = pa.schema([("segment", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("row_keys", pa.list_(pa.int64())),
                    ("n_words", pa.list_(pa.int64())), ("terms", pa.binary()), ("starts", pa.binary()), ("places", pa.binary())])


def words_of(text: bytes | None) -> list[bytes]:
    return text.translate(_TO_WORDS).split() if text else []


def _segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    docs, parts, size = [], [], 0
    terms: defaultdict[bytes, int] = defaultdict(count().__next__)

    def segment() -> pa.RecordBatch:
        lengths = np.array([d[2] for d in docs])
        ids = np.concatenate(parts) if parts else np.zeros(0, np.int32)
        # One place stays free between documents, so that no phrase runs from one into the next.
        places = np.arange(len(ids), dtype=np.int32) + np.repeat(np.arange(len(docs), dtype=np.int32), lengths)
        by_term = np.argsort(ids, kind="stable")
        starts = np.concatenate([[0], np.cumsum(np.bincount(ids, minlength=len(terms)))])
        return pa.RecordBatch.from_pylist([{
            "segment": number, "doc_ids": [d[0] for d in docs], "row_keys": [d[1] for d in docs], "n_words": lengths.tolist(),
            "terms": b" ".join(terms), "starts": starts.astype("<i4").tobytes(), "places": places[by_term].astype("<i4").tobytes()}],
            schema=_ARROW)

    for batch in batches:
        for key, row, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            words = words_of(text.as_py())
            docs.append((key, row, len(words)))
            if words:
                parts.append(np.fromiter(map(terms.__getitem__, words), np.int32, len(words)))
            size += len(words) + 1
            if size >= SEGMENT_WORDS:
                yield segment()
                docs, parts, size, number = [], [], 0, number + 1
                terms.clear()
                terms.default_factory = count().__next__
    if docs:
        yield segment()


def build_index(docs: DataFrame) -> DataFrame:
    """The stored index of ``doc_id`` and ``text``; rows are told apart by a hash of their text as well."""
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text"), F.col("text").cast("binary"))
    return saved(rows.mapInArrow(_segments, SEGMENT_SCHEMA), "positional-index")


class Segment:
    """The postings of one segment."""

    def __init__(self, row: dict):
        self.number = {t: i for i, t in enumerate(row["terms"].split(b" "))} if row["terms"] else {}
        self.starts = np.frombuffer(row["starts"], "<i4")
        self.places = np.frombuffer(row["places"], "<i4")
        self.first = np.concatenate([[0], np.cumsum(np.array(row["n_words"], np.int64) + 1)])

    def postings(self, term: bytes) -> np.ndarray:
        i = self.number.get(term)
        return self.places[:0] if i is None else self.places[self.starts[i]:self.starts[i + 1]]

    def phrase(self, words: tuple[bytes, ...]) -> np.ndarray:
        """Places where the words stand one after the other."""
        lists = [(self.postings(w), i) for i, w in enumerate(words)]
        lists.sort(key=lambda x: len(x[0]))
        found = lists[0][0] - lists[0][1]
        for places, offset in lists[1:]:
            if not len(found):
                break
            at = np.searchsorted(places, found + offset)
            found = found[places[np.minimum(at, len(places) - 1)] == found + offset]
        return found

    def near(self, words: tuple[bytes, ...], span: int) -> np.ndarray:
        """Places of the rarest word that have every other word within ``span`` words, in the same document."""
        lists = sorted((self.postings(w) for w in sorted(set(words))), key=len)
        found = lists[0]
        for places in lists[1:]:
            if not len(found) or not len(places):
                return found[:0]
            document = np.searchsorted(self.first, found, side="right")
            low = np.maximum(found - span, self.first[document - 1])
            high = np.minimum(found + span, self.first[document] - 1)
            found = found[np.searchsorted(places, high, side="right") > np.searchsorted(places, low)]
        return found


def windows_of(text: bytes | None, size: int = WINDOW) -> list[tuple[bytes, ...]]:
    """All runs of ``size`` words; a shorter text that has words is one window."""
    words = words_of(text)
    return [tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []


def _search(batches: Iterable[pa.RecordBatch], query) -> Iterator[pa.RecordBatch]:
    """Hits of each document: its place in the segment, the items found, and the merged spans that they cover.

    Only windows whose words all occur in a segment are looked up there.
    """
    windows, terms = query.value
    numbers = np.concatenate([n for _, n, _ in windows]) if windows else np.zeros(0, np.int64)
    begins = np.cumsum([0] + [len(n) for _, n, _ in windows])[:-1]
    for batch in batches:
        for row in batch.to_pylist():
            segment = Segment(row)
            known = np.fromiter((t in segment.number for t in terms), bool, len(terms))
            edges, items = defaultdict(list), defaultdict(set)
            possible = np.flatnonzero(np.logical_and.reduceat(known[numbers], begins)) if windows else begins
            for words, _, ids in map(windows.__getitem__, possible.tolist()):
                if len(found := segment.phrase(words)):
                    documents = np.searchsorted(segment.first, found, side="right") - 1
                    for place, d in zip((found - segment.first[documents]).tolist(), documents.tolist()):
                        edges[d].append((place, place + len(words)))
                    for d in np.unique(documents).tolist():
                        items[d].update(ids)
            out = []
            for d, spans in edges.items():
                merged: list[list[int]] = []
                for a, b in sorted(spans):
                    if merged and a <= merged[-1][1]:
                        merged[-1][1] = max(b, merged[-1][1])
                    else:
                        merged.append([a, b])
                out.append({"segment": row["segment"], "place": d, "items": sorted(items[d]),
                            "spans": [{"first": a, "last": b} for a, b in merged]})
            yield pa.RecordBatch.from_pylist(out, schema=_HITS)


_HITS = pa.schema([("segment", pa.int64()), ("place", pa.int32()), ("items", pa.list_(pa.string())),
                   ("spans", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())])))])


def find_passages(index: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Documents in which windows of benchmark items occur: ``segment``, ``place``, ``items`` and ``n_hit``.

    The benchmark is searched for in blocks of about QUERY_WORDS words, each sent to all tasks.
    """
    spark = index.sparkSession
    rows = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item"), F.col("text").cast("binary").alias("text"))
    rows = saved(rows.filter("text is not null"), "benchmark-items")
    size = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = size // (6 * QUERY_WORDS) + 1
    found = None
    for number in range(blocks):
        part = rows.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == number)
        items: defaultdict[tuple, set] = defaultdict(set)
        for row in part.toLocalIterator():
            for words in windows_of(bytes(row.text), window):
                items[words].add(row.item)
        terms = {t: i for i, t in enumerate({t for words in items for t in words})}
        query = spark.sparkContext.broadcast(
            ([(words, np.array([terms[t] for t in words]), sorted(ids)) for words, ids in items.items()], list(terms)))
        hits = index.select("segment", "n_words", "terms", "starts", "places").mapInArrow(
            lambda batches, query=query: _search(batches, query),
            "segment long, place int, items array<string>, spans array<struct<first: long, last: long>>")
        found = hits if found is None else found.unionByName(hits)
    spans = F.array_sort(F.flatten(F.collect_list("spans")))
    merged = F.aggregate("spans", F.struct(F.lit(0).cast("long").alias("upto"), F.lit(0).cast("long").alias("words")), lambda s, x: F.struct(
        F.greatest(s.upto, x.last).alias("upto"),
        (s.words + F.greatest(x.last - F.greatest(s.upto, x["first"]), F.lit(0))).alias("words")))
    return (found.groupBy("segment", "place").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
                                                  spans.alias("spans"))
            .select("segment", "place", "items", merged.words.alias("n_hit")))


_NEAR = pa.schema([("doc_id", pa.int64()), ("row_key", pa.int64()), ("item", pa.string()), ("place", pa.int64())])


def find_near(index: DataFrame, queries: dict[str, str], span: int) -> DataFrame:
    """Where all words of a query stand near each other, in any order.

    ``queries`` maps an item's name to its words.  Returns ``doc_id``, ``row_key``, ``item`` and ``place``: each place (from
    0) of the item's rarest word, in that part of the index, that has every other word within ``span`` words of the
    same document.  Of equally rare words the first in byte order is taken.  A query without words finds nothing.
    """
    wanted = {item: tuple(sorted(set(words_of(text.encode())))) for item, text in queries.items()}

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                segment, ids, keys = Segment(row), row["doc_ids"], row["row_keys"]
                for item, words in wanted.items():
                    if not words or not all(w in segment.number for w in words):
                        continue
                    found = segment.near(words, span)
                    documents = np.searchsorted(segment.first, found, side="right") - 1
                    places = (found - segment.first[documents]).tolist()
                    yield pa.RecordBatch.from_pylist([
                        {"doc_id": ids[d], "row_key": keys[d], "item": item, "place": at} for d, at in zip(documents.tolist(), places)], schema=_NEAR)

    return index.mapInArrow(search, "doc_id long, row_key long, item string, place long")


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, share: float = 0.05) -> DataFrame:
    """How much of each document consists of benchmark windows.

    Returns ``doc_id``, ``row_key`` (a hash of the text), ``n_words``, ``n_hit`` (words inside a window
    that occurs), ``items`` (ids of the items, as sorted strings) and ``contaminated``: hits make up at least
    ``share`` of the words.  Null texts have no words; items that share an id count as one, and a null id is
    written ``null``.
    """
    index = build_index(docs)
    hits = find_passages(index, benchmark, window)
    entries = F.posexplode(F.arrays_zip("doc_ids", "row_keys", "n_words")).alias("place", "doc")
    every = index.select(F.col("segment"), entries).select(
        "segment", "place", F.col("doc.doc_ids").alias("doc_id"), F.col("doc.row_keys").alias("row_key"), F.col("doc.n_words").alias("n_words"))
    return (every.join(hits, ["segment", "place"], "left")
            .withColumn("n_hit", F.coalesce("n_hit", F.lit(0)).cast("long"))
            .withColumn("items", F.coalesce("items", F.array().cast("array<string>")))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= share * F.col("n_words")))
            .drop("segment", "place"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the contaminated documents, with the same columns."""
    bad = contamination(docs, benchmark).filter("contaminated").select("doc_id", "row_key").distinct()
    rows = docs.select(whole_row(docs), F.col("doc_id").alias("id"), F.xxhash64("text").alias("key"))
    return rows.join(bad, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("row_key")), "left_anti").select("row.*")
