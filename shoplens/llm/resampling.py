"""Draw documents that resemble a target collection, by importance resampling.

Every run of one to three words falls into one of BUCKETS by checksum.  A bucket's gain is the
logarithm of how much more often the target holds it than the corpus.  A document's score is the
sum of its gains, looked up in one array, plus random noise fixed by its id; the highest scores
are a sample without replacement, weighted towards the target.

The scores are ranked by a radix sort from the last digit to the first.  Each pass is a stable
counting sort: the records of a digit keep their order, and the counts of smaller digits, and of
the same digit in earlier blocks, give every record its new place.  No step sees more than one
block of records, however often a score occurs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.positional_index import words_of
from shoplens.llm.storage import saved, whole_row

BUCKETS = 10_000
MIN_WORDS = 20  # shorter documents are scored, but never drawn
PERCENT = 5  # of the other documents
SEED = 42
DIGIT_BITS = 16
BLOCK_BITS = 20  # a block of a counting sort holds 2 ** BLOCK_BITS places

_COUNTS = pa.schema([("bucket", pa.int64()), ("n", pa.int64())])
_SCORES = pa.schema([("row_id", pa.int64()), ("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_features", pa.int64()),
                     ("weight", pa.int64())])


def features(text: bytes | None) -> tuple[int, np.ndarray]:
    """The number of words of a text, and the bucket of each run of one to three of them."""
    words = words_of(text)
    n = len(words)
    later = [b" " + w for w in islice(words, 1, None)]
    # A checksum goes on from that of the run without its last word.
    one = list(map(crc32, words))
    two = list(map(crc32, later, one))
    three = list(map(crc32, islice(later, 1, None), two))
    return n, np.array(one + two + three, np.int64) % BUCKETS


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for text in batch.column(0):
            counts += np.bincount(features(text.as_py())[1], minlength=BUCKETS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], schema=_COUNTS)


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in the ``text`` of all rows."""
    counted = texts.select(F.col("text").cast("binary")).mapInArrow(_count, "bucket long, n long")
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():  # BUCKETS rows at most
        counts[bucket] = n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's gain in thousandths, from its counts in the corpus and in the target."""
    s_all, t_all = float(corpus.sum()) + BUCKETS, float(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1.0) * s_all / ((s + 1.0) * t_all)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _scored(rows: DataFrame, gain: np.ndarray, seed: int) -> DataFrame:
    """``row_id``, ``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` of each row."""
    gain = rows.sparkSession.sparkContext.broadcast(gain)

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            facts = []
            for text in batch.column(2):
                n, buckets = features(text.as_py())
                facts.append((n, len(buckets), int(gain.value[buckets].sum())))
            columns = [pa.array(c, pa.int64()) for c in zip(*facts)] if facts else [pa.array([], pa.int64())] * 3
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], schema=_SCORES)

    weighed = rows.select("row_id", F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        weigh, "row_id long, doc_id long, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return weighed.withColumn("score", F.col("weight") + F.floor(-1000.0 * F.log(-F.log(uniform))))


def sorted_places(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with ``place``: from 0 without gaps, in ascending order of the whole-number ``keys``, the first one leading.

    Nulls count as the smallest value.  Rows that are equal in all keys take neighbouring places.
    """
    rows = saved(rows.withColumn("place", F.monotonically_increasing_id()), "unsorted")
    ends = rows.agg(*[F.struct(F.min(k), F.max(k), F.count_if(F.col(k).isNull())) for k in keys]).first()
    for key, (low, high, nulls) in reversed(list(zip(keys, ends))):
        if low is None or (low == high and not nulls):
            continue  # all rows are equal here
        number = F.coalesce(F.col(key) - F.lit(low) + 1, F.lit(0))
        for shift in range(0, (high - low + 1).bit_length(), DIGIT_BITS):
            digit = F.shiftright(number, shift).bitwiseAND((1 << DIGIT_BITS) - 1)
            rows = saved(_counting_sort(rows.withColumn("digit", digit)), "sorted")
    return rows


def _counting_sort(rows: DataFrame) -> DataFrame:
    """One stable pass by ``digit``: ``rows`` with their new ``place``."""
    columns = [c for c in rows.columns if c not in ("place", "digit")]
    rows = rows.withColumn("block", F.shiftright("place", BLOCK_BITS))
    counts = rows.groupBy("digit", "block").agg(F.count(F.lit(1)).alias("n"))
    # At most 2 ** DIGIT_BITS rows, one for each digit.
    smaller = counts.groupBy("digit").agg(F.sum("n").alias("n")).select(
        "digit", (F.sum("n").over(Window.orderBy("digit")) - F.col("n")).alias("smaller"))
    earlier = F.sum("n").over(Window.partitionBy("digit").orderBy("block")) - F.col("n")
    starts = counts.select("digit", "block", earlier.alias("earlier")).join(smaller, "digit")
    same = Window.partitionBy("digit", "block").orderBy("place")
    moved = rows.withColumn("nth", F.row_number().over(same)).join(starts, ["digit", "block"])
    return moved.select(*columns, (F.col("smaller") + F.col("earlier") + F.col("nth") - 1).alias("place"))


def _ranked(rows: DataFrame, target: DataFrame, percent: int, seed: int) -> DataFrame:
    gain = gains(bucket_counts(rows), bucket_counts(target))
    scored = saved(_scored(rows, gain, seed), "importance-scores")
    long_enough = F.col("n_words") >= MIN_WORDS
    candidates = scored.filter(long_enough).withColumn("below", -F.col("score"))
    drawn = candidates.count() * percent // 100
    ranked = sorted_places(candidates, ["below", "doc_id", "n_features", "row_id"]).withColumn(
        "rank", F.when(F.col("place") < drawn, F.col("place") + 1))
    others = scored.filter(~long_enough).withColumn("rank", F.lit(None).cast("long"))
    return ranked.select(others.columns).unionByName(others)


def importance_ranks(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """Every document's score, and its rank if it is drawn.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``.  Returns ``doc_id``, ``n_words``, ``n_features``,
    ``weight``, ``score`` and ``rank``: 1, 2, 3 ... for the ``percent`` of the documents of at least MIN_WORDS words
    that score highest, ties to the smaller id, else null.  A null or empty text has no features and weight 0; a
    null id counts as the smallest one, with noise of its own.  Repeated rows are drawn each for itself.
    """
    rows = docs.select("doc_id", "text", F.lit(0).cast("long").alias("row_id"))
    return _ranked(rows, target, percent, seed).drop("row_id")


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """The drawn documents of ``docs``, with all their columns."""
    numbered = saved(docs.select(F.monotonically_increasing_id().alias("row_id"), whole_row(docs)), "numbered")
    ranks = _ranked(numbered.select("row_id", "row.doc_id", "row.text"), target, percent, seed)
    return numbered.join(ranks.filter("rank is not null").select("row_id"), "row_id").select("row.*")
