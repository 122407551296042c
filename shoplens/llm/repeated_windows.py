"""Remove passages that already stand earlier in the corpus, to the exact word.

A passage is found by its windows of consecutive words.  Neighbouring windows that share a
minimiser, the smallest hash of the short word runs in them, travel together as one packed
string to the bucket of that minimiser.  Equal windows have equal minimisers, so each bucket
can find its repeats by sorting, alone.  The windows of a very frequent minimiser are spread over
all buckets by their own hashes instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 20
RUN = 3  # words hashed together to find the minimiser
BATCH_BYTES = 6_000_000
HASHED_BYTES = 1 << 16
BUCKET_BYTES = 12_000_000  # of text that a bucket stands for
HOT_WINDOWS = 100_000  # a minimiser of so many windows does not have them in one bucket
MOST_HOT = 4_000_000  # minimisers treated so; in a corpus that could have more, it takes more windows
SAMPLE = 1_024  # one window in so many is counted to find them
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)

_PACKED = pa.schema([("bucket", pa.int64()), ("doc_ids", pa.binary()), ("row_keys", pa.binary()), ("firsts", pa.binary()),
                     ("counts", pa.binary()), ("words", pa.binary()), ("hashes", pa.binary())])
PACKED_SCHEMA = "bucket long, doc_ids binary, row_keys binary, firsts binary, counts binary, words binary, hashes binary"
SPANS_SCHEMA = "doc_id long, row_key long, spans array<struct<first: int, last: int>>"


_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_BYTES = np.random.default_rng(5).integers(1, 1 << 64, 256, np.uint64)  # a number for each byte value
_BASE = 0x5851F42D4C957F2D  # any odd number has an inverse modulo 2 ** 64
_powers: list[np.ndarray] = []


def _powers_up_to(size: int) -> list[np.ndarray]:
    """Powers of _BASE and of its inverse, modulo 2 ** 64."""
    if not _powers or len(_powers[0]) < size:
        _powers[:] = [np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size, x, np.uint64)]))
                      for x in (_BASE, pow(_BASE, -1, 1 << 64))]
    return _powers


def words_in(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, end and 64-bit hash of each word of ``text``.

    A word's hash is a polynomial over its bytes, taken as the difference of two running sums.  The sums run
    over HASHED_BYTES at a time, which stay in the processor's cache, or over one longer word.
    """
    data = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff(_SPACE[data], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    codes = np.empty(len(starts), np.uint64)
    cuts = np.searchsorted(starts, np.arange(0, len(data) + HASHED_BYTES, HASHED_BYTES)).tolist()
    for a, b in zip(cuts, cuts[1:]):
        if a < b:
            first, size = starts[a], int(ends[b - 1] - starts[a])
            up, down = _powers_up_to(size)
            sums = np.zeros(size + 1, np.uint64)
            np.cumsum(_BYTES[data[first:first + size]] * up[:size], out=sums[1:])
            at = starts[a:b] - first
            codes[a:b] = (sums[ends[a:b] - first] - sums[at]) * down[at]
    return starts, ends, codes ^ (codes >> np.uint64(32))


def _mixed(a: np.ndarray, b: np.ndarray, by: int = 0) -> np.ndarray:
    x = a * _MIX[by] + b
    return (x ^ (x >> np.uint64(29))) * _MIX[2]


def _over(values: np.ndarray, size: int, join) -> np.ndarray:
    """``join`` over every run of ``size`` values, doubling the length as often as it goes."""
    out, done, power, length = None, 0, values, 1
    while True:
        if size & length:
            if out is None:
                out = power
            else:
                n = len(values) - done - length + 1
                out = join(out[:max(n, 0)], power[done:done + max(n, 0)])
            done += length
        if done == size:
            return out[:max(len(values) - size + 1, 0)]
        power, length = join(power[:max(len(power) - length, 0)], power[length:]), length * 2


def window_hashes(words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit hashes of every run of ``size`` words."""
    return (_over(words, size, lambda a, b: _mixed(a, b, 0)), _over(words ^ _MIX[1], size, lambda a, b: _mixed(a, b, 1)))


def have_earlier(h1: np.ndarray, h2: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Which windows have an equal one at a smaller ``place``."""
    order = np.argsort(h1)
    a, b = h1[order], h2[order]
    same = a[1:] == a[:-1]
    if (same & (b[1:] != b[:-1])).any():  # different windows with one hash in common
        order = np.lexsort((h2, h1))
        a, b = h1[order], h2[order]
        same = (a[1:] == a[:-1]) & (b[1:] == b[:-1])
    out = np.zeros(len(h1), bool)
    if same.any():
        starts = np.flatnonzero(np.concatenate([[True], ~same]))
        ordered = place[order]
        out[order] = ordered > np.repeat(np.minimum.reduceat(ordered, starts), np.diff(starts, append=len(order)))
    return out


def _spans(doc: np.ndarray, first: np.ndarray, doc_ids: np.ndarray, row_keys: np.ndarray) -> pa.RecordBatch:
    """Window starts, by document number, as one list of runs for each document."""
    order = np.lexsort((first, doc))
    doc, first = doc[order], first[order]
    begin = np.flatnonzero((np.diff(doc, prepend=-1) != 0) | (np.diff(first, prepend=-2) != 1))
    last = np.concatenate([begin[1:], [len(doc)]]) - 1 if len(doc) else begin
    owner = doc[begin]
    new = np.flatnonzero(np.diff(owner, prepend=-1))
    runs = pa.StructArray.from_arrays([pa.array(first[begin], pa.int32()), pa.array(first[last], pa.int32())], names=["first", "last"])
    lists = pa.ListArray.from_arrays(pa.array(np.append(new, len(owner)), pa.int32()), runs)
    return pa.RecordBatch.from_arrays([pa.array(doc_ids[owner[new]]), pa.array(row_keys[owner[new]]), lists], names=["doc_id", "row_key", "spans"])


class Texts:
    """Some documents' ids and row keys, with their words in one text."""

    def __init__(self, docs: list[tuple[int, int, bytes]]):
        self.ids, self.keys = (np.array([d[i] for d in docs], np.int64) for i in (0, 1))
        self.text = b" ".join(d[2] for d in docs)
        self.starts, self.ends, self.codes = words_in(self.text)
        after = np.cumsum([len(d[2]) + 1 for d in docs])
        self.lengths = np.diff(np.searchsorted(self.starts, after), prepend=0)  # words of each document


def _documents(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[Texts]:
    """The documents that are long enough for a window, about BATCH_BYTES at a time."""
    docs, total = [], 0
    for batch in batches:
        for key, row, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            text = text.as_py()
            if len(text) >= 2 * size - 1:
                docs.append((key, row, text))
                total += len(text)
                if total >= BATCH_BYTES:
                    yield Texts(docs)
                    docs, total = [], 0
    if docs:
        yield Texts(docs)


def _minimisers(codes: np.ndarray, size: int) -> np.ndarray:
    return _over(_over(codes, RUN, lambda a, b: _mixed(a, b, 1)), size - RUN + 1, np.minimum)


def _sampled(batches: Iterable[pa.RecordBatch], size: int, sample: int) -> Iterator[pa.RecordBatch]:
    """Minimisers of one in ``sample`` different windows of each batch, with how many of them have each.

    Windows are chosen by their hash and the batch, so that one that every batch holds is chosen in some.
    """
    for docs in _documents(batches, size):
        codes, lengths = docs.codes, docs.lengths
        hashes = _over(codes, size, lambda a, b: _mixed(a, b, 0))
        batch = docs.keys[:1].view(np.uint64)
        at = np.flatnonzero(_mixed(hashes, batch) % np.uint64(sample) == 0)
        at = at[np.repeat(np.cumsum(lengths), lengths)[at] - at >= size]  # inside one document
        at = at[np.unique(hashes[at], return_index=True)[1]]
        runs = _over(codes, RUN, lambda a, b: _mixed(a, b, 1))
        values, counts = np.unique(runs[at[:, None] + np.arange(size - RUN + 1)].min(1), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], names=["minimiser", "windows"])


def _pack(batches: Iterable[pa.RecordBatch], buckets: int, size: int, hot: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each batch of documents finds its own repeats; the first of each window travels on, in packed strings.

    Windows whose minimiser is in ``hot`` travel as their two hashes.
    """
    packer = zstandard.ZstdCompressor(level=1)

    def rows(docs: Texts) -> pa.RecordBatch:
        ids, keys, lengths, codes = docs.ids, docs.keys, docs.lengths, docs.codes
        ends = np.cumsum(lengths)
        h1, h2 = window_hashes(codes, size)
        least = _minimisers(codes, size)
        owner = np.repeat(np.arange(len(ids)), lengths)[:len(h1)]
        start = np.arange(len(h1)) - (ends - lengths)[owner]
        whole = np.flatnonzero(start + size <= lengths[owner])
        place = (np.unique(ids, return_inverse=True)[1].astype(np.int64)[owner[whole]] << 32) | start[whole]
        later = have_earlier(h1[whole], h2[whole], place)
        out = []
        if later.any():  # known here already; passed on to the documents with everything else
            spans = _spans(owner[whole[later]], start[whole[later]], ids, keys)
            with (sink := pa.BufferOutputStream()), pa.ipc.new_stream(sink, spans.schema) as writer:
                writer.write_batch(spans)
            out.append({"bucket": int(place[0] ^ len(codes)) % buckets, "words": sink.getvalue().to_pybytes()})
        first = whole[~later]
        spread = np.isin(least[first], hot)
        single, first = first[spread], first[~spread]
        if len(single):
            bucket = (h1[single] % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            single, bucket = single[order], bucket[order]
            edges = [*np.flatnonzero(np.diff(bucket, prepend=-1)).tolist(), len(bucket)]
            for a, b in zip(edges, edges[1:]):
                at = single[a:b]
                out.append({"bucket": int(bucket[a]), "doc_ids": ids[owner[at]].tobytes(), "row_keys": keys[owner[at]].tobytes(),
                            "firsts": start[at].astype(np.int32).tobytes(), "counts": np.ones(b - a, np.int32).tobytes(),
                            "hashes": np.stack([h1[at], h2[at]]).tobytes()})
        if len(first):
            cut = np.flatnonzero((np.diff(first, prepend=-2) != 1) | (np.diff(least[first], prepend=~least[first[0]]) != 0)
                                 | (np.diff(owner[first], prepend=-1) != 0))
            head, count = first[cut], np.diff(cut, append=len(first))
            bucket = (least[head] % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            head, count, bucket = head[order], count[order], bucket[order]
            strings = [docs.text[a:b] for a, b in zip(docs.starts[head].tolist(), docs.ends[head + count + size - 2].tolist())]
            edges = [*np.flatnonzero(np.diff(bucket, prepend=-1)).tolist(), len(bucket)]
            for a, b in zip(edges, edges[1:]):
                at = head[a:b]
                out.append({"bucket": int(bucket[a]), "doc_ids": ids[owner[at]].tobytes(), "row_keys": keys[owner[at]].tobytes(),
                            "firsts": start[at].astype(np.int32).tobytes(), "counts": count[a:b].astype(np.int32).tobytes(),
                            "words": packer.compress(b" ".join(strings[a:b]))})
        return pa.RecordBatch.from_pylist(out, schema=_PACKED)

    yield from map(rows, _documents(batches, size))


def _count(table: pa.Table, size: int) -> pa.Table:
    """The repeats among the packed strings of one bucket."""
    out, packed = [], []
    for row in table.to_pylist():
        if row["counts"] is None:
            out.extend(pa.ipc.open_stream(row["words"]))
        else:
            packed.append(row)
    if packed:
        unpacker = zstandard.ZstdDecompressor()
        packed.sort(key=lambda r: r["words"] is None)  # windows that came as hashes stand last
        codes = np.concatenate([np.empty(0, np.uint64), *(words_in(unpacker.decompress(r["words"]))[2] for r in packed if r["words"])])
        known = np.concatenate([np.empty((2, 0), np.uint64), *(np.frombuffer(r["hashes"], np.uint64).reshape(2, -1) for r in packed if r["hashes"])], 1)
        ids, keys = (np.concatenate([np.frombuffer(r[c], np.int64) for r in packed]) for c in ("doc_ids", "row_keys"))
        firsts, counts = (np.concatenate([np.frombuffer(r[c], np.int32) for r in packed]).astype(np.int64) for c in ("firsts", "counts"))
        begin = np.cumsum(counts + size - 1) - (counts + size - 1)  # first word of each string
        string = np.repeat(np.arange(len(counts)), counts)
        inside = np.arange(len(string)) - np.repeat(np.cumsum(counts) - counts, counts)
        at = (begin[string] + inside)[:len(string) - known.shape[1]]
        h1, h2 = (np.concatenate([h[at], k]) for h, k in zip(window_hashes(codes, size), known))
        start = firsts[string] + inside
        place = (np.unique(ids, return_inverse=True)[1].astype(np.int64)[string] << 32) | start
        later = have_earlier(h1, h2, place)
        if later.any():
            pairs, doc = np.unique(np.stack([ids, keys], 1), axis=0, return_inverse=True)
            out.append(_spans(doc.ravel()[string[later]], start[later], pairs[:, 0], pairs[:, 1]))
    return pa.Table.from_batches(out, schema=_SPANS).combine_chunks()


_SPANS = pa.schema([("doc_id", pa.int64()), ("row_key", pa.int64()),
                    ("spans", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))])


def packed_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """The windows of all documents, packed by ``bucket``; equal ones are in the same bucket.

    Frequent minimisers are found first, in a sample of all windows that is the same share of any corpus.
    The sample only decides where windows meet, never which are compared.  A text has fewer windows than
    bytes / 2, so at most MOST_HOT minimisers can reach half of the limit.
    """
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))), F.xxhash64("text"), F.col("text").cast("binary").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets, limit, hot = size // BUCKET_BYTES + 1, max(HOT_WINDOWS, size / MOST_HOT), []
    rows = rows.filter("text is not null")
    if buckets > 1:
        frequent = rows.mapInArrow(lambda batches, sample=SAMPLE: _sampled(batches, window, sample), "minimiser long, windows long")
        hot = [r.minimiser for r in frequent.groupBy("minimiser").agg(F.sum("windows").alias("windows"))
               .filter(F.col("windows") * SAMPLE >= limit / 2).collect()]
    spread = np.array(hot, np.int64).view(np.uint64)
    return rows.mapInArrow(lambda batches: _pack(batches, buckets, window, spread), PACKED_SCHEMA)


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``row_key`` and ``spans``: runs of places where a window starts that also starts earlier.

    Earlier is a smaller ``doc_id``, or a smaller place under the same one.
    """
    return packed_windows(docs, window).groupBy("bucket").applyInArrow(lambda table: _count(table, window), SPANS_SCHEMA)


def _kept(batches: Iterable[pa.RecordBatch], size: int, with_text: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_words, removed, digests, texts = [], [], [], []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            words = (text.as_py() or b"").split()
            kept = words
            if (runs := spans.as_py()):
                keep = np.ones(len(words), bool)
                for run in runs:
                    keep[run["first"]:run["last"] + size] = False
                kept = list(compress(words, keep.tolist()))
            joined = b" ".join(kept)
            n_words.append(len(words))
            removed.append(len(words) - len(kept))
            digests.append(hashlib.sha256(joined).hexdigest())
            texts.append(joined.decode("utf-8", "replace") if with_text else None)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(removed, pa.int64()),
                                          pa.array(digests, pa.string()), pa.array(texts, pa.string())],
                                         names=["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])


def without_repeats(docs: DataFrame, window: int = WINDOW, with_text: bool = True) -> DataFrame:
    """Each document without the words of windows that also start earlier in the corpus.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` and ``kept_text``, the words left over with
    one blank between them (null unless ``with_text``).  Words are runs of anything but ASCII white space.
    Null texts have no words.  Rows that share a ``doc_id`` count as one document read twice: of two equal
    windows at the same place neither is earlier.
    """
    spans = repeated_spans(docs, window).groupBy(F.col("doc_id").alias("_id"), F.col("row_key").alias("_key")).agg(
        F.flatten(F.collect_list("spans")).alias("spans"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("row_key"), F.col("text").cast("binary").alias("text"))
    joined = rows.join(spans, (F.coalesce("doc_id", F.lit(-(1 << 63))) == F.col("_id")) & (F.col("row_key") == F.col("_key")), "left")
    return joined.select("doc_id", "text", "spans").mapInArrow(
        lambda batches: _kept(batches, window, with_text),
        "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string")
