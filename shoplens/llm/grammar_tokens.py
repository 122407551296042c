"""Tokenize documents and store the token ids compressed by a grammar of frequent pairs.

Documents are sorted by id and packed into blocks.  In each block, frequent pairs of
neighbouring ids are replaced by new symbols again and again; the block keeps the pair
behind each symbol and how many ids it expands to, so that any range of ids can be
decoded without the ids before it.
"""

from __future__ import annotations

import gc
import json
import re
import zlib
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_IDS = 2_000_000  # a block is closed when it holds so many ids
PASSES = 5  # rounds of pair replacement; a symbol so stands for up to 2 ** PASSES ids
PASS_RULES = 3_000  # most new symbols in a round
LEAST_SEEN = 8  # occurrences that make a pair worth a rule, which takes 12 bytes and saves 2 at each
BYTES_AT_ONCE = 4_000_000  # of text that is encoded together
CACHED_WORDS = 500_000  # and as many again from before
HASH = np.uint64(0x9E3779B97F4A7C15)

BLOCK_SCHEMA = ("part int, block int, n_ids long, doc_ids array<bigint>, ends array<bigint>, "
                "first_symbol long, pairs binary, lengths binary, symbols binary, symbol_bytes int")

# Small letters that normalizing leaves as they are.
_SMALL_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_PUNCTUATION = ",.!?:;#$%&*\""
_encoders: dict[int, "WordEncoder"] = {}


class WordEncoder:
    """Encodes texts with a tokenizer that never joins characters across blanks.

    Such a tokenizer gives a text the ids of its words one after the other, so the ids of
    frequent words are kept and only new words are passed to the tokenizer, many at a time.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        # This common pattern never puts letters and punctuation into one token.
        self.splits = r"[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+" in definition.replace("\\\\", "\\")
        self.folds = self.splits and '"Lowercase"' in definition
        self.letters = re.compile(f"[{_SMALL_LETTERS}]+") if self.splits and _keeps_letters(json.loads(definition)) else None
        if self.letters:
            self.in_model = {ord(c): self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in _SMALL_LETTERS}
        self.known: dict[str, bytes] = {"": b""}
        self.older: dict[str, bytes] = {}

    @classmethod
    def shared(cls, definition: str) -> "WordEncoder":
        """One encoder for each Python worker and tokenizer."""
        key = zlib.crc32(definition.encode())
        if key not in _encoders:
            _encoders[key] = cls(definition)
        return _encoders[key]

    def _parts(self, words: pa.Array) -> tuple[pa.Array, pa.Array]:
        """The words without the punctuation behind them, in lower case if that makes no difference, and the punctuation.

        Only a plain letter can have punctuation cut off: some others become a letter and a mark, which
        the tokenizer joins with what follows.  Only plain words are lowered, since capitals may take marks otherwise.
        """
        if self.folds:
            words = pc.if_else(pc.string_is_ascii(words), pc.ascii_lower(words), words)
        cut = pc.utf8_rtrim(words, characters=_PUNCTUATION)
        ends = pc.match_substring_regex(cut, "[A-Za-z]$")
        if not self.splits:
            ends = pc.and_(ends, False)
        return pc.if_else(ends, cut, words), pc.if_else(ends, pc.replace_substring_regex(words, "(?s)^.*[A-Za-z]", ""), "")

    def _ids_of(self, parts: list[str]) -> list[bytes]:
        """The ids of each part; new ones are encoded, those known from before the last clearing taken over."""
        found = list(map(self.known.get, parts))
        missing = [i for i, x in enumerate(found) if x is None]
        words = [parts[i] for i in missing]
        ids = list(map(self.older.get, words))
        new = [i for i, x in enumerate(ids) if x is None]
        if self.letters:
            tokenize, plain, rest = self.tokenizer.model.tokenize, self.letters.fullmatch, []
            for i in new:
                word = words[i]
                if plain(word):
                    word = word if word.isascii() else word.translate(self.in_model)
                    ids[i] = array("I", [t.id for t in tokenize(word)]).tobytes()
                else:
                    rest.append(i)
            new = rest
        for i, x in zip(new, self._encode_new([words[i] for i in new])):
            ids[i] = x
        self.known.update(zip(words, ids))
        for i, x in zip(missing, ids):
            found[i] = x
        return found

    def _encode_new(self, words: list[str]) -> list[bytes]:
        """Encode some words at a time: the tokenizer slows down on long texts."""
        texts = [" ".join(words[i:i + 100]) for i in range(0, len(words), 100)]
        found = self.tokenizer.encode_batch(texts, add_special_tokens=False)
        sizes = list(map(len, found))
        ids = np.fromiter(chain.from_iterable(e.ids for e in found), "<u4", sum(sizes))
        first = np.cumsum([0] + [len(t) + 1 for t in texts])[:-1]
        at = np.fromiter(map(itemgetter(0), chain.from_iterable(e.offsets for e in found)), np.int64, len(ids)) + np.repeat(first, sizes)
        cuts = np.searchsorted(at, np.cumsum([0] + [len(w) + 1 for w in words])).tolist()
        raw = ids.tobytes()
        return [raw[4 * a:4 * b] for a, b in zip(cuts, cuts[1:])]

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, ``end`` behind each one, and where each text ends among them.

        Python's search for reference cycles is off meanwhile: there are none, and going through
        all the words again and again would take a fifth of the time.
        """
        collecting = gc.isenabled()
        gc.disable()
        try:
            return self._encode(texts, end)
        finally:
            if collecting:
                gc.enable()

    def _encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.known) > CACHED_WORDS:
            self.known, self.older = {"": b""}, self.known
        split = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        parts = pa.concat_arrays(self._parts(words.dictionary)).dictionary_encode()
        found = self._ids_of(parts.dictionary.to_numpy(zero_copy_only=False).tolist())
        size = np.fromiter(map(len, found), np.int64, len(found)) // 4
        # Each different word is its two parts, and the end of a text a word of its own, behind all others.
        ids, ends = _picked(np.frombuffer(b"".join(found), "<u4"), size, parts.indices.to_numpy().reshape(2, -1).T.ravel())
        ids, size = np.append(ids, np.uint32(end)), np.append(np.diff(ends[1::2], prepend=0), 1)
        last = np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))
        ids, ends = _picked(ids, size, np.insert(words.indices.to_numpy(), last, len(size) - 1))
        return ids, ends[last + np.arange(len(last))]


def _keeps_letters(definition: dict) -> bool:
    """Whether a word of small letters goes to the tokenizer's model whole and unchanged, only with its bytes spelt as characters."""
    first, then = definition["normalizer"] or {}, definition["pre_tokenizer"] or {}
    before = first.get("normalizers", [])
    split = then.get("pretokenizers", [])
    return ([x["type"] for x in before] == ["NFC", "Replace", "Lowercase"] and before[1]["pattern"] == {"Regex": r"\s+"}
            and [x["type"] for x in split] == ["Split", "ByteLevel"] and not split[1]["add_prefix_space"]
            and definition["model"]["type"] == "BPE" and not any(x["content"].isalpha() for x in definition["added_tokens"]))


def _picked(ids: np.ndarray, size: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the runs named in ``order``, and where each run ends; ``ids`` holds runs of the given sizes."""
    sizes = size[order]
    ends = np.cumsum(sizes)
    places = np.repeat((np.cumsum(size) - size)[order] - (ends - sizes), sizes)
    places += np.arange(len(places))
    return ids[places], ends


def _find_rules(code: np.ndarray) -> np.ndarray:
    """The most frequent of all pairs of neighbours; a pair is one number."""
    pairs, seen = np.unique(code, return_counts=True)
    keep = np.flatnonzero(seen >= LEAST_SEEN)
    return pairs[keep[np.argsort(-seen[keep], kind="stable")[:PASS_RULES]]]


def compress(ids: np.ndarray) -> dict:
    """Replace frequent pairs, round by round; returns the fields of BLOCK_SCHEMA that hold the grammar."""
    x = ids.astype(np.uint32)
    first = int(x.max(initial=0)) + 1
    # A pair is one number of two halves; short halves, where all symbols fit, are counted in half the time.
    kind, half = (np.uint32, 16) if first + PASSES * PASS_RULES <= 1 << 16 else (np.uint64, 32)
    half, factor, rest = kind(half), kind(HASH >> np.uint64(64 - 2 * half)), kind(2 * half - 16)
    pairs = np.zeros(0, kind)
    for _ in range(PASSES):
        code = (x[:-1].astype(kind) << half) | x[1:]
        rules = _find_rules(code)
        if not len(rules):
            break
        # A hash table with one pair in a slot; pairs that lose their slot wait for the next round.
        slot = (rules * factor) >> rest
        table, number = np.zeros(1 << 16, kind), np.zeros(1 << 16, np.uint32)
        slot, winner = np.unique(slot, return_index=True)
        rules = rules[winner]
        table[slot], number[slot] = rules, first + len(pairs) + np.arange(len(rules), dtype=np.uint32)
        place = ((code * factor) >> rest).astype(np.intp)
        hit = np.flatnonzero((table[place] == code) & (code != 0))
        # Of overlapping pairs, take every second one from the left.
        run = np.flatnonzero(np.diff(hit, prepend=-2) != 1)
        start = np.repeat(run, np.diff(run, append=len(hit)))
        hit = hit[(np.arange(len(hit)) - start) % 2 == 0]
        x[hit] = number[place[hit]]
        keep = np.ones(len(x), bool)
        keep[hit + 1] = False
        x, pairs = x[keep], np.concatenate([pairs, rules])
    halves = np.stack([pairs >> half, pairs & kind((1 << int(half)) - 1)], 1).astype("<u4")
    lengths = np.ones(first + len(pairs), np.int64)
    for i, (a, b) in enumerate(halves.tolist()):
        lengths[first + i] = lengths[a] + lengths[b]
    width = 2 if first + len(pairs) <= 1 << 16 else 4
    return {"first_symbol": first, "pairs": halves.tobytes(), "lengths": lengths[first:].astype("<u4").tobytes(),
            "symbols": x.astype(f"<u{width}").tobytes(), "symbol_bytes": width}


class Block:
    """A stored block; ``ids(a, b)`` decodes the ids from place ``a`` up to ``b``."""

    def __init__(self, row: dict):
        self.symbols = np.frombuffer(row["symbols"], f"<u{row['symbol_bytes']}")
        first, pairs = row["first_symbol"], np.frombuffer(row["pairs"], "<u4").reshape(-1, 2)
        self.lengths = np.concatenate([np.ones(first, np.int64), np.frombuffer(row["lengths"], "<u4").astype(np.int64)])
        self.offsets = np.cumsum(self.lengths) - self.lengths
        self.expanded = np.empty(int(self.lengths.sum()), "<u4")
        self.expanded[:first] = np.arange(first)
        for i, (a, b) in enumerate(pairs.tolist(), first):  # a rule only uses symbols before it
            at, cut = self.offsets[i], self.offsets[i] + self.lengths[a]
            self.expanded[at:cut] = self.expanded[self.offsets[a]:self.offsets[a] + self.lengths[a]]
            self.expanded[cut:at + self.lengths[i]] = self.expanded[self.offsets[b]:self.offsets[b] + self.lengths[b]]
        self.ends = np.cumsum(self.lengths[self.symbols])

    def ids(self, start: int, end: int) -> np.ndarray:
        a, b = np.searchsorted(self.ends, [start, end - 1], side="right") if end > start else (0, -1)
        used = self.symbols[a:b + 1]
        size = self.lengths[used]
        begin = np.cumsum(size) - size
        out = self.expanded[np.repeat(self.offsets[used] - begin, size) + np.arange(int(size.sum()))]
        skip = start - (int(self.ends[a - 1]) if a else 0)
        return out[skip:skip + end - start]


def _blocks(batches: Iterable[pa.RecordBatch], definition: str, end: int) -> Iterator[pa.RecordBatch]:
    encoder, part, number = WordEncoder.shared(definition), TaskContext.get().partitionId(), 0
    doc_ids, ends, raw, size = [], [], [], 0

    def block() -> pa.RecordBatch:
        row = {"part": part, "block": number, "n_ids": size, "doc_ids": doc_ids, "ends": ends, **compress(np.concatenate(raw))}
        return pa.RecordBatch.from_pylist([row], schema=ARROW_SCHEMA)

    for batch in batches:
        portion = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy().astype(np.int64)) // BYTES_AT_ONCE
        starts = np.flatnonzero(np.diff(portion, prepend=-1)).tolist()
        for first, last in zip(starts, [*starts[1:], batch.num_rows]):
            some = batch.slice(first, last - first)
            ids, upto = encoder.encode(some.column("text"), end)
            doc_ids += some.column("doc_id").to_pylist()
            ends += (size + upto).tolist()
            raw.append(ids)
            size += len(ids)
            if size >= BLOCK_IDS:
                yield block()
                doc_ids, ends, raw, size, number = [], [], [], 0, number + 1
    if doc_ids:
        yield block()


ARROW_SCHEMA = pa.schema([
    ("part", pa.int32()), ("block", pa.int32()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("ends", pa.list_(pa.int64())), ("first_symbol", pa.int64()), ("pairs", pa.binary()), ("lengths", pa.binary()),
    ("symbols", pa.binary()), ("symbol_bytes", pa.int32())])


def write_tokens(docs: DataFrame, definition: str, path: str, end: int) -> None:
    """Tokenize ``doc_id`` and ``text`` of ``docs`` into a new folder of blocks, in ascending ``doc_id`` order.

    ``definition`` is a tokenizer's JSON text; ``end`` is the id put behind each document.  Null
    ids come first, null texts are empty, and rows that share an id are ordered by their text's hash.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"), F.xxhash64("text").alias("tie"))
    ordered = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
    ordered.mapInArrow(lambda batches: _blocks(batches, definition, end), BLOCK_SCHEMA).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The stored blocks, one row each."""
    return spark.read.schema(BLOCK_SCHEMA).parquet(path)


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            block, starts = Block(row), [0, *row["ends"][:-1]]
            ids = memoryview(np.ascontiguousarray(block.ids(0, row["n_ids"]))).cast("B")
            n = len(starts)
            yield pa.RecordBatch.from_arrays([
                pa.array([row["part"]] * n, pa.int32()), pa.array([row["block"]] * n, pa.int32()),
                pa.array(row["doc_ids"], pa.int64()), pa.array(starts, pa.int64()),
                pa.array([b - a for a, b in zip(starts, row["ends"])], pa.int64()),
                pa.array([zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(starts, row["ends"])], pa.int64()),
            ], names=["part", "block", "doc_id", "inside", "n_tokens", "ids_crc32"])


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Per document, decoded from the blocks: ``start`` (ids before it), ``n_tokens`` and ``ids_crc32``."""
    blocks = read_tokens(spark, path)
    sizes = blocks.select("part", "block", "n_ids")
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("ids"))  # a row for each writing task
    before = parts.select(F.col("part").alias("_part"), (F.sum("ids").over(Window.orderBy("part")) - F.col("ids")).alias("_before"))
    inside = F.sum("n_ids").over(Window.partitionBy("part").orderBy("block")) - F.col("n_ids")
    starts = sizes.withColumn("_inside", inside).join(before, F.col("part") == F.col("_part")).select(
        F.col("part").alias("_part"), F.col("block").alias("_block"), (F.col("_before") + F.col("_inside")).alias("_start"))
    docs = blocks.mapInArrow(_digests, "part int, block int, doc_id long, inside long, n_tokens long, ids_crc32 long")
    return docs.join(starts, (F.col("part") == F.col("_part")) & (F.col("block") == F.col("_block"))).select(
        "doc_id", (F.col("_start") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")
