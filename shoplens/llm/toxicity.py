"""Score texts for toxicity with boosted trees over a few dense features.

A lexicon of words and word beginnings is learned from labelled texts.  The features are how
densely a text uses it, how near its words stand to the second person, and how much the text
shouts and disguises words.  Isotonic regression turns the trees' output into probabilities.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from shoplens.llm.storage import saved, whole_row

SAMPLE = 20_000  # most labelled texts that the classifier is fitted on
LEAST_SEEN = 3  # texts that an entry must occur in
STARTS = (4, 5)  # lengths of the word beginnings in the lexicon
NEAR = 5  # words
FEATURES = ["density", "weight", "strongest", "hits", "to_second_person", "capitals", "punctuation", "disguised", "length"]
SECOND_PERSON = frozenset("you your yours u ur du dich dir dein deine ihr euch tú tu te ti tus usted ustedes vosotros toi vous votre vos ton ta tes".split())

_WORD = re.compile(r"[^\W\d_]+")
_DISGUISED = re.compile(r"[^\W\d_][0-9@$*!]+[^\W\d_]")
_PLAIN = str.maketrans("013457@$!", "oieastasi")
_CAPITALS, _LOUD, _ODD = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"!?", re.compile(r"[0-9@$*!]")


def words_of(text: str) -> list[str]:
    """Lower-case words; characters that stand in for letters inside a word are put back first."""
    lower = text.lower()
    if _ODD.search(lower):
        lower = _DISGUISED.sub(lambda m: m.group().translate(_PLAIN).replace("*", ""), lower)
    return _WORD.findall(lower)


class Lexicon(dict):
    """Weights of words: that of the word itself or of its heaviest known beginning, else 0."""

    def __init__(self, entries: dict[str, float]):
        self.entries = entries

    def __missing__(self, word: str) -> float:
        get = self.entries.get
        value = max(get("=" + word, 0.0), *(get(word[:n], 0.0) for n in STARTS))
        if len(self) > 500_000:
            self.clear()
        self[word] = value
        return value


def features(text: str | None, lexicon: Lexicon) -> list[float]:
    """The FEATURES of one text; all 0 for null and empty texts."""
    if not text:
        return [0.0] * len(FEATURES)
    words = words_of(text)
    weights = np.fromiter(map(lexicon.__getitem__, words), np.float64, len(words))
    hits, n = np.flatnonzero(weights), max(len(words), 1)
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR):i + NEAR + 1]) for i in hits.tolist())
    raw = text.encode("utf-8", "replace")
    size = len(raw)
    return [len(hits) / n, float(weights.sum()) / n, float(weights.max(initial=0.0)), math.log1p(len(hits)), near / max(len(hits), 1),
            (size - len(raw.translate(None, _CAPITALS))) / size, (size - len(raw.translate(None, _LOUD))) / size,
            len(_DISGUISED.findall(text)) / n, math.log1p(len(words))]


def _count_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of each fold and label every word and beginning occurs; the entry "" counts texts."""
    for batch in batches:
        seen: Counter = Counter()
        for text, fold, toxic in zip(*(batch.column(c).to_pylist() for c in ("text", "fold", "toxic"))):
            words = set(words_of(text or ""))
            for entry in {"", *("=" + w for w in words), *(w[:n] for w in words for n in STARTS if len(w) >= n)}:
                seen[entry, fold, toxic] += 1
        entries, folds, toxic = zip(*seen) if seen else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(entries, pa.string()), pa.array(folds, pa.int32()), pa.array(toxic, pa.int32()),
                                          pa.array(list(seen.values()), pa.int64())], names=["entry", "fold", "toxic", "n"])


def _learn_lexicon(rows: DataFrame) -> list[Lexicon]:
    """Lexicons learned from the texts of fold 1, of fold 0, and of both, in this order."""
    counted = rows.select("text", "fold", "toxic").mapInArrow(_count_entries, "entry string, fold int, toxic int, n long")
    n = lambda fold, toxic: F.sum(F.when((F.col("fold") == fold) & (F.col("toxic") == toxic), F.col("n")).otherwise(0))
    table = saved(counted.groupBy("entry").agg(n(0, 0).alias("c0"), n(0, 1).alias("t0"), n(1, 0).alias("c1"), n(1, 1).alias("t1")), "lexicon-counts")
    total = table.filter("entry = ''").first() or {"c0": 0, "t0": 0, "c1": 0, "t1": 0}
    out = []
    for folds in ("1", "0", "01"):
        toxic, clean = (sum((F.col(k + f) for f in folds), F.lit(0)) for k in "tc")
        all_toxic, all_clean = (sum(total[k + f] for f in folds) for k in "tc")
        weight = F.log((toxic + 0.5) / (all_toxic + 1.0)) - F.log((clean + 0.5) / (all_clean + 1.0))
        found = (table.filter("entry <> ''").select("entry", weight.alias("weight"), toxic.alias("seen"))
                 .filter((F.col("seen") >= LEAST_SEEN) & (F.col("weight") > 1.5)))  # as many as SAMPLE texts can hold
        out.append(Lexicon({r.entry: r.weight for r in found.collect()}))
    return out


def _with_features(rows: DataFrame, lexicons: list[Lexicon]) -> DataFrame:
    """Adds ``features`` from the lexicon whose number is in ``lexicon``, and drops ``text``."""
    others = [f for f in rows.schema.fields if f.name not in ("text", "lexicon")]
    names = [f.name for f in others]
    shared = rows.sparkSession.sparkContext.broadcast([x.entries for x in lexicons])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [Lexicon(entries) for entries in shared.value]
        for batch in batches:
            values = [features(t.as_py(), known[i]) for t, i in zip(batch.column("text"), batch.column("lexicon").to_pylist())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(values, pa.list_(pa.float64()))], names=[*names, "features"])

    return rows.mapInArrow(run, StructType([*others, StructField("features", ArrayType(DoubleType()))]))


@dataclass
class ToxicityModel:
    """A fitted classifier; without trees it gives every text ``constant``."""

    lexicon: Lexicon
    constant: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """``docs`` with the column ``text`` replaced by ``score``, from 0 to 1; an older ``score`` is dropped."""
        others = F.struct(*[docs[f"`{c}`"] for c in docs.columns if c not in ("text", "score")])
        rows = docs.select(others.alias("others"), "text")
        if self.trees is None:
            return rows.select("others.*", F.lit(self.constant).alias("score"))
        rows = _with_features(rows.withColumn("lexicon", F.lit(0)), [self.lexicon])
        scored = self.calibration.transform(_raw(self.trees, rows.withColumn("features", array_to_vector("features"))))
        return scored.select("others.*", F.greatest(F.least("score", F.lit(1.0)), F.lit(0.0)).alias("score"))


def _raw(trees: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    out = trees.transform(rows)
    return out.withColumn("raw", vector_to_array("probability")[1]).drop("rawPrediction", "probability", "prediction")


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Fit on up to ``sample`` of the labelled rows, chosen by a hash of ``doc_id``.

    ``labels`` has ``doc_id`` and ``toxic``; rows without either are left out.  Each half of the sample gets
    its features from the lexicon learned on the other half, so that the trees see what a lexicon is worth on new
    texts; the trees are grown on one half and calibrated on the other.  Where either half lacks toxic or other
    texts, every text gets the share of toxic ones as its score, one half at most: so few labels condemn no text.
    """
    picked = (labels.filter("doc_id is not null and toxic is not null")
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    fold = F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(2)).cast("int")
    texts = docs.select(F.col("doc_id"), "text")
    rows = saved(texts.join(F.broadcast(picked), "doc_id").withColumn("fold", fold), "toxicity-sample")
    held = F.pmod(F.xxhash64("doc_id", F.lit("held")), F.lit(2)) == 0
    kinds = {(r.held, r.toxic): r["count"] for r in rows.groupBy(held.alias("held"), "toxic").count().collect()}
    share = sum(n for (_, toxic), n in kinds.items() if toxic) / max(sum(kinds.values()), 1)
    if len(kinds) < 4:
        return ToxicityModel(Lexicon({}), min(share, 0.5))
    other, one, whole = _learn_lexicon(rows)
    ready = _with_features(rows.select("doc_id", "text", "toxic", F.col("fold").alias("lexicon")), [other, one])
    ready = saved(ready, "toxicity-features").withColumn("features", array_to_vector("features")).withColumn("label", F.col("toxic").cast("double"))
    trees = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.3, seed=1).fit(ready.filter(~held))
    # Many texts get the same output; one weighted row for each value is all that the calibration needs.
    outputs = _raw(trees, ready.filter(held)).groupBy("raw").agg(F.avg("label").alias("label"), F.count(F.lit(1)).cast("double").alias("weight"))
    calibration = IsotonicRegression(featuresCol="raw", labelCol="label", weightCol="weight", predictionCol="score").fit(outputs)
    return ToxicityModel(whole, share, trees, calibration)


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """``docs`` without the texts that score ``threshold`` or more, with the same columns."""
    scored = model.score(docs.select(whole_row(docs), "text"))
    return scored.filter(F.col("score") < threshold).select("row.*")
