"""Accept or reject URLs by host and path rules and, where none fits, by two character models.

The rules label the URLs that they fit.  One variable-order Markov model learns how the
accepted URLs are spelled, another the rejected ones; any other URL is judged by the mean
difference of its characters' log-probabilities, against a threshold calibrated on labelled
URLs that the models have not seen.  All of it is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.storage import saved
from shoplens.operators.joins import BroadcastLimit, lookup_join

# Characters that the models tell apart: digits count as 0, all others as ~, and ^ stands before the first.
ALPHABET = list("abcdefghijklmnopqrstuvwxyz0/._?=&#%:-~^")
ORDER = 6
MIN_SEEN = 2  # a context seen less often says no more than the next shorter one
BROADCAST_ROWS = 10_000  # larger tables of contexts are joined by shuffle
UNIT = 1e-9  # scores are added up as whole numbers of this size, so their order does not matter
# Weight, in characters, of the next shorter context's estimate.
PRIOR = 4.0
HELD_OUT = 5  # one labelled URL in so many calibrates the threshold
BINS = 200  # calibration bins for one unit of log-likelihood

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, else null.  A rule ``host/path`` fits the host and its subdomains."""
    out = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        out = F.when(fits, F.lit(rule)).otherwise(out)
    return out


def _spelling(url: Column) -> Column:
    plain = F.translate(F.coalesce(url, F.lit("")), UPPER + "123456789", LOWER + "0" * 9)
    return F.regexp_replace(plain, r"[^a-z0/._?=&#%:\-]", "~")


def _characters(urls: DataFrame) -> DataFrame:
    """One row for each character of ``spelling``, with the ORDER characters before it as ``context``."""
    padded = F.concat(F.lit("^" * ORDER), "spelling")
    places = F.explode(F.sequence(F.lit(1), F.length("spelling")))
    return (urls.filter(F.length("spelling") > 0).withColumn("_padded", padded).withColumn("_at", places)
            .withColumn("context", F.col("_padded").substr(F.col("_at"), F.lit(ORDER)))
            .withColumn("next", F.col("_padded").substr(F.col("_at") + ORDER, F.lit(1)))
            .drop("_padded", "_at"))


def _if_small(table: DataFrame) -> DataFrame:
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def fit_models(labelled: DataFrame) -> DataFrame:
    """Log-probability differences by context, from columns ``spelling`` and ``accepted``.

    Returns ``context`` (0 to ORDER characters, seen MIN_SEEN times or more) and ``ratio``, an array
    over ALPHABET of log P(next | context, accepted) - log P(next | context, rejected).  Each estimate
    is smoothed towards that of the context without its first character.  The table grows with the input.
    """
    longest = saved(_characters(labelled).groupBy("context", "next").agg(
        F.count_if("accepted").alias("good"), F.count_if(~F.col("accepted")).alias("bad")), "url-characters")
    symbols = F.array(*[F.lit(c) for c in ALPHABET])
    even = F.array_repeat(F.lit(1.0 / len(ALPHABET)), len(ALPHABET))
    levels, below = [], None
    for order in range(ORDER + 1):
        context = F.substring("context", ORDER - order + 1, order)
        seen = (longest.groupBy(context.alias("context"), "next").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
                .groupBy("context").agg(
                    F.sum("good").alias("all_good"), F.sum("bad").alias("all_bad"),
                    F.map_from_entries(F.collect_list(F.struct("next", "good"))).alias("good"),
                    F.map_from_entries(F.collect_list(F.struct("next", "bad"))).alias("bad"))
                .filter(F.col("all_good") + F.col("all_bad") >= MIN_SEEN))
        if below is None:
            seen = seen.withColumn("low_good", even).withColumn("low_bad", even)
        else:
            shorter = below.select(F.col("context").alias("_shorter"), F.col("p_good").alias("low_good"),
                                   F.col("p_bad").alias("low_bad"))
            seen = seen.join(_if_small(shorter), F.substring("context", 2, order - 1) == F.col("_shorter"))

        def smoothed(counts: str, low: str, total_of: str) -> Column:
            return F.zip_with(symbols, F.col(low), lambda c, p: (
                F.coalesce(F.col(counts)[c], F.lit(0)) + PRIOR * p) / (F.col(total_of) + PRIOR))

        below = seen.select("context", smoothed("good", "low_good", "all_good").alias("p_good"),
                            smoothed("bad", "low_bad", "all_bad").alias("p_bad"))
        below = saved(below, f"url-model-{order}")
        levels.append(below)
    model = levels[0]
    for level in levels[1:]:
        model = model.unionByName(level)
    return model.select("context", F.zip_with("p_good", "p_bad", lambda g, b: F.log(g) - F.log(b)).alias("ratio"))


def score_urls(urls: DataFrame, model: DataFrame) -> DataFrame:
    """``urls`` with ``score``: the mean log-likelihood difference of the characters of ``spelling``.

    Each character uses the longest context that the model kept.  It is looked up once for each
    different run of ORDER + 1 characters.  A URL without characters, or without a model, scores 0.
    """
    rows = saved(urls.withColumn("_row", F.monotonically_increasing_id()), "numbered-urls")
    characters = _characters(rows.select("_row", "spelling")).select("_row", F.concat("context", "next").alias("run"))
    runs, found = characters.select("run").distinct(), []
    for order in range(ORDER, -1, -1):
        level = _if_small(model.filter(F.length("context") == order).select(
            F.col("context").alias(f"_context{order}"), F.col("ratio").alias(f"_ratio{order}")))
        runs = runs.join(level, F.substring("run", ORDER - order + 1, order) == F.col(f"_context{order}"), "left")
        found.append(F.col(f"_ratio{order}"))
    place = F.array_position(F.array(*[F.lit(c) for c in ALPHABET]), F.substring("run", ORDER + 1, 1)).cast("int")
    value = F.coalesce(F.get(F.coalesce(*found), place - 1), F.lit(0.0))
    values = saved(runs.select("run", F.round(value / UNIT).cast("long").alias("value")), "url-runs")
    scores = lookup_join(characters, values, "run", BroadcastLimit(max_rows=BROADCAST_ROWS)).groupBy("_row").agg(
        (F.sum("value") * UNIT / F.count(F.lit(1))).alias("score"))
    return rows.join(scores, "_row", "left").select(*urls.columns, F.coalesce("score", F.lit(0.0)).alias("score"))


def calibrated_threshold(scored: DataFrame) -> float:
    """The score that best separates held-out accepted from rejected URLs, by the mean of both hit rates.

    Works on counts in fixed score bins.  Without URLs of both kinds it is 0.
    """
    bin_ = F.greatest(F.least(F.floor(F.col("score") * BINS), F.lit(10 * BINS)), F.lit(-10 * BINS)).alias("bin")
    rows = scored.groupBy(bin_).agg(F.count_if("accepted").alias("good"),
                                    F.count_if(~F.col("accepted")).alias("bad")).orderBy("bin").collect()
    good, bad = sum(r.good for r in rows), sum(r.bad for r in rows)
    if not good or not bad:
        return 0.0
    best, at, rejected, lost = 0.0, 0.0, 0, 0
    for r in rows:  # threshold at the lower edge of each bin
        rate = rejected / bad + (good - lost) / good
        if rate > best:
            best, at = rate, r.bin / BINS
        rejected, lost = rejected + r.bad, lost + r.good
    return at


def filter_urls(pages: DataFrame, rules: dict[str, str], key: str = "page_id", url: str = "url") -> DataFrame:
    """``key``, ``host``, ``path``, ``rule``, ``verdict`` (allow or block) and ``score`` of each page.

    ``rules`` maps ``host/path`` to allow or block.  ``score`` is null where a rule decides and the
    URL was not held out.  Repeated rows are judged alike and all returned; a null URL counts as empty.
    """
    rows = (pages.select(F.col(key).alias("key"), F.col(url).cast("string").alias("url"))
            .groupBy("key", "url").agg(F.count(F.lit(1)).alias("copies"))
            .withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url")))
            .withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
            .withColumn("spelling", _spelling(F.col("url"))))
    allowed = [r for r, v in rules.items() if v == "allow"]
    accepted = F.col("rule").isin(allowed) if allowed else F.lit(False)
    rows = rows.withColumn("accepted", F.when(F.col("rule").isNotNull(), accepted))
    held = F.pmod(F.xxhash64("url"), F.lit(HELD_OUT)) == 0
    rows = saved(rows.withColumn("held", F.col("rule").isNotNull() & held), "urls")
    model = saved(fit_models(rows.filter(F.col("rule").isNotNull() & ~F.col("held"))), "url-model")
    ruled = F.col("rule").isNotNull() & ~F.col("held")
    scored = saved(score_urls(rows.filter(~ruled), model), "url-scores")
    threshold = calibrated_threshold(scored.filter("held"))
    verdict = F.when(F.col("rule").isNull(), F.when(F.col("score") >= threshold, "allow").otherwise("block")
                     ).otherwise(F.when(F.col("accepted"), "allow").otherwise("block"))
    both = scored.unionByName(rows.filter(ruled).withColumn("score", F.lit(None).cast("double")))
    return both.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(
        F.col("key").alias(key), "host", "path", "rule", verdict.alias("verdict"), "score")
