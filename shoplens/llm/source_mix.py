"""Mix documents of several sources to target weights, in blocks of fixed length.

The words of each source are packed into blocks.  A source gets as many slots of the mix
as its target needs, a keyed permutation deals all slots out to output shards of one
length, and another permutation for each source and pass says which block a slot takes.
Each shard's source counts are so a multinomial draw, held to the targets over the whole
mix.  Only DataFrame operations are used, and the same seed gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.feistel import permute_index
from shoplens.llm.storage import parts_of, saved, whole_row

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)  # of the sources in code point order, repeating
MOST = 3  # times that the mix may take a source, and so any document
BLOCK = 128  # words
SHARD_SLOTS = 8192  # blocks in an output shard
CHUNK = 10_000  # slots that one row is expanded into at a time


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from rows with ``source`` and ``size``.

    All targets add up to all sizes and are in proportion to the weights, except that no
    source gets more than ``most`` times its size; the others share what that leaves over.
    So a target is min(most * size, weight * level) for one level, found by going through
    the sources, one row each, in the order in which they reach their limit.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.array(*[F.lit(float(w)) for w in weights])[(rank % len(weights)).cast("int")]
    rows = totals.withColumn("weight", weight).withColumn("limit", most * F.col("source_size").cast("double"))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, every = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    rest = F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    level = rest / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)))
    rows = rows.withColumn("level", level)
    level = F.max(F.when(F.col("level") <= F.col("limit") / F.col("weight") * (1 + 1e-12), F.col("level"))).over(every)
    return rows.withColumn("target", F.least("limit", F.col("weight") * level)).select("source", "source_size", "target")


def packed(sizes: DataFrame, block: int = BLOCK) -> DataFrame:
    """``sizes`` with ``start``, the words of the same source before each document.

    Documents are ordered by a hash of their keys.  Sums over hash parts are added up first,
    so that no task has to hold a whole source.
    """
    part = F.pmod(F.xxhash64("doc_id", "row_key"), F.lit(parts_of(sizes))).alias("part")
    rows = sizes.filter(F.col("size") > 0).select("*", part)
    sums = rows.groupBy("source", "part").agg(F.sum("size").alias("words"))
    before = F.sum("words").over(Window.partitionBy("source").orderBy("part")) - F.col("words")
    sums = sums.select(F.col("source").alias("_source"), F.col("part").alias("_of"), before.alias("_before"))
    inside = F.sum("size").over(Window.partitionBy("source", "part").orderBy("doc_id", "row_key")
                                .rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    return (rows.withColumn("_inside", inside)
            .join(sums, F.col("source").eqNullSafe(F.col("_source")) & (F.col("part") == F.col("_of")))
            .withColumn("start", F.col("_before") + F.col("_inside"))
            .drop("part", "_source", "_of", "_before", "_inside"))


def mix_slots(targets: DataFrame, seed: int, block: int = BLOCK, shard_slots: int = SHARD_SLOTS) -> DataFrame:
    """The mix: ``shard``, ``slot``, and the ``source``, ``pass`` and ``block`` that the slot takes.

    A source of n blocks gets round(n * target / size) slots, at most MOST * n.  Every pass over
    a source takes each block once, in an order of its own, so no block comes again before all have come.
    """
    blocks = F.ceil(F.col("source_size") / block).cast("long")
    rows = (targets.filter(F.col("source_size") > 0).withColumn("blocks", blocks)
            .withColumn("slots", F.round(F.col("blocks") * F.col("target") / F.col("source_size")).cast("long")))
    upto = F.sum("slots").over(Window.orderBy(F.col("source").asc_nulls_last())
                               .rowsBetween(Window.unboundedPreceding, 0))
    rows = (rows.withColumn("first", upto - F.col("slots"))
            .withColumn("all_slots", F.sum("slots").over(Window.partitionBy())).filter(F.col("slots") > 0))
    chunks = rows.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("slots") - 1) / CHUNK))))
    # A fixed number of parts: the rows are few and small, but each becomes thousands.
    parts = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = chunks.repartition(parts, "source", "chunk")
    last = F.least((F.col("chunk") + 1) * CHUNK, F.col("slots")) - 1
    slots = spread.withColumn("n", F.explode(F.sequence(F.col("chunk") * CHUNK, last)))
    at = permute_index(F.col("first") + F.col("n"), F.col("all_slots"), F.lit(seed))
    turn = F.floor(F.col("n") / F.col("blocks"))
    taken = permute_index(F.col("n") % F.col("blocks"), F.col("blocks"), F.lit(seed), F.col("source"), turn)
    return (slots.withColumn("at", at)
            .select(F.floor(F.col("at") / shard_slots).alias("shard"), (F.col("at") % shard_slots).alias("slot"),
                    "source", turn.alias("pass"), taken.alias("block")))


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``size`` in words and ``row_key``, a hash that tells rows with one id apart."""
    return docs.select("doc_id", F.col("source").cast("string").alias("source"), word_count(F.col("text")).alias("size"),
                       F.xxhash64("source", "text").alias("row_key"))


def in_blocks(rows: DataFrame, block: int = BLOCK) -> DataFrame:
    """One row for each packed document and block that it lies in: ``from`` (first word, from 0) and ``words``."""
    end = F.col("start") + F.col("size")
    pieces = rows.withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block), F.floor((end - 1) / block))))
    begin = F.greatest(F.col("block") * block, F.col("start"))
    return (pieces.withColumn("from", begin - F.col("start"))
            .withColumn("words", F.least((F.col("block") + 1) * block, end) - begin))


def taken_pieces(rows: DataFrame, slots: DataFrame, block: int = BLOCK) -> DataFrame:
    """The part of each packed document in each block, and in how many slots (``copies``) the mix takes that block."""
    pieces = in_blocks(rows, block)
    drawn = slots.groupBy(F.col("source").alias("_source"), F.col("block").alias("_block")).agg(
        F.count(F.lit(1)).alias("copies"))
    # Spark takes the slots for few, as they come from a small table of sources, and would broadcast them.
    return (pieces.join(drawn.hint("merge"), F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block")), "left")
            .withColumn("copies", F.coalesce("copies", F.lit(0))).drop("_source", "_block"))


def _mix(docs: DataFrame, seed: int) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """The stored sizes and targets, the packed documents, and the stored mix: a source's block for every shard and slot."""
    sizes = saved(document_sizes(docs), "mix-sizes")
    targets = saved(source_targets(sizes), "mix-targets")
    return sizes, targets, packed(sizes), saved(mix_slots(targets, seed), "mix-slots")


def mixed_blocks(docs: DataFrame, seed: int = 17, block: int = BLOCK) -> DataFrame:
    """The mix block by block, as a training job reads it.

    One row for each ``shard`` and ``slot``: ``source``, ``pass``, ``block``, and ``pieces``, the documents in it
    in order, with their first word (from 0) and number of words there.
    """
    _, _, rows, slots = _mix(docs, seed)
    pieces = in_blocks(rows, block).groupBy("source", "block").agg(F.sort_array(F.collect_list(
        F.struct("start", "doc_id", "from", "words"))).alias("pieces"))
    pieces = pieces.select(F.col("source").alias("_source"), F.col("block").alias("_block"), F.transform(
        "pieces", lambda p: F.struct(p.doc_id.alias("doc_id"), p["from"].alias("from"), p.words.alias("words"))).alias("pieces"))
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block"))
    return slots.join(pieces, same).drop("_source", "_block")


def mix_report(docs: DataFrame, seed: int = 17) -> DataFrame:
    """What the mix takes of each document: ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``taken``.

    Null and empty texts have size 0 and are never taken; a null source is a source of its own.
    Repeated rows are packed one after the other and counted apart.
    """
    sizes, targets, rows, slots = _mix(docs, seed)
    pieces = taken_pieces(rows, slots)
    taken = pieces.groupBy("doc_id", "source", "start", "size").agg(F.sum(F.col("words") * F.col("copies")).alias("taken"))
    none = sizes.filter(F.col("size") == 0).select("doc_id", "source", "size", F.lit(0).cast("long").alias("taken"))
    named = targets.withColumnRenamed("source", "_source")
    return (taken.drop("start").unionByName(none)
            .join(named, F.col("source").eqNullSafe(F.col("_source")))
            .select("doc_id", "source", "size", "source_size", "target", "taken"))


def mixed_documents(docs: DataFrame, seed: int = 17) -> DataFrame:
    """The documents as the mix takes them, with the columns of ``docs``.

    A document's text is cut to the blocks taken and repeats them as often as the mix does, pass
    after pass, each word with the white space behind it.  Documents that the mix leaves out are
    dropped, and equal rows become one that holds what was taken of all of them.
    """
    _, _, rows, slots = _mix(docs, seed)
    pieces = taken_pieces(rows, slots).filter(F.col("copies") > 0)
    runs = pieces.groupBy("doc_id", "row_key").agg(F.sort_array(F.collect_list(F.struct("start", "from", "words", "copies"))).alias("runs"))
    words = F.split(F.regexp_replace("row.text", r"^[\x20\x09-\x0D]+", ""), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    turns = F.sequence(F.lit(1), F.array_max(F.transform("runs", lambda r: r.copies)))

    def one_pass(split: Column, turn: Column) -> Column:
        used = F.filter("runs", lambda r: r.copies >= turn)
        cut = F.transform(used, lambda r: F.array_join(
            F.slice(split, (r["from"] + 1).cast("int"), r.words.cast("int")), ""))
        return F.array_join(cut, "")

    # The outer transform splits a text once, not for every run.
    text = F.transform(F.array(words), lambda split: F.array_join(
        F.transform(turns, lambda t: F.rtrim(one_pass(split, t))), "\n"))[0]
    rows = docs.select(whole_row(docs), F.col("doc_id").alias("id"), F.xxhash64("source", "text").alias("key")).dropDuplicates(["id", "key"])
    mixed = rows.join(runs, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("row_key"))).select(
        F.col("row").withField("text", text).alias("row"))
    if "n_chars" in docs.columns:
        length = F.length("row.text").cast(docs.schema["n_chars"].dataType)
        mixed = mixed.select(F.col("row").withField("n_chars", length).alias("row"))
    return mixed.select("row.*")
