"""Mix sources to target weights along a training curriculum.

Every source has a weight that changes linearly over the training run. The
integral of that schedule is the source's share of all words. A source can be
repeated a few times but not more, so what it cannot supply goes to the others.

Inside a source, documents queue up in a fixed pseudo-random order, again and
again until its target is met. The words in front of a copy are the demand that
has to build up before its turn comes; inverting the source's cumulative demand
gives the copy's position in the run, between 0 and 1. Sorting the copies of all
sources by position yields the training order, and with it the word of the run at
which each copy starts.

Everything is a DataFrame expression. Running word counts come in two levels,
over ranges of the shuffled order or of the run and then inside each range, so that
a source holding most of the corpus is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from petroframe.llm.tables import stored

#: Start and end weights, given to the sources in turn: they average 1, 2 and 3.
WEIGHTS = ((1.5, 0.5), (2.0, 2.0), (2.5, 3.5))
#: A document is used so many times at most.
MAX_COPIES = 3
#: Ranges of the shuffled order, and of the run, whose words are summed separately: 2 to this power.
RANGE_BITS = 12

WORD = r"[^\x20\x09-\x0D]+"


def n_words(text: Column) -> Column:
    """Words separated by ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[tuple[float, float]] = WEIGHTS) -> DataFrame:
    """Words to take from each source, from a table of (source, size).

    Returns source, source_size, target, tilt. The targets add up to the corpus.
    None exceeds `MAX_COPIES` times its source; the excess is shared out again by
    weight. That is the same as raising a common level until the corpus is spent
    while full sources stay at their limit, so sorting sources by the level at
    which they fill up gives the targets without iterating. `tilt` is positive for
    a source that is used more at the start. There is one row per source here.
    """
    start, end = (F.array(*(F.lit(float(w[k])) for w in weights)) for k in (0, 1))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    fills = Window.orderBy("fill_level", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    sources = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("turn", turn)
        .withColumn("from", F.element_at(start, F.col("turn"))).withColumn("to", F.element_at(end, F.col("turn")))
        .withColumn("weight", (F.col("from") + F.col("to")) / 2)
        .withColumn("limit", F.lit(float(MAX_COPIES)) * F.col("source_size"))
        .withColumn("fill_level", F.col("limit") / F.col("weight"))
    )
    # The level if exactly the sources that fill up earlier than this one are full.
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(fills), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(fills), F.lit(0.0))
    # The first source that does not fill up at its level sets the level for all.
    stays_open = F.when(F.col("level") <= F.col("fill_level"), F.struct("fill_level", "level"))
    level = F.min(stays_open).over(everything)["level"]
    return sources.withColumn("level", left / open_weight).select(
        "source", "source_size",
        F.coalesce(F.least("limit", F.col("weight") * level), F.lit(0.0)).alias("target"),
        ((F.col("from") - F.col("to")) / (F.col("from") + F.col("to"))).alias("tilt"),
    )


def _run_starts(copies: DataFrame) -> DataFrame:
    """Sort the copies of all sources into one run and add `start`, the words in front of each.

    Takes one row per copy: position, words, and what tells copies apart. Documents that
    are not used have a null position and stay, spread by `range`.
    """
    copies = stored(
        copies.withColumn("stretch", F.coalesce(F.floor(F.col("position") * 2**RANGE_BITS), -1 - F.col("range"))),
        "mix-copies",
    )
    earlier = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = copies.groupBy("stretch").agg(F.sum("words").alias("stretch_words")).select(
        "stretch", F.coalesce(F.sum("stretch_words").over(earlier), F.lit(0)).alias("stretch_start"))
    inside = (
        Window.partitionBy("stretch").orderBy("position", "doc_id", "source", "range", "turn", "copy")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    before = F.coalesce(F.sum("words").over(inside), F.lit(0))
    return copies.withColumn("before", before).join(stretches, "stretch").withColumn("start", F.col("stretch_start") + F.col("before"))


def curriculum(docs: DataFrame, weights: Sequence[tuple[float, float]] = WEIGHTS) -> DataFrame:
    """Decide how often and when each document is used.

    Takes doc_id, source and text. Returns one row per input row: doc_id, source,
    size, source_size, target and copies, an array of (copy, words, position, start)
    with at most `MAX_COPIES` entries; start counts the words of all sources that the
    run takes before the copy. The last copy that a source supplies may be cut so
    that its words add up to the target. A null source is a source of its own and
    comes last. A text without words gets one copy of no words. The order depends
    on doc_id and size alone, so reruns agree; repeated rows queue up one by one.
    """
    order = F.xxhash64("doc_id")
    sizes = stored(
        docs.select("doc_id", "source", n_words(F.col("text")).alias("size"))
        .withColumn("order", order)
        .withColumn("range", F.shiftrightunsigned("order", 64 - RANGE_BITS)),
        "mix-sizes",
    )
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        sizes.groupBy("source", "range").agg(F.sum("size").alias("words"))
        .select("source", "range", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("range_start"))
    )
    targets = source_targets(sizes, weights)
    ranges = ranges.join(targets, ranges["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    queue = Window.partitionBy("source", "range").orderBy("order", "size", "doc_id")
    ahead = F.sum("size").over(queue.rowsBetween(Window.unboundedPreceding, -1))
    queued = sizes.withColumns({"before": F.coalesce(ahead, F.lit(0)), "turn": F.row_number().over(queue)})
    joined = queued.join(
        ranges, queued["source"].eqNullSafe(ranges["source"]) & (queued["range"] == ranges["range"])
    ).drop(ranges["source"], ranges["range"])

    target = F.round("target").cast("long")

    def copy(k: Column) -> Column:
        ahead = k * F.col("source_size") + F.col("range_start") + F.col("before")
        words = F.greatest(F.lit(0), F.least("size", target - ahead))
        share = F.least(F.lit(1.0), ahead / F.greatest(F.lit(1.0), "target"))
        up = 1 + F.col("tilt")
        position = 2 * share / (up + F.sqrt(F.greatest(F.lit(0.0), up * up - 4 * F.col("tilt") * share)))
        return F.struct(words.alias("words"), position.alias("position"), k.alias("copy"))

    copies = F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(MAX_COPIES - 1)), copy),
        lambda c: (c["words"] > 0) | ((F.col("size") == 0) & (c["copy"] == 0)),
    )
    row = ["doc_id", "source", "size", "source_size", "target"]
    placed = _run_starts(joined.select(*row, "range", "turn", F.inline_outer(copies)))
    # Range and turn tell rows of a source apart, even where all their columns repeat.
    used = F.when(F.col("copy").isNotNull(), F.struct("copy", "words", "position", "start"))
    return placed.groupBy(*row, "range", "turn").agg(F.array_sort(F.collect_list(used)).alias("copies")).drop("range", "turn")


def mixed_words(docs: DataFrame) -> DataFrame:
    """What the mix takes from each document, and when.

    Returns one row per input row: doc_id, size, source_size, target, taken (words, repeats
    counted), positions, where its copies stand in the training run (0 to 1), and starts, the
    words that the run takes before each of them. Null texts have no words; a null source is a
    source of its own.
    """
    taken = F.aggregate("copies", F.lit(0).cast("long"), lambda total, c: total + c["words"])
    return curriculum(docs).select("doc_id", "size", "source_size", "target", taken.alias("taken"),
                                   F.col("copies.position").alias("positions"), F.col("copies.start").alias("starts"))


def training_order(docs: DataFrame) -> DataFrame:
    """The documents as the curriculum uses them: repeated, left out, and sorted by position.

    Returns the columns of `docs`. A copy that is cut to less than half is left out, any
    other stays whole. Copies at the same position follow doc_id. Rows that share a doc_id
    share its decisions.
    """
    plan = curriculum(docs).groupBy(F.col("doc_id").alias("_mixed_id")).agg(F.first("copies").alias("_copies"), F.first("size").alias("_size"))
    used = F.filter("_copies", lambda c: 2 * c["words"] >= F.col("_size"))
    joined = docs.join(plan, docs["doc_id"].eqNullSafe(F.col("_mixed_id")))
    placed = joined.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), F.explode(used["position"]).alias("position"))
    order = ["position", "row.doc_id"]
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).select("row.*")
