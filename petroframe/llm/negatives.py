"""Hard negatives for contrastive training, found with Fagin's threshold algorithm.

A hard negative of an anchor and one of its positives has another label and yet scores
nearly as high as the positive. All vectors are dealt into blocks, and every block answers
for all anchors with its own best rows, which are then merged.

Inside a block each dimension has a list of the rows in order of their component. For an
anchor the lists are read side by side, from the end that its sign favours, and every row
met is scored in whole numbers. What the lists have reached bounds the score of all rows not
met yet. Reading stops once that bound is below what every open question needs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petroframe.llm.tables import stored
from petroframe.operators.ranking import top_k

#: Every so many ids one is an anchor.
ANCHOR_EVERY = 100
POSITIVES = 5
NEGATIVES = 10
#: A negative scores between these percentages of the positive.
RANGE_PERCENT = (30, 90)
#: Components are scored in such steps.
STEPS = 256
#: Vectors, and anchors, that one task compares, about.
BLOCK = 8192
ANCHOR_BLOCK = 4096
#: Rows read from each list before the bound is looked at; then twice as many, and so on.
FIRST_READ = 32


class SortedLists:
    """A block's vectors with, for each dimension, the rows in ascending order of their component."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.order = np.argsort(vectors, axis=0, kind="stable").T.astype(np.int32)

    def scores(self, anchor: np.ndarray, enough: Callable[[np.ndarray, np.ndarray, float], bool]) -> tuple[np.ndarray, np.ndarray]:
        """Rows met and their scores. `enough(rows, scores, bound)` tells whether rows below `bound` can be left out."""
        n, up, down = len(self.vectors), np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        met, rows, scores = np.zeros(n, bool), [np.zeros(0, np.int64)], [np.zeros(0)]
        read = 0
        while True:
            to = min(n, max(FIRST_READ, 2 * read))
            fresh = np.zeros(n, bool)
            fresh[self.order[up, n - to : n - read]] = True
            fresh[self.order[down, read:to]] = True
            if to == n:  # also for an anchor of zeros, which has no lists
                fresh[:] = True
            new = np.flatnonzero(fresh & ~met)
            met[new] = True
            rows.append(new)
            scores.append(self.vectors[new] @ anchor)
            read = to
            found = np.concatenate(rows), np.concatenate(scores)
            if read == n:
                return found
            reached = np.concatenate([self.vectors[self.order[up, n - read], up] * anchor[up],
                                      self.vectors[self.order[down, read - 1], down] * anchor[down]])
            if enough(*found, float(reached.sum())):
                return found


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows. Whole numbers stay exact in doubles up to 2**53."""
    column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1).astype(np.float64)


def _first(rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """The first k of `rows` by score, then id."""
    return rows[np.lexsort((ids[rows], -scores))[:k]]


def _least(scores: np.ndarray, k: int) -> float:
    """What a further row must at least score to be among the first k."""
    return np.partition(scores, -k)[-k] if len(scores) >= k else -np.inf


def _best_positives(k: int):
    def search(block: pa.Table, anchors: pa.Table) -> pa.Table:
        out = []
        if len(block) and len(anchors):
            lists = SortedLists(_matrix(block.column("vector")))
            ids, labels = (block.column(c).to_numpy() for c in ("vec_id", "label"))
            for anchor, label, vector in zip(*(anchors.column(c).to_numpy() for c in ("anchor_id", "label")), _matrix(anchors.column("vector")), strict=True):
                fits = (labels == label) & (ids != anchor)
                rows, scores = lists.scores(vector, lambda rows, scores, bound, fits=fits: bound < _least(scores[fits[rows]], k))
                inside = fits[rows]
                best = _first(rows[inside], scores[inside], ids, k)
                out += [(anchor, ids[row], int(lists.vectors[row] @ vector)) for row in best]
        return _table(out, ["anchor_id", "positive_id", "positive_score"])

    return search


def _best_negatives(k: int, low: int, high: int):
    def search(block: pa.Table, anchors: pa.Table) -> pa.Table:
        out = []
        if len(block) and len(anchors):
            lists = SortedLists(_matrix(block.column("vector")))
            ids, labels = (block.column(c).to_numpy() for c in ("vec_id", "label"))
            for anchor, label, positives, vector in zip(
                    *(anchors.column(c).to_pylist() for c in ("anchor_id", "label", "positives")), _matrix(anchors.column("vector")), strict=True):
                other = labels != label
                ranges = [(low * p["positive_score"], high * p["positive_score"]) for p in positives]

                def enough(rows, scores, bound, other=other, ranges=ranges):
                    hundred = 100 * scores[other[rows]]
                    return all(100 * bound < max(least, _least(hundred[(hundred >= least) & (hundred <= most)], k)) for least, most in ranges)

                rows, scores = lists.scores(vector, enough)
                for positive, (least, most) in zip(positives, ranges, strict=True):
                    inside = other[rows] & (100 * scores >= least) & (100 * scores <= most)
                    best = _first(rows[inside], scores[inside], ids, k)
                    out += [(anchor, positive["positive_id"], positive["positive_score"], ids[row], int(lists.vectors[row] @ vector)) for row in best]
        return _table(out, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    return search


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(names, columns, strict=True)})


def _schema(*names: str) -> str:
    return ", ".join(f"{name} long" for name in names)


def hard_negatives(vectors: DataFrame, anchor_every: int = ANCHOR_EVERY, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   range_percent: tuple[int, int] = RANGE_PERCENT) -> DataFrame:
    """The best-scoring rows of other labels for each anchor and each of its positives.

    Takes vec_id, embedding and label. Anchors are the rows whose vec_id is divisible by
    `anchor_every`; their positives are the first `positives` other rows of the same label. A
    score is the inner product of components in whole steps of 1 / `STEPS`; higher ones come
    first, ties by smaller vec_id. Returns anchor_id, positive_id, rank, negative_id,
    positive_score and negative_score, for the first `negatives` rows within `range_percent`
    of the positive's score.

    Rows take no part if they lack an id, a label or a vector, or if a component is null or
    not finite. Rows that share a vec_id count as one. Vectors of different lengths never meet.
    """
    number = F.col("embedding").isNotNull() & (F.size("embedding") > 0) & F.forall(
        "embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    steps = F.transform("embedding", lambda v: F.floor(STEPS * v.cast("double")))
    usable = vectors.where(number & F.col("vec_id").isNotNull() & F.col("label").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.struct(F.col("label").cast("long").alias("label"), steps.alias("vector")).alias("row"))
    rows = stored(usable.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*", F.size("row.vector").alias("size")), "labelled-vectors")
    anchors = stored(rows.where(F.col("vec_id") % anchor_every == 0), "anchors")
    blocks, anchor_blocks = rows.count() // BLOCK + 1, anchors.count() // ANCHOR_BLOCK + 1

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def own(column: str, n: int):
        return F.pmod(F.xxhash64(column), F.lit(n)).cast("int")

    meeting = ["size", "block", "anchor_block"]
    dealt = rows.withColumn("block", own("vec_id", blocks)).withColumn("anchor_block", every(anchor_blocks)).groupBy(*meeting)

    def ask(asking: DataFrame, search, *names: str) -> DataFrame:
        asked = asking.withColumn("anchor_block", own("anchor_id", anchor_blocks)).withColumn("block", every(blocks))
        return dealt.cogroup(asked.groupBy(*meeting)).applyInArrow(search, _schema(*names))

    asking = anchors.withColumnRenamed("vec_id", "anchor_id")
    columns = ["anchor_id", "positive_id", "positive_score"]
    found = ask(asking, _best_positives(positives), *columns)
    best = top_k(found, ["anchor_id"], [F.desc("positive_score"), F.asc("positive_id")], positives)
    best = stored(best.groupBy("anchor_id").agg(F.collect_list(F.struct(*columns[1:])).alias("positives")), "positives")
    columns += ["negative_id", "negative_score"]
    found = ask(asking.join(best, "anchor_id"), _best_negatives(negatives, *range_percent), *columns)
    ranked = top_k(found, columns[:2], [F.desc("negative_score"), F.asc("negative_id")], negatives)
    return ranked.select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score")
