"""Near-duplicate embeddings by int8 products of vector tiles.

Vectors are scaled to 8-bit integers. How much each one loses in that is known, so
the integer product of two vectors comes with a strict bound on its error. Vectors
travel as these integers, one byte for each dimension. Only those that the bound leaves
a possible partner are sent again in full, and double precision alone decides.

Comparing all pairs would grow with the square of the corpus. Instead vectors are
dealt into buckets by the sides of random planes on which they lie, several times
over, and tiles are multiplied inside the buckets. The number of bits grows with the
corpus, so buckets stay small; the number of repetitions is chosen so that a pair
right at the threshold is missed once in `1 / MISSED` cases, and closer pairs far less
often. A small corpus is one bucket, which is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from petroframe.llm.components import components, local_components
from petroframe.llm.tables import stored

COSINE = 0.95
#: Vectors in a bucket, about, and in a side of a tile at most, about.
BUCKET = 1024
TILE = 2048
#: Share of pairs at the threshold that all repetitions together may miss.
MISSED = 1e-5

_TILED = "id long, linked_to long, n long"


def _rows(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1)


def plan(n: int) -> tuple[int, int]:
    """Bits per bucket code and how often vectors are dealt, for a corpus of n vectors."""
    bits = max(0, math.floor(math.log2(max(n, 1) / BUCKET)) + 1) if n > 4 * BUCKET else 0
    together = (1 - math.acos(COSINE) / math.pi) ** bits
    return bits, 1 if bits == 0 else math.ceil(math.log(MISSED) / math.log(1 - together))


def _quantised(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as 8-bit integers: the integers, their scale and the length of what is lost."""
    scale = np.abs(x).max(1) / 127
    whole = np.rint(x / scale[:, None])
    return whole.astype(np.float32), scale, np.linalg.norm(x - whole * scale[:, None], axis=1)


def _unit(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    x = _rows(vectors).astype(np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _dealer(bits: int, times: int):
    """Give each vector its 8-bit integers and its bucket code in every repetition."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            starts = np.concatenate([[0], np.cumsum(sizes)])
            codes, whole = np.zeros((len(sizes), times), np.int64), np.zeros(starts[-1], np.int8)
            scale, lost = np.zeros(len(sizes)), np.zeros(len(sizes))
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                x = batch.column("vector").take(pa.array(own))
                whole[starts[own][:, None] + np.arange(size)], scale[own], lost[own] = _quantised(_unit(x))
                if bits:
                    planes = np.random.default_rng(int(size)).standard_normal((int(size), times * bits))
                    codes[own] = (_rows(x) @ planes > 0).reshape(len(own), times, bits) @ (1 << np.arange(bits))
            added = {
                "whole": pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(whole)),
                "scale": pa.array(scale),
                "lost": pa.array(lost),
                "codes": pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1) * times, pa.int32()), pa.array(codes.ravel())),
            }
            yield pa.RecordBatch.from_arrays([*batch.columns, *added.values()], [*batch.schema.names, *added])

    return deal


def _possible_pairs(x: tuple[np.ndarray, ...], y: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of quantised vectors whose cosine may reach `COSINE`."""
    (qx, sx, ex), (qy, sy, ey) = x, y
    # Products of 8-bit integers are exact in single precision for up to a thousand dimensions;
    # the last term covers rounding beyond that.
    least = COSINE - ex[:, None] - (1 + ex[:, None]) * ey - 1e-6 * qx.shape[1] / 64
    return np.nonzero((qx @ qy.T) * (sx[:, None] * sy) >= least)


def _possible_in_tile(rows: pa.Table) -> pa.Table:
    """Vectors that may have a partner in this tile."""
    side = rows.column("side").to_numpy()
    one, two = np.flatnonzero(side != 1), np.flatnonzero(side != 0)
    parts = _rows(rows.column("whole")).astype(np.float32), rows.column("scale").to_numpy(), rows.column("lost").to_numpy()
    a, b = _possible_pairs(tuple(p[one] for p in parts), tuple(p[two] for p in parts))
    a, b = one[a], two[b]
    found = np.unique(np.concatenate([a[a != b], b[a != b]]))
    return pa.table({"id": rows.column("id").to_numpy()[found], "turn": rows.column("turn").to_numpy()[found]})


def _close_pairs(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of unit vectors with at least the cosine `COSINE`."""
    a, b = _possible_pairs(_quantised(x), _quantised(y))
    keep = np.zeros(len(a), bool)
    for at in range(0, len(a), 1 << 16):
        part = slice(at, at + (1 << 16))
        keep[part] = np.einsum("ij,ij->i", x[a[part]], y[b[part]]) >= COSINE
    return a[keep], b[keep]


def _compare_tile(rows: pa.Table) -> pa.Table:
    """Links inside a tile: each linked vector with its group's smallest id and its number of partners.

    A pair that also met in an earlier repetition is not counted again.
    """
    ids, weight = rows.column("id").to_numpy(), rows.column("n").to_numpy()
    side = rows.column("side").to_numpy()
    x, earlier = _unit(rows.column("vector")), _rows(rows.column("earlier"))
    one, two = np.flatnonzero(side != 1), np.flatnonzero(side != 0)
    a, b = _close_pairs(x[one], x[two])
    a, b = one[a], two[b]
    fresh = a != b if side[0] == 2 else np.ones(len(a), bool)
    a, b = a[fresh], b[fresh]
    group = local_components(ids, a, b)
    first = ~(earlier[a] == earlier[b]).any(1)
    count = np.bincount(a[first], weight[b[first]], len(ids))
    if side[0] != 2:
        count += np.bincount(b[first], weight[a[first]], len(ids))
    linked = np.unique(np.concatenate([a, b]))
    return pa.table({"id": ids[linked], "linked_to": group[linked], "n": count[linked].astype(np.int64)})


def _in_tiles(in_buckets: DataFrame) -> GroupedData:
    """Cut each bucket into chunks and pair them, so that a bucket of any size is compared in small tiles."""
    bucket = ["size", "turn", "code"]
    chunks = in_buckets.groupBy(bucket).agg(F.ceil(F.count("*") / TILE).cast("int").alias("chunks"))
    split = in_buckets.join(chunks, bucket).withColumn("chunk", F.pmod(F.xxhash64("id"), F.col("chunks")).cast("int"))
    # A chunk meets itself (side 2) and every other chunk of its bucket once, as the lower (0) or upper (1) side.
    others = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1), lambda o: F.struct(
        F.least(o, "chunk").alias("low"), F.greatest(o, "chunk").alias("high"),
        F.when(o == F.col("chunk"), 2).when(o > F.col("chunk"), 0).otherwise(1).alias("side")))
    return split.withColumn("tile", F.explode(others)).select("*", "tile.*").groupBy(*bucket, "low", "high")


def near_duplicates(vectors: DataFrame) -> DataFrame:
    """Link vectors whose cosine is at least `COSINE`.

    Takes vec_id and embedding. Returns one row per input row: vec_id, n_links,
    component_id and kept. Vectors that are null, empty, zero or hold null or
    non-finite numbers link with nothing, and so do vectors of different sizes. Equal
    vectors are compared once, however many there are, and count as links.
    """
    usable = (
        F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        & F.exists("embedding", lambda v: v != 0)
    )
    marked = vectors.select("vec_id", F.when(F.coalesce(usable, F.lit(False)), F.col("embedding")).alias("vector"))
    classes = stored(
        marked.where("vector is not null and vec_id is not null").groupBy("vector")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("n")).withColumn("size", F.size("vector")),
        "vector-classes",
    )
    bits, times = plan(classes.count())
    kind = classes.schema["vector"].dataType.simpleString()
    dealt = stored(
        classes.mapInArrow(_dealer(bits, times), f"vector {kind}, id long, n long, size int, whole array<tinyint>, "
                                                 "scale double, lost double, codes array<long>"), "vector-codes")
    small = dealt.select("id", "size", "whole", "scale", "lost", F.posexplode("codes").alias("turn", "code"))
    possible = stored(_in_tiles(small).applyInArrow(_possible_in_tile, "id long, turn int"), "vector-candidates")
    turns = possible.groupBy("id").agg(F.collect_set("turn").alias("turns"))
    full = dealt.join(turns, "id").select("id", "n", "size", "vector", "codes", F.explode("turns").alias("turn")).select(
        "id", "n", "size", "vector", "turn", F.get("codes", "turn").alias("code"), F.slice("codes", F.lit(1), F.col("turn")).alias("earlier"))
    found = stored(_in_tiles(full).applyInArrow(_compare_tile, _TILED), "vector-links")
    counts = found.groupBy("id").agg(F.sum("n").alias("links"))
    groups = components(found.select(F.col("id").alias("a"), F.col("linked_to").alias("b")))
    known = (
        classes.join(counts, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select(F.col("vector").alias("same"), (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("links"),
                F.coalesce("component", "id").alias("component"))
    )
    joined = marked.join(known, F.col("vector") == F.col("same"), "left")
    component = F.coalesce("component", "vec_id")
    return joined.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
