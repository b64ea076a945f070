"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from petroframe.llm.tables import stored


def local_components(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest id that each row reaches over links between row numbers, inside one task."""
    group = ids.copy()
    while True:
        lower = group.copy()
        np.minimum.at(lower, a, group[b])
        np.minimum.at(lower, b, group[a])
        if (lower == group).all():
            return group
        group = lower


def components(links: DataFrame) -> DataFrame:
    """Return (node, component) for every node of the links (a, b); a component is named by its smallest node.

    Each round merges every node into its lowest neighbour and renames the links
    accordingly, so the graph shrinks until no links are left. Nodes rank by their own
    value first, which finishes stars around their smallest node at once, and by a new
    random order in each later round, which shrinks long chains by a constant factor.
    Links are only ever grouped and joined, so a node may have any number of them.
    """
    links = stored(links.select("a", "b").where("a != b and a is not null and b is not null").distinct(), "links")
    renames: list[DataFrame] = []
    while not links.isEmpty():
        turn = F.lit(len(renames))
        both = links.union(links.select(F.col("b"), F.col("a")))
        order = [F.when(turn > 0, F.xxhash64(c, turn)).otherwise(0) for c in ("a", "b")]
        own, other = (F.struct(o.alias("rank"), F.col(c).alias("name")) for o, c in zip(order, ("a", "b"), strict=True))
        lowest = both.groupBy(F.col("a").alias("node")).agg(F.min(F.least(own, other)).alias("lowest"))
        rename = stored(lowest.select("node", "lowest.name"), "links-renamed")
        renames.append(rename)
        ends = [rename.select(F.col("node").alias(c), F.col("name").alias(f"new_{c}")) for c in ("a", "b")]
        renamed = links.join(ends[0], "a").join(ends[1], "b").select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
        links = stored(renamed.where("a != b").distinct(), "links")
    if not renames:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    names = renames[0]
    for rename in renames[1:]:
        later = rename.select(F.col("node").alias("name"), F.col("name").alias("next"))
        names = names.join(later, "name", "left").select("node", F.coalesce("next", "name").alias("name"))
    smallest = names.groupBy("name").agg(F.min("node").alias("component"))
    return stored(names.join(smallest, "name").select("node", "component"), "components")
