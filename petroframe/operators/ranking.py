"""Top-k per group.

``row_number() <= k`` over a window partitioned by the group is planned with
a group limit on each side of the shuffle: every task keeps only its own top
k per group before rows move, so a group that holds a large share of all
rows still sends at most k rows per task to the final window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1 to k in ``rank``."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)
