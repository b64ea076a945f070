"""How many tasks share the rows of a step that keeps them in memory."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Daily rows that one task sorts or groups at a time.
ROWS_PER_TASK = 250_000


def deal(rows: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Deal ``rows`` by ``keys`` over a number of tasks that grows with ``n_rows``.

    Left alone, Spark sizes tasks by their compressed bytes. Daily series compress so well
    that one task would hold millions of rows. Rows with equal keys share a task, so steps
    that group by these keys, or by more, follow without another shuffle.
    """
    least = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(least, -(-n_rows // ROWS_PER_TASK)), *keys)
