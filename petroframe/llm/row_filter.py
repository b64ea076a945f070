"""A small filter that keeps rows without a partner out of a join's shuffle."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the filter: 2 to this power, which is 2 MB, whatever the size of the table.
FILTER_BITS = 24
_PART_BITS = 15


def partner_test(hashes: DataFrame, column: str) -> Callable[[pa.Array], np.ndarray]:
    """A test for arrays of 64-bit hashes: false only where `column` of the table `hashes` surely lacks one.

    The filter has a bit for the upper bits of each hash. A table of many million rows fills
    it, and then it lets most rows through, which costs time but no result.
    """
    upper = F.shiftrightunsigned(column, 64 - FILTER_BITS)
    parts = hashes.select(upper.alias("bit")).groupBy(F.shiftright("bit", _PART_BITS).alias("part")).agg(
        F.bitmap_construct_agg(F.col("bit").bitwiseAND((1 << _PART_BITS) - 1)).alias("bits"))
    found = np.zeros((1 << (FILTER_BITS - _PART_BITS), 1 << (_PART_BITS - 3)), np.uint8)
    for row in parts.collect():
        found[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    shared = hashes.sparkSession.sparkContext.broadcast(found.ravel())

    def may_hold(values: pa.Array) -> np.ndarray:
        bit = values.to_numpy(zero_copy_only=False).view(np.uint64) >> np.uint64(64 - FILTER_BITS)
        return (shared.value[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1

    return may_hold


def possible_partner(hashes: DataFrame, column: str) -> Callable[[Column], Column]:
    """`partner_test` for columns."""
    test = partner_test(hashes, column)

    @F.arrow_udf("boolean")
    def may_hold(values: pa.Array) -> pa.Array:
        return pa.array(test(values))

    return may_hold
