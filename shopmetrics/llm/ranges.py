"""Consecutive key ranges of about equal weight, found by counting."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Cells of the first count, and into how many a heavy cell is split next.
FIRST_BITS, NEXT_BITS = 12, 8


def balanced_ranges(df: DataFrame, key: str, weight: str, target: int, most: int = 20_000) -> tuple[list[int], list[int]]:
    """Lower bounds of ranges of the long column `key`, and the weight that lies before each.

    Each range holds about `target` of the summed `weight`, or more where that
    would make over `most` ranges; only a single key value can exceed it by
    much. The same rows always give the same ranges, however Spark partitions
    them. The driver gets sums of cells, at most 256 for each heavy cell, so
    `most` bounds them too. Heavy cells are joined as a table of that size.
    """
    low, high = df.agg(F.min(key), F.max(key)).first()
    if low is None:
        return [0], [0]
    bits, cells, part = max(0, (high - low).bit_length() - FIRST_BITS), [], df
    while True:
        cell = F.shiftright(F.col(key) - F.lit(low), bits)
        found = part.where(F.col(key).isNotNull()).groupBy(cell.alias("cell")).agg(F.sum(weight).alias("weight")).collect()
        if part is df:
            target = max(target, sum(r.weight for r in found) // most)
        heavy = {r.cell for r in found if bits and r.weight > target / 4}
        cells += [(low + (r.cell << bits), r.weight) for r in found if r.cell not in heavy]
        if not heavy:
            break
        split = df.sparkSession.createDataFrame([(c,) for c in heavy], "_cell long")
        part, bits = df.join(F.broadcast(split), cell == split["_cell"], "left_semi"), max(0, bits - NEXT_BITS)
    bounds, before, total, held = [], [], 0, target
    for start, weight_here in sorted(cells):
        if held + weight_here > target and held:
            bounds.append(start)
            before.append(total)
            held = 0
        held, total = held + weight_here, total + weight_here
    return bounds, before


def range_of(key: Column, bounds: list[int]) -> Column:
    """The number of the range that a key lies in; null keys lie in the first."""
    limits = np.array(bounds[1:], np.int64)

    @F.pandas_udf("int")
    def place(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for keys in batches:
            yield pd.Series(np.searchsorted(limits, keys.to_numpy(np.int64), "right").astype(np.int32))

    return place(F.coalesce(key, F.lit(bounds[0])).cast("long"))
