"""Passes over rows in a global order, in which each task starts from what the tasks before it left."""

from __future__ import annotations

import pickle
from collections.abc import Callable

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame

from shopmetrics.session import ensure_checkpoint_dir


def pass_in_order(df: DataFrame, order: list[Column | str], summary: Callable, combine: Callable, start, run: Callable, schema) -> DataFrame:
    """`run(state, batches)` over sorted ranges of `df`, with the state at the beginning of each range.

    `summary(batches)` tells what a range does to the state, `combine(state,
    summary)` applies it. The driver gets one summary per range, so a group of
    any size may span many tasks. Sorted rows are a checkpoint, which keeps
    their ranges fixed when tasks run again.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()

    def summarise(batches):
        made = pickle.dumps(summary(batches))
        yield pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId()]), "summary": pa.array([made])})

    states, state, before = {}, start, ranges.mapInArrow(summarise, "part long, summary binary").collect()
    for row in sorted(before, key=lambda r: r.part):
        states[row.part] = state
        state = combine(state, pickle.loads(row.summary))
    return ranges.mapInArrow(lambda batches: run(states.get(TaskContext.get().partitionId(), start), batches), schema)
