"""Running folds over sorted groups of any size.

A group's rows may lie in many partitions: each partition folds its own part, and
what came before a part is combined in afterwards, which any associative operation
allows. So no group has to fit into one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame

from tickmart.session import cut


def running_fold(rows: DataFrame, group: str, order: list[Column], values: list[str], combine: Callable[[tuple, tuple], tuple]) -> DataFrame:
    """``rows`` with ``values`` replaced by their fold over the rows of the same ``group`` up to each, in ``order``.

    ``combine`` takes and returns tuples of the columns ``values`` and must be associative.
    ``group`` must not be null.
    """
    names = rows.columns
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)

    def rebuilt(batch: pa.RecordBatch, folded: list[tuple], **more: pa.Array) -> pa.RecordBatch:
        columns = {c: batch[c] for c in names} | more
        for c, column in zip(values, zip(*folded)):
            columns[c] = pa.array(column, batch.schema.field(c).type)
        return pa.RecordBatch.from_pydict(columns)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        first = last = state = held = None
        for b in batches:
            if not b.num_rows:
                continue
            if held is not None:
                yield held
            folded, opens = [], []
            for g, v in zip(b[group].to_pylist(), zip(*(b[c].to_pylist() for c in values))):
                first = g if state is None else first
                state = combine(state, v) if state is not None and g == last else v
                last = g
                folded.append(state)
                opens.append(g == first)
            flags = {"part_": pa.array([part] * b.num_rows, pa.int32()), "opens_": pa.array(opens), "closes_": pa.array([False] * b.num_rows)}
            held = rebuilt(b, folded, **flags)
        if held is not None:
            closes = pa.array([False] * (held.num_rows - 1) + [True])
            yield held.set_column(held.schema.get_field_index("closes_"), "closes_", closes)

    spread = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    parts = cut(spread.mapInArrow(fold, f"{kinds}, part_ int, opens_ boolean, closes_ boolean"))

    before, carried = {}, None
    for r in parts.where("closes_").orderBy("part_").collect():  # one row for each partition
        own = tuple(r[c] for c in values)
        before[r["part_"]] = carried
        if carried and r["opens_"] and r[group] == carried[0]:
            own = combine(carried[1], own)
        carried = (r[group], own)

    def carry(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            folded = []
            for part, g, v in zip(b["part_"].to_pylist(), b[group].to_pylist(), zip(*(b[c].to_pylist() for c in values))):
                came = before[part]
                folded.append(combine(came[1], v) if came and came[0] == g else v)
            if folded:
                yield rebuilt(b, folded)

    return parts.where("NOT opens_").select(names).unionByName(parts.where("opens_").mapInArrow(carry, kinds))
