"""Count tables of fixed length, filled by all tasks and summed on the cluster.

Corpus statistics that every task needs later (character counts, how common a
hashed feature is) are kept in tables whose length does not depend on the data, so
that sending them to the driver and to all tasks has a known bound at any scale.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK = 1 << 14


def gather_counts(df: DataFrame, count: Callable[[Iterator[pa.RecordBatch]], np.ndarray], length: int) -> np.ndarray:
    """The sum over all tasks of the ``length`` counts that ``count`` makes of a task's rows."""
    blocks = -(-length // BLOCK)

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = count(batches)
        for block in range(blocks):
            part = counts[block * BLOCK : (block + 1) * BLOCK]
            if part.any():
                yield _row(block, part)

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                part = np.frombuffer(row["counts"], f"<u{row['width']}").astype(np.int64)
                sums[row["block"]] = sums[row["block"]] + part if row["block"] in sums else part
        for block, part in sums.items():
            yield _row(block, part)

    kind = "block int, width int, counts binary"
    summed = df.mapInArrow(local, kind).repartition("block").mapInArrow(total, kind)
    table = np.zeros(length, np.int64)
    for row in summed.toLocalIterator():
        part = np.frombuffer(row.counts, f"<u{row.width}")
        table[row.block * BLOCK : row.block * BLOCK + len(part)] = part
    return table


def _row(block: int, counts: np.ndarray) -> pa.RecordBatch:
    """A block in the narrowest unsigned numbers that hold it."""
    width = np.min_scalar_type(int(counts.max())).itemsize
    columns = [pa.array([block], pa.int32()), pa.array([width], pa.int32()), pa.array([counts.astype(f"<u{width}").tobytes()], pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["block", "width", "counts"])
