"""Read sorted Arrow batches group by group."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def complete_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of ``batches``, sorted by the whole number ``key``, as tables that hold every group whole."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        change = np.flatnonzero(keys != keys[-1])
        start = int(change[-1]) + 1 if len(change) else 0
        if start or (rest and rest[-1].column(key)[-1].as_py() != keys[0]):
            cut = [*rest, batch.slice(0, start)] if start else rest
            yield pa.Table.from_batches(cut)
            rest = []
        rest.append(batch.slice(start))
    if rest:
        yield pa.Table.from_batches(rest)
