"""Walk through the groups of a sorted partition without holding the partition."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa


def by_key(batches: Iterator[pa.RecordBatch], keys: list[str],
           prepare: Callable[[pa.RecordBatch], list]) -> Iterator[tuple[tuple, list]]:
    """(key, items) per run of equal keys in batches sorted by ``keys``.

    ``prepare`` turns a batch into one item per row; only one group's items and one
    batch are held at a time.
    """
    current, items = None, []
    for batch in batches:
        rows = list(zip(*(batch.column(k).to_pylist() for k in keys)))
        for key, item in zip(rows, prepare(batch)):
            if key != current:
                if items:
                    yield current, items
                current, items = key, []
            items.append(item)
    if items:
        yield current, items
