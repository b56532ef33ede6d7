"""Packed shuffles: many small records travel as a few binary rows.

Records are held as parallel NumPy arrays.  They are dealt to buckets and
leave a task as one row for each bucket with one binary column for each
array, which costs Spark a row per bucket instead of a row per record.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


class Packer:
    """Gathers records and emits them by bucket once enough have come."""

    def __init__(self, fields: dict[str, str], flush: int = 1 << 20):
        self.fields, self.flush, self.held, self.count = fields, flush, [], 0

    @staticmethod
    def schema(fields: dict[str, str]) -> str:
        return ", ".join(["bucket long", *(f"{name} binary" for name in fields)])

    def add(self, bucket: np.ndarray, *columns: np.ndarray) -> Iterator[pa.RecordBatch]:
        if len(bucket):
            self.held.append((bucket, *columns))
            self.count += len(bucket)
        if self.count >= self.flush:
            yield from self.rest()

    def rest(self) -> Iterator[pa.RecordBatch]:
        if not self.held:
            return
        bucket, *columns = (np.concatenate(c) for c in zip(*self.held, strict=True))
        self.held, self.count = [], 0
        order = np.argsort(bucket, kind="stable")
        bucket = bucket[order]
        cuts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
        bounds = np.r_[cuts, len(bucket)]
        out = {"bucket": bucket[cuts].astype(np.int64)}
        for (name, kind), column in zip(self.fields.items(), columns, strict=True):
            column = column[order].astype(kind, copy=False)
            out[name] = pa.array([column[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())
        yield pa.record_batch(out)


def unpack(batches: Iterable[pa.RecordBatch | pa.Table], fields: dict[str, str]) -> list[np.ndarray]:
    """All records of the given rows, one array for each field."""
    parts = {name: [] for name in fields}
    for batch in batches:
        for name in fields if batch.num_rows else ():
            parts[name] += [v.as_buffer() for v in batch[name]]
    return [
        np.concatenate([np.frombuffer(b, kind) for b in parts[name]] or [np.zeros(0, kind)])
        for name, kind in fields.items()
    ]
