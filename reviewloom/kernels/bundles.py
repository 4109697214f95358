"""Serialize each tile's rows into columnar bundles, which halves the size of sparse vectors."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from reviewloom.kernels.arrays import coalesce_batches

SCHEMA = pa.schema({"tile": pa.int32(), "asks": pa.bool_(), "rows": pa.binary()})

# Approximate number of bytes to buffer before sorting rows by tile.
BYTES_PER_STEP = 32 << 20
ROWS_PER_BUNDLE = 10_000


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize rows into bundles by ``tile``. ``asks`` is true for queries and false for items."""
    for table in coalesce_batches(batches, BYTES_PER_STEP):
        group_keys = (
            table["tile"].to_numpy() * np.int64(2)
            + table["query"].is_valid().to_numpy()
        )
        order = np.argsort(group_keys, kind="stable")
        table = table.drop_columns("tile").take(order)
        group_keys = group_keys[order]
        starts = np.flatnonzero(np.diff(group_keys, prepend=-1))
        for start, stop in pairwise([*starts, len(group_keys)]):
            tile, is_query = divmod(int(group_keys[start]), 2)
            for rows in table[start:stop].to_batches(ROWS_PER_BUNDLE):
                yield pa.record_batch(
                    [[tile], [bool(is_query)], [_serialize_compressed(rows)]],
                    schema=SCHEMA,
                )


def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deserialize bundles into record batches, preserving bundle order."""
    for batch in batches:
        for payload in batch["rows"]:
            bundle = pq.ParquetFile(pa.BufferReader(payload.as_buffer()))
            yield from bundle.read(use_threads=False).to_batches()


def _serialize_compressed(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    pq.write_table(
        pa.table(rows),
        sink,
        compression="zstd",
        use_dictionary=["terms.list.element"],
        write_statistics=False,
    )
    return sink.getvalue().to_pybytes()
