"""Moving many small records between tasks as packed numpy columns.

Records with a 64-bit key are dealt into buckets by that key. A map task sends
each bucket one binary value with the columns of all its records, which costs a
tenth of a row per record; the task that receives a bucket gets the columns
back as arrays. Buckets are as many as shuffle partitions, so their size is set
as for any other shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: A column of floats that are all NaN may be None while its records travel.
Columns = dict[str, np.ndarray]

#: A bucket is worth its rows, one from each task that sends to it, if about so many records meet there.
BUCKET_RECORDS = 1 << 18


def to_bytes(column: np.ndarray) -> bytes:
    """The column's bytes, first those at the first place of each value, then those at the second, and so on.

    Small numbers and runs leave long stretches of equal bytes, which Spark's codecs shrink well.
    """
    places = np.ascontiguousarray(column).view(np.uint8).reshape(len(column), column.itemsize).T
    return np.ascontiguousarray(places).tobytes()  # copied first: tobytes takes ten times as long on a transposed array


def from_bytes(data: bytes, kind: type) -> np.ndarray:
    """The column that :func:`to_bytes` gave ``data`` for."""
    places = np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    column = np.empty(places.shape[1], kind)
    values = column.view(np.uint8).reshape(places.shape[::-1])
    for i, place in enumerate(places):
        values[:, i] = place
    return column


def pack(columns: Columns, buckets: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    """One row per bucket that has records: bucket, and one binary value per column."""
    order = np.argsort(buckets.astype(np.uint32 if n_buckets > 65536 else np.uint16), kind="stable")
    cuts = np.searchsorted(buckets[order], np.arange(n_buckets + 1))
    full = np.flatnonzero(np.diff(cuts))
    arrays = [pa.array(full.astype(np.int32))]
    for column in columns.values():
        if column is None:
            arrays.append(pa.nulls(len(full), pa.binary()))
            continue
        data = column[order]
        arrays.append(pa.array([to_bytes(data[cuts[b]:cuts[b + 1]]) for b in full], pa.binary()))
    return pa.RecordBatch.from_arrays(arrays, names=["bucket", *columns])


def unpack(batches: Iterator[pa.RecordBatch], types: dict[str, type]) -> Columns:
    """The columns of all records that ``batches`` carry."""
    parts: dict[str, list[bytes]] = {name: [] for name in types}
    for batch in batches:
        for name in types:
            parts[name] += batch[name].to_pylist()
    first, kind = next(iter(types.items()))
    sizes = [len(p) // np.dtype(kind).itemsize for p in parts[first]]
    return {name: np.concatenate([np.zeros(0, kind), *(np.full(size, np.nan) if p is None else from_bytes(p, kind)
                                                       for p, size in zip(parts.pop(name), sizes))])
            for name, kind in types.items()}


def n_buckets(df: DataFrame) -> int:
    """Buckets that records are dealt into: the session's shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def deal(keys: np.ndarray, columns: Columns, n: int) -> pa.RecordBatch:
    """Keyed records packed for the ``n`` buckets that :func:`gather` brings together."""
    return pack(columns, (keys >> np.uint64(33)).astype(np.uint32) % np.uint32(n), n)


def dealt_schema(types: dict[str, type]) -> str:
    """Schema of what :func:`deal` returns."""
    return ", ".join(["bucket int", *(f"{c} binary" for c in types)])


def gather(dealt: DataFrame, receive: Callable[[Columns], Iterator[pa.RecordBatch]],
           types: dict[str, type], schema: str, n: int | None = None) -> DataFrame:
    """Bring each bucket's records to one task, where ``receive`` gets them all.

    ``n`` is the number of buckets they were dealt into, by default :func:`n_buckets`.
    """
    def back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from receive(unpack(batches, types))

    return dealt.repartitionById(n or n_buckets(dealt), dealt.bucket).mapInArrow(back, schema)


def exchange(df: DataFrame, send: Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, Columns]]],
             receive: Callable[[Columns], Iterator[pa.RecordBatch]], types: dict[str, type],
             schema: str, finer: int = 1, records: int | None = None) -> DataFrame:
    """Send keyed records from the batches of ``df`` and process them where their key is.

    ``send`` gives (keys, columns) for each batch of rows; ``receive`` gets all
    records of its buckets and returns Arrow batches of ``schema``. Where records outweigh
    the rows that they come from, ``finer`` gives so many buckets for one. Where it is known
    that there are at most ``records`` of them, few records get few buckets, whatever the session's partitions.
    """
    n = finer * n_buckets(df)
    if records is not None:
        n = min(n, math.ceil(records / BUCKET_RECORDS) or 1)

    def out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, columns in send(batch):
                if len(keys):
                    yield deal(keys, columns, n)

    return gather(df.mapInArrow(out, dealt_schema(types)), receive, types, schema, n)
