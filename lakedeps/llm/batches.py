"""Apply vectorized text functions to DataFrames with bounded memory per task."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from lakedeps.llm.arrays import lengths_to_offsets, run_offsets
from lakedeps.session import set_default

# Sized so that the arrays derived from one chunk of text roughly fit in the CPU cache.
CHUNK_BYTES = 1 << 20


def iter_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Coalesce or split batches on row boundaries into chunks of at most ``size`` bytes of ``text`` plus one row."""
    for batch in _coalesce_batches(batches, size):
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        bounds = run_offsets(lengths_to_offsets(lengths)[:-1] // size).tolist()
        for start, end in zip(bounds, bounds[1:]):
            yield batch.slice(start, end - start)


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``mapInArrow`` on batches of about ``CHUNK_BYTES``, releasing freed worker memory after each task.

    Each batch is copied several times off-heap and can be up to 64 MB by default. Both the JVM and Python allocators
    retain these buffers, so memory usage would otherwise carry over into later stages.
    """
    set_default(
        rows.sparkSession,
        "spark.sql.execution.arrow.maxBytesPerBatch",
        str(CHUNK_BYTES),
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        _release_freed_memory()

    return rows.mapInArrow(process_partition, schema)


def map_chunks(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str | StructType,
    size: int = CHUNK_BYTES,
) -> DataFrame:
    """Return the columns produced by applying ``func`` to each chunk of ``rows``. Requires a ``text`` column."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, size):
            yield pa.record_batch(list(func(chunk)), names=arrow_schema.names).cast(
                arrow_schema
            )

    return map_batches(rows, process_partition, schema)


def with_text_features(
    docs: DataFrame,
    func: Callable[[pa.Array], Sequence],
    feature_ddl: str,
    size: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns that ``func`` computes from ``text``, replacing existing columns with the same names."""
    feature_schema = StructType.fromDDL(feature_ddl)
    docs = docs.drop(*feature_schema.names)
    renamed_docs = docs.toDF(
        *(
            "text" if name.lower() == "text" else f"_{index}"
            for index, name in enumerate(docs.columns)
        )
    )
    schema = StructType(renamed_docs.schema.fields + feature_schema.fields)
    annotated = map_chunks(
        renamed_docs, lambda chunk: [*chunk.columns, *func(chunk["text"])], schema, size
    )
    return annotated.toDF(*docs.columns, *feature_schema.names)


def build_struct_lists(rows: np.ndarray, row_count: int, **fields) -> pa.Array:
    """Build ``row_count`` lists of structs from ``fields``, grouped by the ascending row indices in ``rows``."""
    structs = pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(row_count + 1)).astype(np.int32), structs
    )


def pack_rows(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each row into a single binary value, which Spark transfers much faster than an array."""
    values = np.ascontiguousarray(values)
    bytes_per_value = values.itemsize * int(np.prod(values.shape[1:]))
    buffers = [None, pa.py_buffer(offsets * bytes_per_value), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def unpack_rows(packed: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Decode binary values produced by ``pack_rows`` into one flat array."""
    return np.frombuffer(b"".join(packed.to_pylist()), dtype)


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches while their combined size is at most ``size`` bytes."""
    buffered_batches, buffered_bytes = [], 0
    for batch in batches:
        if buffered_batches and buffered_bytes + batch.nbytes > size:
            yield from pa.Table.from_batches(
                buffered_batches
            ).combine_chunks().to_batches()
            buffered_batches, buffered_bytes = [], 0
        buffered_batches.append(batch)
        buffered_bytes += batch.nbytes
    if buffered_batches:
        yield from pa.Table.from_batches(buffered_batches).combine_chunks().to_batches()


def _release_freed_memory() -> None:
    """Return unused pages to the OS from Arrow's memory pool and, on glibc, from NumPy's allocator."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))
