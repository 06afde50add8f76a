"""Utilities for processing Arrow batches of text in Python with bounded memory."""

import tempfile
import zipfile
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkContext, SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from faultlake.llm.columns import null_to_empty

# Target batch size in bytes. Kept small because intermediate arrays are tens of times larger than the input text.
CHUNK_BYTES = 1 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@cache
def ship_library(sc: SparkContext) -> None:
    """Zip this package and distribute it through Spark so Python workers can import it without installing it."""
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        return
    zip_path = Path(
        tempfile.mkdtemp(dir=SparkFiles.getRootDirectory()),
        f"{package_dir.name}-workers.zip",
    )
    with zipfile.ZipFile(zip_path, "w", strict_timestamps=False) as zip_file:
        for module_path in package_dir.rglob("*.py"):
            zip_file.write(module_path, module_path.relative_to(package_dir.parent))
    sc.addPyFile(str(zip_path))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size limit to `CHUNK_BYTES` unless the session already configures one.

    A batch ends with the row that reaches the limit. By default, a batch of documents takes tens of megabytes and is
    copied several times off-heap, and both the JVM and the Python workers retain that memory. Spark reads the setting
    when an action runs, so it must remain set.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, CHUNK_BYTES)


def map_texts(
    df: DataFrame,
    text_col: str,
    func: Callable[[pa.Array], Sequence],
    result_ddl: str,
    keep: Sequence[str],
) -> DataFrame:
    """Apply `func` to batches of `text_col` and return the `keep` columns followed by the `result_ddl` columns.

    `func` must return one array or list per result column. Null texts are passed as empty strings, and a text is never
    split across batches.
    """
    ship_library(df.sparkSession.sparkContext)
    limit_arrow_batch_size(df.sparkSession)
    result_schema = StructType.fromDDL(result_ddl)
    result_types = to_arrow_schema(result_schema).types
    output_names = [*keep, *result_schema.names]

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch):
                *passthrough, texts = chunk.columns
                results = [
                    _as_array(values, dtype)
                    for values, dtype in zip(func(texts), result_types, strict=True)
                ]
                yield pa.RecordBatch.from_arrays([*passthrough, *results], output_names)

    output_schema = StructType([*df.select(*keep).schema, *result_schema])
    return df.select(*keep, null_to_empty(text_col)).mapInArrow(
        map_batches, output_schema
    )


def _as_array(values: Sequence, dtype: pa.DataType) -> pa.Array:
    return (
        values.cast(dtype) if isinstance(values, pa.Array) else pa.array(values, dtype)
    )


def text_chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most `CHUNK_BYTES` of text in the last column. An oversized row gets its own slice."""
    _, offsets = get_utf8_buffers(batch.columns[-1])
    for start, end in iter_chunk_ranges(offsets, CHUNK_BYTES):
        yield batch.slice(start, end - start)


def iter_chunk_ranges(offsets: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges whose items total at most `max_size`. An oversized item gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, end
        start = end


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes and the offsets that delimit each text."""
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    is_large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(
        texts.type
    )
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(
        offsets, np.int64 if is_large else np.int32, texts.offset + len(texts) + 1
    )[texts.offset :]
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], (
        offsets - offsets[0]
    ).astype(np.int64)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and its offsets without copying the data."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: Sequence[int]) -> np.ndarray:
    """Return the cumulative sum of `sizes` with a leading 0."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def get_list_buffers(list_array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a list array. Null lists are treated as empty."""
    return list_array.flatten().to_numpy(), sizes_to_offsets(
        list_array.value_lengths().fill_null(0).to_numpy()
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
