"""Tokenised documents stored as shards of length-delimited records, with an offset index for random access.

    <path>/shards/*.records   see `framing`; ascending document ids within and across shards
    <path>/index/             Parquet: `doc_id`, `shard`, `offset`, `size`, `n_tokens`, `start_in_shard`
    <path>/manifest/          Parquet: `shard`, `shard_start`; written last, so it marks the dataset as complete

Each task attempt writes a uniquely named shard, and Spark commits the index rows of only one attempt. Orphaned shards
from failed or speculative attempts are not indexed, so they are never read.
"""

import io
import uuid
from collections.abc import Callable, Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlake.llm.batches import (
    CHUNK_BYTES,
    iter_chunk_ranges,
    get_list_buffers,
    to_list_array,
    sizes_to_offsets,
    ship_library,
    text_chunks,
)
from faultlake.llm.columns import null_to_empty
from faultlake.llm.framing import frame_record, read_record
from faultlake.session import shuffle_partitions

_INDEX_SCHEMA = "doc_id bigint, shard string, offset bigint, size bigint, n_tokens bigint, start_in_shard bigint"
_MANIFEST_SCHEMA = "shard string, shard_start bigint"


def write_token_records(
    docs: DataFrame,
    path: str,
    encode: Callable[[pa.Array], pa.Array],
    end_id: int,
    shards: int | None = None,
) -> None:
    """Write one record per row of `docs`: its full text tokenised with `encode`, followed by `end_id`.

    `path` must be a new absolute path or URI that both Spark and Arrow can open on every executor. At most `shards`
    files are written, by default one per shuffle partition. Null or empty text produces only `end_id`. Null ids sort
    first, and rows with the same id are ordered by text hash. Empty input produces an empty dataset. Other columns are
    ignored.
    """
    spark = docs.sparkSession
    ship_library(spark.sparkContext)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = chain.from_iterable(map(text_chunks, batches))
        if (first_chunk := next(chunks, None)) is None:
            return
        fs, root = FileSystem.from_uri(path)
        fs.create_dir(f"{root}/shards")
        shard = f"{TaskContext.get().partitionId():09d}-{uuid.uuid4().hex[:12]}.records"
        tokens_written = 0
        with fs.open_output_stream(f"{root}/shards/{shard}", compression=None) as file:
            for chunk in chain([first_chunk], chunks):
                ids, offsets = get_list_buffers(encode(chunk["text"]))
                ids, offsets = np.insert(ids, offsets[1:], end_id), offsets + np.arange(
                    len(offsets)
                )
                records = list(
                    map(
                        frame_record,
                        chunk["doc_id"].to_pylist(),
                        np.split(ids, offsets[1:-1]),
                    )
                )
                byte_offsets = file.tell() + sizes_to_offsets(list(map(len, records)))
                file.write(b"".join(records))
                location_cols = {
                    "shard": [shard] * len(records),
                    "offset": byte_offsets[:-1],
                    "size": np.diff(byte_offsets),
                }
                token_cols = {
                    "n_tokens": np.diff(offsets),
                    "start_in_shard": tokens_written + offsets[:-1],
                }
                yield pa.record_batch(
                    {"doc_id": chunk["doc_id"], **location_cols, **token_cols}
                )
                tokens_written += len(ids)

    texts = docs.select(
        F.col("doc_id").cast("bigint"), null_to_empty("text").alias("text")
    )
    sort_keys = ["doc_id", F.xxhash64("text")]
    ordered = texts.repartitionByRange(
        shards or shuffle_partitions(spark), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    ordered.mapInArrow(write_shard, _INDEX_SCHEMA).write.parquet(f"{path}/index")

    totals = sorted(
        _read_parquet(spark, path, "index", _INDEX_SCHEMA)
        .groupBy("shard")
        .agg(F.sum("n_tokens"))
        .collect()
    )
    starts = accumulate((total for _, total in totals), initial=0)
    manifest = [(shard, start) for (shard, _), start in zip(totals, starts)]
    spark.createDataFrame(manifest, _MANIFEST_SCHEMA).coalesce(1).write.parquet(
        f"{path}/manifest"
    )


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Return each record's location and `start`, the total number of tokens in all preceding records."""
    manifest = F.broadcast(_read_parquet(spark, path, "manifest", _MANIFEST_SCHEMA))
    start = (F.col("shard_start") + F.col("start_in_shard")).alias("start")
    entries = _read_parquet(spark, path, "index", _INDEX_SCHEMA).join(manifest, "shard")
    return entries.select("doc_id", "shard", "offset", "size", "n_tokens", start)


def read_token_records(
    spark: SparkSession, path: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read `doc_id`, `start` and `token_ids` of every record, in write order or shuffled using `shuffle_seed`.

    Only the index is shuffled; each task then fetches its records by offset. A corrupt record fails the read.
    """
    ship_library(spark.sparkContext)

    def fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(path)
        for batch in batches:
            for start, end in iter_chunk_ranges(
                sizes_to_offsets(batch["size"].to_numpy()), CHUNK_BYTES
            ):
                entries = batch.slice(start, end - start)
                buffer = io.BytesIO(
                    b"".join(_read_byte_ranges(fs, f"{root}/shards", entries))
                )
                doc_ids, ids = zip(*(read_record(buffer) for _ in range(len(entries))))
                token_ids = to_list_array(
                    np.concatenate(ids, dtype=np.int32),
                    sizes_to_offsets(list(map(len, ids))),
                )
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(doc_ids, pa.int64()),
                        "start": entries["start"],
                        "token_ids": token_ids,
                    }
                )

    sort_keys = (
        ["start"]
        if shuffle_seed is None
        else [F.xxhash64(F.lit(shuffle_seed), "start"), "start"]
    )
    entries = read_index(spark, path).repartitionByRange(
        shuffle_partitions(spark), *sort_keys
    )
    return entries.sortWithinPartitions(*sort_keys).mapInArrow(
        fetch_records, "doc_id bigint, start bigint, token_ids array<int>"
    )


def _read_parquet(spark: SparkSession, path: str, table: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{path}/{table}")


def _read_byte_ranges(
    fs: FileSystem, root: str, entries: pa.RecordBatch
) -> Iterator[bytes]:
    """Yield the record bytes for the index entries, coalescing contiguous records into a single read."""
    shards, offsets, sizes = (
        entries[name].to_numpy(zero_copy_only=False)
        for name in ("shard", "offset", "size")
    )
    boundaries = (
        np.flatnonzero(
            (shards[1:] != shards[:-1]) | (offsets[1:] != (offsets + sizes)[:-1])
        )
        + 1
    )
    for start, end in zip([0, *boundaries], [*boundaries, len(entries)]):
        with fs.open_input_file(f"{root}/{shards[start]}") as file:
            yield file.read_at(sizes[start:end].sum(), offsets[start])
