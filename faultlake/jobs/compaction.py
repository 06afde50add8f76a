"""Small-file compaction for bronze, where each load appends one file per bucket."""

import logging
from dataclasses import dataclass

from faultlake.tables.lakehouse import Lakehouse, opened

log = logging.getLogger(__name__)

SMALL_FILE_BYTES = 128 * 2**20


@dataclass(frozen=True)
class CompactionReport:
    files_before: int
    files_after: int
    rows_before: int
    rows_after: int


def compact_bronze(
    lake: Lakehouse | str, small_file_bytes: int = SMALL_FILE_BYTES
) -> CompactionReport:
    """Rewrite each monthly partition that has multiple small files in a bucket, leaving one file per bucket.

    The data is unchanged, and an interrupted compaction is completed by the next compaction or load. Do not compact a
    table used as a streaming source: the stream would read the compacted files as new runs.
    """
    bronze = opened(lake).bronze
    bronze.finish_replacement()
    files_before = bronze.data_files()
    rows_before = bronze.scan().count()
    small_file_buckets = sorted(
        (file.partition or "", file.bucket)
        for file in files_before
        if file.size < small_file_bytes
    )
    if partitions := {
        prev[0] or None
        for prev, curr in zip(small_file_buckets, small_file_buckets[1:])
        if prev == curr
    }:
        bronze.replace(bronze.scan(partitions), partitions)
    report = CompactionReport(
        len(files_before), len(bronze.data_files()), rows_before, bronze.scan().count()
    )
    log.info("%s", report)
    return report
