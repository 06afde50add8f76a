import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from faultlake.llm.batches import CHUNK_BYTES, map_texts
from faultlake.llm.secret_scan import redact_secrets
from faultlake.session import session_settings

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture(autouse=True)
def default_batches(spark):
    spark.conf.unset(MAX_BATCH_BYTES_KEY)


def make_single_partition_df(spark, n_rows, n_words):
    return spark.range(n_rows, numPartitions=1).withColumn(
        "text", F.repeat(F.lit("word "), n_words)
    )


def measure_batch_sizes(docs_df):
    """Return each text's length and the size in bytes of the Arrow batch that delivered it to the worker."""

    def measure(texts):
        return [
            list(map(len, texts.to_pylist())),
            [texts.get_total_buffer_size()] * len(texts),
        ]

    return map_texts(
        docs_df, "text", measure, "length bigint, held bigint", keep=["id"]
    ).collect()


def test_map_texts_limits_batch_size(spark):
    rows = measure_batch_sizes(make_single_partition_df(spark, 2000, 1000))
    assert [(row.id, row.length) for row in rows] == [(i, 5000) for i in range(2000)]
    assert max(row.held for row in rows) < 1.1 * CHUNK_BYTES


def test_redaction_limits_output_batch_size(spark):
    @F.arrow_udf("bigint")
    def get_batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts), pa.int64())

    rows = (
        redact_secrets(make_single_partition_df(spark, 2000, 1000))
        .select(get_batch_bytes("text").alias("held"))
        .collect()
    )
    assert len(rows) == 2000
    assert max(row.held for row in rows) < 1.1 * CHUNK_BYTES


def test_oversized_texts_get_their_own_batch_without_truncation(spark):
    rows = measure_batch_sizes(make_single_partition_df(spark, 3, CHUNK_BYTES))
    assert [row.length for row in rows] == [5 * CHUNK_BYTES] * 3
    assert max(row.held for row in rows) < 6 * CHUNK_BYTES


def test_respects_session_batch_size(spark):
    with session_settings(spark, {MAX_BATCH_BYTES_KEY: str(4 * CHUNK_BYTES)}):
        rows = measure_batch_sizes(make_single_partition_df(spark, 2000, 1000))
    assert max(row.held for row in rows) == pytest.approx(4 * CHUNK_BYTES, rel=0.1)
