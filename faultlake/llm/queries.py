"""Corpus operators applied to a directory of Parquet tables, exposed as functions of `(spark, data_dir)`.

Large outputs, such as token ids, are summarised as counts and digests so that runs can be compared and audited.
"""

import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from faultlake.llm import bpe, chat
from faultlake.llm.batches import get_list_buffers
from faultlake.llm.bottom_k import SimilarityConfig
from faultlake.llm.compression_classifier import train_classifier
from faultlake.llm.decontamination import contamination_report
from faultlake.llm.library_tokenizer import create_library_encoder
from faultlake.llm.license_scan import scan_licenses
from faultlake.llm.main_text import extract_main_text, train_extractor
from faultlake.llm.near_duplicates import find_near_duplicate_groups
from faultlake.llm.quality_rules import assess_quality
from faultlake.llm.secret_scan import scan_secrets
from faultlake.llm.token_records import read_token_records, write_token_records
from faultlake.llm.vocabularies import read_vocabulary
from faultlake.scratch import new_scratch_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
BASE_SECRET_KINDS = ("assign", "access", "hex")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _as_uint32_bytes(token_ids: pa.Array) -> Iterator[bytes]:
    ids, offsets = get_list_buffers(token_ids)
    return (
        ids[start:end].astype("<u4").tobytes()
        for start, end in zip(offsets.tolist(), offsets[1:].tolist())
    )


@F.arrow_udf(StringType())
def _ids_sha256(token_ids: pa.Array) -> pa.Array:
    return pa.array(
        [hashlib.sha256(data).hexdigest() for data in _as_uint32_bytes(token_ids)],
        pa.string(),
    )


@F.arrow_udf(LongType())
def _ids_crc32(token_ids: pa.Array) -> pa.Array:
    return pa.array(map(zlib.crc32, _as_uint32_bytes(token_ids)), pa.int64())


def _array_size(values: str | Column) -> Column:
    return F.size(values).cast("bigint")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations as training samples and digest the turns and loss-masked text recovered from each."""
    return chat.compute_sample_digests(
        chat.build_training_samples(chat.format_turns(turns))
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, validating every offset. `decoded_sha256` must match the input text's hash."""
    ranks = read_vocabulary(RANK_FILE, tokenizer_dir)
    return bpe.encode_documents(read_table(spark, data_dir, "documents"), ranks).select(
        "doc_id",
        _array_size("token_ids").alias("n_tokens"),
        _ids_sha256("token_ids").alias("ids_sha256"),
        F.sha2(bpe.decode_token_ids("token_ids", ranks, "token_ends"), 256).alias(
            "decoded_sha256"
        ),
    )


def page_texts(pages: DataFrame, labelled_pages: DataFrame) -> DataFrame:
    """Return each page's main text and its length, using an extractor trained on `labelled_pages`."""
    extracted = extract_main_text(pages, train_extractor(labelled_pages))
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using four-word shingles and an 80% similarity threshold."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=4)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the base rules and its language and source outlier bounds."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    results = assess_quality(read_table(spark, data_dir, "documents"))
    return results.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        F.array_join("outliers", ",").alias("outliers"),
    )


def token_record_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as token records that end in id 0, and report what the files then hold."""
    output_dir = new_scratch_path(spark, "token-records")
    encode = create_library_encoder(read_vocabulary(TOKENIZER_FILE, tokenizer_dir))
    write_token_records(
        read_table(spark, data_dir, "documents"), output_dir, encode, end_id=0
    )
    return read_token_records(spark, output_dir).select(
        "doc_id",
        "start",
        _array_size("token_ids").alias("n_tokens"),
        _ids_crc32("token_ids").alias("ids_crc32"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans as `kind:start:end`, plus counts and a digest for the three generic kinds."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: str | Column) -> Column:
        spans = F.transform(
            findings,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(spans, ",")

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            _array_size(filter_by_kind(kind)).alias(f"n_{kind}")
            for kind in BASE_SECRET_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*BASE_SECRET_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans("findings").alias("spans"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences, their most restrictive category, and the match positions in the text."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.array_join("licenses", ",").alias("licenses"),
        "category",
        F.coalesce(F.array_max("matches.coverage"), F.lit(0.0)).alias("coverage"),
        F.to_json("matches").alias("matches"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality. Labels of a held-out third of ids are never used."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, data_dir, "documents")
    classifier = train_classifier(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return classifier.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and which item is the closest match."""
    return contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
