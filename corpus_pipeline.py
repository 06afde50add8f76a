"""From raw documents to token ids: filter, de-duplicate, decontaminate, redact and encode.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT

`DATA_DIR` contains the `documents` and `benchmark` tables. Each stage consumes the full output of the previous stage
and is materialized to shared storage before the next one starts, so executor loss only requires recomputing the
current stage. All stages except the last preserve their input columns, including any extra ones. Empty input produces
empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlake.llm.bpe import encode_documents
from faultlake.llm.decontamination import drop_contaminated
from faultlake.llm.near_duplicates import drop_near_duplicates
from faultlake.llm.quality_rules import drop_low_quality
from faultlake.llm.queries import RANK_FILE, read_table
from faultlake.llm.secret_scan import redact_secrets
from faultlake.llm.vocabularies import read_vocabulary
from faultlake.scratch import rewritten
from faultlake.session import build_session


def quality_rules(
    spark: SparkSession, documents_df: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that fail the base quality rules (e.g. null or empty text) or are outliers within their group."""
    return drop_low_quality(documents_df)


def near_duplicates(
    spark: SparkSession, documents_df: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(documents_df)


def decontamination(
    spark: SparkSession, documents_df: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Documents with null or empty text are kept."""
    return drop_contaminated(documents_df, read_table(spark, data_dir, "benchmark"))


def secret_redaction(
    spark: SparkSession, documents_df: DataFrame, data_dir: str
) -> DataFrame:
    """Redact secrets and recompute `n_chars` if present. All rows are kept, and null text stays null."""
    redacted_df = redact_secrets(documents_df)
    if "n_chars" not in documents_df.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", F.length("text").cast(documents_df.schema["n_chars"].dataType)
    )


def bpe_encoding(
    spark: SparkSession, documents_df: DataFrame, data_dir: str
) -> DataFrame:
    """Tokenize each document into `doc_id`, `token_ids`, `token_ends` (byte offsets), `n_tokens` (0 for null text)."""
    encoded_df = encode_documents(documents_df, read_vocabulary(RANK_FILE))
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secret_redaction", secret_redaction),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table."""
    documents_df = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        documents_df = rewritten(stage(spark, documents_df, data_dir))
    return documents_df


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data_dir).write.parquet(
        arguments.output
    )
