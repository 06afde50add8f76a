import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from faultlake.llm.bpe import decode_token_ids
from faultlake.llm.queries import RANK_FILE
from faultlake.llm.vocabularies import read_vocabulary
from faultlake.scratch import rewritten
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_documents_df,
    mutate_text,
    prose,
    add_conflicting_columns,
)

BENCHMARK_ITEM = prose(30, 1000)


@pytest.fixture
def data_dir(tmp_path):
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        tmp_path / "benchmark.parquet",
    )
    pq.write_table(DOCUMENT_SCHEMA.empty_table(), tmp_path / "documents.parquet")
    return str(tmp_path)


def test_each_stage_affects_only_targeted_documents(spark, data_dir):
    clean_texts = {doc_id: prose(100, doc_id) for doc_id in range(60)}
    # The password is a dummy test value.
    dirty_texts = {
        100: None,
        101: prose(100, 101).replace(" ", " ### "),
        102: clean_texts[5],
        103: mutate_text(clean_texts[6], 1, 1),
        104: f"{prose(50, 104)} {BENCHMARK_ITEM}",
        105: f"{prose(50, 105)} password=not-a-real-one",
    }
    rows = [*clean_texts.items(), *dirty_texts.items(), (7, clean_texts[7])]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, rows).withColumn("n_chars", F.length("text")),
        "kept",
        "doc",
        "token_ids",
    )
    expected_dtypes, removed_ids = docs_df.dtypes, []
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        filtered_df = rewritten(stage(spark, docs_df, data_dir))
        removed_ids.append(
            sorted(
                row.doc_id
                for row in docs_df.select("doc_id")
                .exceptAll(filtered_df.select("doc_id"))
                .collect()
            )
        )
        assert (docs_df := filtered_df).dtypes == expected_dtypes
    assert removed_ids == [[100, 101], [7, 102, 103], [104], []]
    assert docs_df.filter("n_chars != length(text)").count() == 0

    decoded_text = decode_token_ids("token_ids", read_vocabulary(RANK_FILE)).cast(
        "string"
    )
    decoded_df = encode(spark, docs_df, data_dir).select("doc_id", decoded_text)
    assert dict(decoded_df.collect()) == {
        **clean_texts,
        105: f"{prose(50, 105)} password=[REDACTED]",
    }


def test_pipeline_handles_empty_corpus(spark, data_dir):
    assert corpus_pipeline.run(spark, data_dir).collect() == []
