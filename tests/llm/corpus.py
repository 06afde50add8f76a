"""Synthetic documents for testing the corpus operators."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\r\v\f",
    "one",
    "\0",
    "a b c\x1cd",
    "😀 İß 漢字 é",
    "x" * 5000,
]


def words(count: int, seed: int) -> list[str]:
    """Generate random words, nearly all of them unique."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(3, 7)))
        for _ in range(count)
    ]


def prose(count: int, seed: int) -> str:
    return " ".join(words(count, seed))


def mutate_text(text: str, changes: int, seed: int) -> str:
    parts = text.split(" ")
    for index, word in zip(
        random.Random(seed).sample(range(len(parts)), changes),
        words(changes, seed + 10**6),
    ):
        parts[index] = word
    return " ".join(parts)


def make_df(spark: SparkSession, rows: list[tuple], schema: pa.Schema) -> DataFrame:
    """Create a DataFrame with three partitions. Trailing columns omitted from a row are null."""
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return make_df(spark, rows, DOCUMENT_SCHEMA)


def make_documents_from_texts(
    spark: SparkSession, texts: list[str | None]
) -> DataFrame:
    return make_documents_df(spark, list(enumerate(texts)))


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns, plus one whose name needs quoting."""
    return df.withColumns({name: F.lit("extra") for name in (*names, "odd.name")})


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}


def generate_pretokenizer_edge_cases(count: int) -> list[str]:
    """Generate random mixes of the contractions, whitespace, scripts and digits a pretokenizer must distinguish."""
    rng = random.Random(count)
    pieces = [
        *"'''   \n\t\r\xa0　strevmldS1٣.,!é漢😀́",
        "'ll",
        "'re",
        "the",
        "<|endoftext|>",
    ]
    return ["".join(rng.choices(pieces, k=rng.randrange(14))) for _ in range(count)]
