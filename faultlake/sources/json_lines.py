"""Read and write runs as JSON Lines, partitioned by date."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultlake.functions.json_values import (
    integer_value,
    object_fields,
    string_value,
    text_value,
)
from faultlake.functions.logic import any_of, evaluate_once, first_true_name
from faultlake.functions.runs import start_date
from faultlake.functions.text import is_blank
from faultlake.functions.times import ALL_DAYS, Days, format_time, is_in_days
from faultlake.operators.joins import lookup_join
from faultlake.operators.ordering import with_row_number
from faultlake.operators.validation import invalid_reason
from faultlake.schemas import (
    INTEGER_FIELDS,
    REQUIRED_FIELDS,
    SOURCE_FIELDS,
    TIME_FIELDS,
    ddl,
)

VALID = "valid"
EXPORT_FIELDS = {
    "test_id": "string",
    "test_date": "date",
    **SOURCE_FIELDS,
    "duration_ms": "int",
}
_ARRIVAL_SEQS_PER_DAY = 10**12


def write_landing_folders(lines: DataFrame, folder: str) -> None:
    """Append `line_text` to text files partitioned by `landing_date` and ordered by `line_id`."""
    # Readers strip a byte order mark (BOM) at the start of a file. Prepend a blank line to preserve a leading BOM.
    text = F.col("line_text")
    bom_safe_text = F.when(
        text.startswith("\N{BYTE ORDER MARK}"), F.concat(F.lit("\n"), text)
    ).otherwise(text)
    sorted_lines = lines.orderBy("landing_date", "line_id").select(
        bom_safe_text.alias("line_text"), "landing_date"
    )
    sorted_lines.write.mode("append").partitionBy("landing_date").text(folder)


def _read_landing_lines(spark: SparkSession, folder: str, days: Days) -> DataFrame:
    lines = spark.read.schema("line_text string").text(folder)
    # The partition column is missing until the first partition has been written.
    landing_date = (
        F.col("landing_date") if "landing_date" in lines.columns else F.lit(None)
    )
    return lines.withColumn("landing_date", landing_date.cast("date")).filter(
        is_in_days(F.col("landing_date"), days)
    )


def read_landing_folders(
    spark: SparkSession, folder: str, days: Days = ALL_DAYS
) -> DataFrame:
    """The records in the `landing_date=YYYY-MM-DD` folders, neither validated nor de-duplicated."""
    return parse_lines(_read_landing_lines(spark, folder, days)).select(
        "landing_date", *SOURCE_FIELDS, "corrupt_line"
    )


def read_landed_records(
    spark: SparkSession, folder: str, days: Days = ALL_DAYS
) -> DataFrame:
    """Read the landing partitions as load input, with one batch per day, sequenced by file path and line position.

    `arrival_seq` does not depend on which other days are read. `origin` holds the file path and line number and does
    not depend on other files. `reject_reason` and `line_text` are included so that invalid lines can be quarantined.
    """
    position = F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
    lines = _read_landing_lines(spark, folder, days).withColumns(
        {"file": F.col("_metadata.file_path"), "place": position}
    )
    numbered_lines = with_row_number(lines, ["landing_date", "file", "place"], "number")
    offsets = (
        numbered_lines.groupBy("landing_date", "file")
        .agg(F.min("number").alias("first_of_file"))
        .select(
            "file",
            "first_of_file",
            F.min("first_of_file")
            .over(Window.partitionBy("landing_date"))
            .alias("first"),
        )
    )
    batch_id = F.unix_date("landing_date").cast("bigint")
    return classify_lines(
        lookup_join(numbered_lines, offsets, ["file"], spread_by="number")
    ).select(
        (batch_id * _ARRIVAL_SEQS_PER_DAY + F.col("number") - F.col("first")).alias(
            "arrival_seq"
        ),
        batch_id.alias("batch_id"),
        F.col("landing_date").cast("timestamp_ntz").alias("received_at"),
        *SOURCE_FIELDS,
        F.nullif("outcome", F.lit(VALID)).alias("reject_reason"),
        F.concat_ws(":", "file", F.col("number") - F.col("first_of_file") + 1).alias(
            "origin"
        ),
        "line_text",
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse `line_text` into the nine source fields, dropping blank lines.

    If a line is not exactly one JSON object, its text is stored in `corrupt_line`. Numeric fields accept only JSON
    integers; any other value becomes null without affecting the remaining fields.
    """
    corrupt_line = F.when(F.col("_fields").isNull(), F.col("line_text"))
    return _with_json_fields(lines).select(
        *lines.columns, *_source_fields(), corrupt_line.alias("corrupt_line")
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse lines like `parse_lines`, but with an `outcome` column: the first failed validation rule, or `valid`."""
    required_values = {name: F.col("_fields")[name] for name in REQUIRED_FIELDS}
    typed_values = [
        (integer_value if name in INTEGER_FIELDS else string_value)(value)
        for name, value in required_values.items()
    ]
    json_error = first_true_name(
        {
            "corrupt": F.col("_fields").isNull(),
            "missing_field": any_of(
                value.isNull() for value in required_values.values()
            ),
            "wrong_type": any_of(value.isNull() for value in typed_values),
        }
    )
    parsed_lines = _with_json_fields(lines).select(
        *lines.columns, *_source_fields(), json_error.alias("outcome")
    )
    return parsed_lines.withColumn(
        "outcome", F.coalesce("outcome", invalid_reason(), F.lit(VALID))
    )


def _with_json_fields(lines: DataFrame) -> DataFrame:
    text = F.col("line_text")
    return lines.filter(~is_blank(text)).withColumn(
        "_fields", evaluate_once(object_fields(text, list(SOURCE_FIELDS)))
    )


def _source_fields() -> list[Column]:
    parsers = {
        name: integer_value if name in INTEGER_FIELDS else text_value
        for name in SOURCE_FIELDS
    }
    return [
        parse(F.col("_fields")[name]).alias(name) for name, parse in parsers.items()
    ]


def export_runs(runs: DataFrame, folder: str) -> None:
    """Export the source fields of stored runs, partitioned by start date. Re-exporting a date overwrites it."""
    formatted_runs = runs.select(
        *SOURCE_FIELDS, start_date().alias("test_date")
    ).withColumns({name: format_time(F.col(name)) for name in TIME_FIELDS})
    (
        formatted_runs.hint("rebalance", "test_date")
        .write.mode("overwrite")
        .options(partitionOverwriteMode="dynamic", ignoreNullFields=False)
        .partitionBy("test_date")
        .json(folder)
    )


def read_exported_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Read exported runs, failing on any malformed line."""
    return (
        spark.read.schema(ddl(EXPORT_FIELDS))
        .json(folder, mode="FAILFAST")
        .select(*EXPORT_FIELDS)
    )
