"""Read input tables from a directory in which each table is a Parquet file or directory named NAME.parquet."""

from pyspark.sql import DataFrame, SparkSession

from faultlake.schemas import LINE_FIELDS, RECORD_FIELDS, ddl
from faultlake.tables.definitions import APPLICATIONS, BRONZE, SCENARIOS

INPUT_TABLES = {
    **{
        spec.name: {field.name: field.data_type for field in spec.fields}
        for spec in (APPLICATIONS, SCENARIOS, BRONZE)
    },
    "run_records": RECORD_FIELDS,
    "run_lines": LINE_FIELDS,
    "application_feed": {
        "feed_seq": "bigint",
        "app_name": "string",
        "rto_requirement_minutes": "int",
        "is_critical": "boolean",
        "owner_team": "string",
        "description": "string",
    },
    "scenario_feed": {
        "feed_seq": "bigint",
        "scenario_name": "string",
        "scenario_description": "string",
        "component_tested": "string",
    },
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of `INPUT_TABLES` with its declared schema."""
    return spark.read.schema(ddl(INPUT_TABLES[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )
