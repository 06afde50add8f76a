"""DuckDB SQL fragments shared by the plans' reference queries."""


def parse_timestamp(column: str) -> str:
    """Build SQL that parses a string column as a local timestamp, ignoring any offset. Malformed values become null."""
    local_pattern = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    offset_pattern = r"(Z|[+-]\d\d:\d\d)?"
    return f"""CASE WHEN regexp_full_match({column}, '{local_pattern}{offset_pattern}') AND {column} NOT LIKE '0000%'
        THEN try_cast(regexp_extract({column}, '{local_pattern}') AS TIMESTAMP) END"""


def json_string(document: str, name: str) -> str:
    return f"CASE WHEN json_type({document}, '$.{name}') = 'VARCHAR' THEN {document} ->> '$.{name}' END"


def json_integer(document: str, name: str, data_type: str = "BIGINT") -> str:
    return f"""CASE WHEN json_type({document}, '$.{name}') IN ('BIGINT', 'UBIGINT')
        THEN try_cast({document} ->> '$.{name}' AS {data_type}) END"""


def ratio_half_up(
    numerator: str, denominator: str, data_type: str = "DECIMAL(5,2)"
) -> str:
    """Build SQL for the exact ratio of two non-negative integers, rounded half up to two decimal places."""
    hundredths = f"(200 * ({numerator})::HUGEINT + ({denominator})) // (2 * ({denominator})::HUGEINT)"
    return f"(({hundredths})::DECIMAL(20,0) * 0.01)::{data_type}"


def round_half_even(value: str) -> str:
    """Build SQL that rounds a double to two decimal places, with ties to even."""
    return f"round_even(({value}) * 100, 0) / 100"


PASS_COUNT = "count(*) FILTER (status = 'passed')"
FAILURE_COUNT = "count(*) FILTER (status = 'failed')"
CRITICAL_FAILURE_COUNT = "count(*) FILTER (status = 'failed' AND duration_ms > 300000)"
UPTIME = round_half_even(f"{PASS_COUNT} / count(*) * 100")
MTTR = round_half_even(
    f"coalesce((sum(duration_ms) FILTER (status = 'failed'))::DOUBLE / {FAILURE_COUNT} / 60000, 0)"
)
ON_TIME = "coalesce(created_at::DATE - start_time::DATE <= 1, false)"
IS_UUID = "regexp_full_match(test_id, '(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')"
STORABLE = f"({IS_UUID} AND duration_ms <= 2147483647 AND coalesce(json_valid(metadata_json), true))"

VALID_RECORDS = f"""(
    SELECT * FROM (
        SELECT * REPLACE (
            lower(test_id) AS test_id, {parse_timestamp("start_time")} AS start_time, {parse_timestamp("end_time")} AS end_time
        )
        FROM run_records
    )
    WHERE test_id IS NOT NULL AND scenario_id IS NOT NULL AND start_time IS NOT NULL AND end_time IS NOT NULL
        AND status IN ('passed', 'failed') AND duration_ms > 0 AND app_id > 0
)"""

_FIRST_ARRIVAL = (
    "QUALIFY row_number() OVER (PARTITION BY test_id ORDER BY arrival_seq) = 1"
)
CLEAN_RUNS = f"(SELECT * FROM {VALID_RECORDS} {_FIRST_ARRIVAL})"
LOADABLE_RUNS = f"(SELECT * FROM {VALID_RECORDS} WHERE {STORABLE} {_FIRST_ARRIVAL})"

# Non-blank lines; `document` is null unless the line is a single valid JSON object.
PARSED_LINES = r"""(
    SELECT *, CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^\s*\{') THEN line_text END AS document
    FROM run_lines
    WHERE regexp_matches(line_text, '[^\s\pZ]')
)"""


def build_gold_query(runs: str) -> str:
    """Build the query that aggregates a table or subquery of runs into daily gold metrics."""
    return f"""
    SELECT app_id, start_time::DATE AS metric_date, count(*)::INT AS total_tests, ({PASS_COUNT})::INT AS passed_tests,
        ({FAILURE_COUNT})::INT AS failed_tests, ({UPTIME})::DECIMAL(5,2) AS uptime_percentage,
        (sum(duration_ms) // count(*))::INT AS avg_duration_ms, ({MTTR})::DECIMAL(10,2) AS mttr_minutes,
        {UPTIME} >= 99 AS rto_compliant
    FROM {runs}
    GROUP BY app_id, metric_date
    """


STORED_GOLD = f"({build_gold_query('bronze_runs')})"
