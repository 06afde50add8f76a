"""A small synthetic dataset with many edge cases.

Timestamps tie, cross midnight and fall into the daylight saving gap. The data is skewed: one application, one message
and one resent id each account for a large share of their table. Invalid records and malformed lines are intentional.
"""

import json
import random
from datetime import date, datetime, timedelta

from faultlake.schemas import SOURCE_FIELDS
from tests.builders import record, run, make_uuid

_APP_IDS = [1] * 6 + [2, 2, 3, 4, 5, 99, 2**40]
_SCENARIO_IDS = [1, 1, 1, 2, 4, -1, 77]
_HOURS = [
    "2025-02-09 23",
    "2025-02-10 00",
    "2025-03-02 23",
    "2025-03-09 01",
    "2025-03-09 02",
    "2025-03-09 04",
]
_HOURS += ["2025-03-09 23", "2025-03-10 00", "2025-03-16 22", "2025-03-19 10"]
_DURATIONS = [
    1,
    999,
    1000,
    7500,
    32_700,
    120_000,
    120_001,
    300_000,
    300_001,
    3_600_000,
    90_000_000,
    2**31 - 1,
]
_MESSAGES = ["disk 7 is full"] * 5 + [None, "", " \t", "DISK 12  is full\n"]
_MESSAGES += ["it isn't 100%_ok", 'é "π" \\ 🔥', "x\n" * 5000]
_METADATA = [
    None,
    "[]",
    "{}",
    "7",
    '{"failure_reason": "Disk", "retry_count": 2}',
    '{"failure_reason": "disk", "retry_count": 3000000000}',
    '{"failure_reason": 5, "retry_count": "2"}',
    '{"failure_reason": "", "retry_count": 1.0}',
    '{"Failure_Reason": "x", "runner": {"retry_count": 9}}',
]
_INVALID_OVERRIDES = [
    *({name: None} for name in SOURCE_FIELDS),
    *({"status": text} for text in ("PASSED", " failed", "", "é" * 50, "é" * 51)),
    *({"duration_ms": number} for number in (0, -(2**31) - 1, 2**31, 2**52)),
    *({"app_id": number} for number in (0, -7)),
    *(
        {"test_id": text}
        for text in ("", "not-a-uuid", make_uuid(1) + "\n", " " + make_uuid(2))
    ),
    *(
        {"start_time": text}
        for text in (
            "",
            "2025-02-30T10:00:00",
            "2025-03-01T24:00:00",
            "2025-03-01",
            "n/a",
        )
    ),
    *(
        {"end_time": text}
        for text in ("2025-03-01T10:00:00.1234567", "2025-03-01T10:00:00 ")
    ),
    *(
        {"metadata_json": text}
        for text in ("", "{'a': 1}", '{"a": 1} x', '{"a": 1, "a": 2}', '{"a"')
    ),
]
_MALFORMED_LINES = [
    "",
    "  \t",
    "[1, 2]",
    "null",
    "restarting",
    '{"test_id": "a',
    "{'app_id': 1}",
    "{} {}",
    "[{}]",
    "{}",
]
_WRONG_TYPE_OVERRIDES = [
    {"app_id": "7"},
    {"app_id": 7.0},
    {"scenario_id": True},
    {"status": 5},
    {"tags": ["a"]},
    {"Status": {}},
]


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    records = _generate_records(rng)
    return {
        "bronze_runs": [
            _generate_run(rng, number) for number in rng.sample(range(700), 700)
        ],
        "run_records": records,
        "run_lines": _generate_raw_lines(rng, records),
        "applications": [
            {
                "app_id": 1,
                "app_name": "pay",
                "rto_requirement_minutes": 2,
                "is_critical": True,
                "owner_team": "Core",
            },
            {
                "app_id": 2,
                "app_name": "Pay",
                "rto_requirement_minutes": 5,
                "is_critical": True,
            },
            {
                "app_id": 3,
                "app_name": "pay ",
                "rto_requirement_minutes": 60,
                "owner_team": "core",
            },
            {
                "app_id": 4,
                "app_name": "",
                "rto_requirement_minutes": 2**31 - 1,
                "is_critical": True,
            },
            {
                "app_id": 8,
                "app_name": "idle",
                "rto_requirement_minutes": 0,
                "is_critical": False,
            },
        ],
        "scenarios": [
            {
                "scenario_id": 1,
                "scenario_name": "disk full",
                "component_tested": "storage",
            },
            {
                "scenario_id": 2,
                "scenario_name": "issuer's outage",
                "component_tested": "storage",
            },
            {"scenario_id": 4, "scenario_name": "no dns", "component_tested": "net"},
            {"scenario_id": 5, "scenario_name": "never run", "component_tested": "net"},
        ],
        "application_feed": _generate_change_feed(
            rng,
            app_name=[
                None,
                "pay",
                "Pay",
                "PAY",
                "",
                "new",
                "new ",
                "🔥" * 255,
                "n" * 256,
            ],
            rto_requirement_minutes=[None, 1, 7, 9],
            is_critical=[None, True, False],
            owner_team=[None, "ops", "dev", "t" * 256],
            description=[None, "d" * 400],
        ),
        "scenario_feed": _generate_change_feed(
            rng,
            scenario_name=[None, "disk full", "Disk full", "flood", "quake", "s" * 256],
            scenario_description=[None, "text"],
            component_tested=[None, "site", "net", "c" * 256],
        ),
    }


def _start(rng: random.Random) -> datetime:
    offset = timedelta(
        minutes=rng.choice([0, 0, 5, 10, 30, 55, 58]),
        microseconds=rng.choice([0, 0, 0, 1]),
    )
    return datetime.fromisoformat(rng.choice(_HOURS)) + offset


def _generate_outcome(rng: random.Random) -> dict:
    return {
        "app_id": rng.choice(_APP_IDS),
        "scenario_id": rng.choice(_SCENARIO_IDS),
        "status": rng.choice(["passed", "passed", "failed"]),
        "duration_ms": rng.choices(_DURATIONS, weights=[20] * 10 + [2, 1])[0],
        "error_message": rng.choice(_MESSAGES),
        "metadata_json": rng.choice(_METADATA),
    }


def _generate_run(rng: random.Random, number: int) -> dict:
    start = _start(rng)
    lag = rng.choice([None, -1, 0, 1, 1, 1, 1, 2, 20])
    row = run(
        number,
        start,
        **_generate_outcome(rng),
        created_at=None if lag is None else start + timedelta(days=lag),
    )
    row["end_time"] += timedelta(
        microseconds=rng.choice([0] * 10 + [1, -1, -3_600_000_000])
    )
    return row


def _generate_records(rng: random.Random) -> list[dict]:
    def format_timestamp(timestamp: datetime) -> str:
        return timestamp.isoformat(rng.choice("T ")) + rng.choice(
            ["", "", "Z", "-05:00", "+23:30"]
        )

    rows = []
    for i in range(500):
        batch_id, start = i // 5, _start(rng)
        row = record(
            10_000 + 3 * i,
            batch_id=batch_id,
            received_at=datetime(2025, 3, 29, 20) + timedelta(hours=batch_id // 2),
            start_time=format_timestamp(start),
            end_time=format_timestamp(start + timedelta(seconds=1)),
            **_generate_outcome(rng),
        )
        if batch_id % 4 and rng.random() < 0.5:
            earlier_row = rng.choice(rows)
            duplicate = {name: earlier_row.get(name) for name in SOURCE_FIELDS}
            row.update(
                rng.choice(
                    [
                        duplicate,
                        {"test_id": make_uuid(i).upper()},
                        *[{"test_id": make_uuid(9999)}] * 2,
                    ]
                )
            )
        if batch_id % 4 and rng.random() < 0.4:
            row.update(rng.choice(_INVALID_OVERRIDES))
        if batch_id == 50:
            row["status"] = "skipped"
        rows.append(row)
    return rng.sample(rows, len(rows))


def _generate_raw_lines(rng: random.Random, records: list[dict]) -> list[dict]:
    lines = list(_MALFORMED_LINES)
    for row in records[:300]:
        fields = {name: row.get(name) for name in SOURCE_FIELDS if rng.random() < 0.98}
        fields.update(rng.choice(_WRONG_TYPE_OVERRIDES) if rng.random() < 0.15 else {})
        lines.append(json.dumps(fields, ensure_ascii=rng.random() < 0.5))
    lines = rng.sample(lines, len(lines)) + lines[:20]
    rows = [
        {
            "line_id": line_id,
            "landing_date": date(2025, 3, 17) + timedelta(days=line_id // 100),
            "line_text": line,
        }
        for line_id, line in enumerate(lines)
    ]
    return rows + rng.choices(rows, k=20) + rows[:1] * 100


def _generate_change_feed(rng: random.Random, **choices: list) -> list[dict]:
    rows = [
        {
            "feed_seq": 2 * i,
            **{name: rng.choice(options) for name, options in choices.items()},
        }
        for i in range(80)
    ]
    return rng.sample(rows, len(rows)) + rows[:10]
