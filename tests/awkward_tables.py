"""Small synthetic input tables in which nearly every row exercises a tie or a boundary condition."""

import json
import random
from datetime import date, timedelta
from decimal import Decimal

from tests.support import parse_utc, job, make_message, trade

DESKS = [
    "EQUITY-NORTH",
    "EQUITY-NORTH",
    "PROGRAM-1",
    "program-1 ",
    "",
    None,
    "K\u00d6LN-\U0001d538",
    "\uff5e",
]
SYMBOLS = ["QORVEN", "QORVEN", "QORVEN", "ZELMAK", "zelmak"]
CALENDARS = [
    "fridays",
    "every_day",
    "business_days",
    "month_end",
    "weekdays",
    "FRIDAYS",
    None,
]
TIMESTAMPS = [
    parse_utc("2025-12-31 23:59:59"),
    parse_utc("2026-06-01 12:00"),
    parse_utc("2026-06-30 23:59:30"),
    parse_utc("2026-07-01 11:59:58"),
]
INGESTION_TIMES = [
    parse_utc("2026-07-14 05:29:59.999999"),
    parse_utc("2026-07-14 05:30"),
    parse_utc("2026-07-15"),
    parse_utc("2026-07-16 06:00"),
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    curated_trades = [_random_trade(rng, f"T{n}") for n in range(300)]
    tables = {
        "landing_lines": _random_landing_lines(rng),
        "bronze_trades": [_message(rng) for _ in range(500)],
        "staged_trades": 2
        * [
            _random_trade(rng, rng.choice(["T1", f"T{rng.randrange(280, 320)}"]))
            for _ in range(60)
        ],
        "curated_trades": curated_trades,
        "clearing_records": _random_clearing_records(rng, curated_trades),
        "instruments": _instrument_revisions(),
        "job_scripts": [
            {"file_name": f"s{n}.jil", "file_text": _random_scheduler_script(rng)}
            for n in range(25)
        ],
        "job_manifests": [
            {"file_name": f"m{n}.json", "file_text": _random_manifest(rng)}
            for n in range(15)
        ],
        "job_catalog": _random_job_catalog(rng),
        "job_runs": [_random_job_run(rng, n) for n in range(400)],
    }
    due_dates = [
        (name, date(2026, 6, day))
        for name, step in zip(CALENDARS, (7, 1, 2, 29))
        for day in range(1, 31, step)
    ]
    attempt_keys = [
        (run["run_id"], attempt_no)
        for run in tables["job_runs"][:150]
        for attempt_no in (1, 2, 3, 9)
    ]
    return {
        **tables,
        "job_attempts": 2
        * [
            {**_random_job_run(rng, 0), "run_id": run_id, "attempt_no": attempt_no}
            for run_id, attempt_no in attempt_keys
        ],
        "job_calendars": [
            {"calendar": name, "due_date": due_date} for name, due_date in 2 * due_dates
        ],
    }


def _message(rng) -> dict:
    def sample_value(common_values, *edge_cases):
        return (
            rng.choice(common_values) if rng.random() < 0.88 else rng.choice(edge_cases)
        )

    return make_message(
        sample_value(
            ["HOT", f"T{rng.randrange(60)}", f"N{rng.randrange(30)}"],
            None,
            "",
            "x" * 65,
        ),
        version=sample_value(
            ["1", "2", "3", str(rng.randrange(30))],
            None,
            "2.7",
            "v2",
            "0",
            "-1",
            "2147483648",
        ),
        symbol=sample_value(SYMBOLS, None, "S" * 25, "\U0001d538" * 24),
        side=sample_value(["BUY", "sell"], None, " BUY", "b", "S ", "HOLD"),
        quantity=sample_value(
            ["100", "0.00005", " 1e2 "],
            None,
            "0.00004",
            "1,000",
            "-5",
            "99999999999999",
            "1e14",
        ),
        price=sample_value(
            ["10.5", "10.0000005"], None, "", "0", "999999999999", "NaN"
        ),
        executed_at=sample_value(
            [
                "2026-07-13T23:30:00-04:00",
                "2026-07-13T23:59:59.999999",
                "2026-07-14T00:00:00Z",
            ],
            None,
            "2026-02-30T10:00:00Z",
            "2026",
        ),
        desk=sample_value(DESKS, "D" * 49),
        ingested_at=rng.choice(INGESTION_TIMES),
        source_file=rng.choice(["a.json", "b.json", "c.json"]),
    )


def _random_landing_lines(rng) -> list[dict]:
    def random_line() -> str:
        fields = {
            name: value
            for name, value in _message(rng).items()
            if name not in ("ingested_at", "source_file")
        }
        payload = json.dumps(
            {**fields, "extra": rng.choice([1.5, "1.5", None, True, [1], {"price": 2}])}
        )
        return rng.choice(
            [payload] * 12
            + ["", "  ", "{}", "null", f"[{payload}]", payload + " junk", payload[:40]]
        )

    file_names = ["a.json", "b b+%20.json", "_c=\u00e9.json", "d.json"]
    return [
        {
            "file_name": file_name,
            "line_no": n + 1,
            "arrived_at": rng.choice(TIMESTAMPS),
            "line_text": random_line(),
        }
        for file_name in file_names
        for n in range(60)
    ]


def _random_trade(rng, trade_id: str) -> dict:
    return trade(
        trade_id,
        rng.choice(["100", "100", "100", "2.5", "0"]),
        rng.choice(["10", "10", "10.01", "10.010001", "10.5", "10.500001", "9.99"]),
        version=rng.choice([1, 2, 3]),
        symbol=rng.choice(SYMBOLS),
        side=rng.choice(["BUY", "SELL"]),
        executed_at=rng.choice(TIMESTAMPS)
        + timedelta(milliseconds=rng.choice([0, 0, 2000, 4001, 30000, 60000, 90001])),
        desk=rng.choice(DESKS),
    )


def _random_clearing_records(rng, curated_trades: list[dict]) -> list[dict]:
    day = timedelta(hours=24)
    epsilon = timedelta(microseconds=1)
    records = []
    for record_id in range(400):
        base_trade = rng.choice(
            [curated_trades[0], *rng.choices(curated_trades[:150], k=3)]
        )
        field_override = rng.choice(
            [
                {},
                {},
                {"price": None},
                {"side": "buy"},
                {"price": Decimal("10.02")},
                {"symbol": None},
            ]
        )
        key_override = rng.choice(
            [{}, {}, {}, {"trade_id": None}, {"trade_id": f"X{rng.randrange(40)}"}]
        )
        received_at = base_trade["executed_at"] + rng.choice(
            [day, day + epsilon, -day, -day - epsilon, epsilon]
        )
        records.append(
            {
                **base_trade,
                **field_override,
                **key_override,
                "record_id": record_id,
                "received_at": received_at,
            }
        )
    return records + records[::5]


def _instrument_revisions() -> list[dict]:
    revisions = [
        ("QORVEN", date(2026, 1, 1), "Energy", 0),
        ("QORVEN", date(2026, 7, 1), None, 100),
        ("QORVEN", date(2026, 7, 1), None, 100),
        ("ZELMAK", date(2026, 6, 1), "Banks", None),
    ]
    columns = ("symbol", "valid_from", "sector", "lot_size")
    return [
        dict(zip(columns, revision), instrument_name=revision[0], asset_class="Equity")
        for revision in revisions
    ]


def _random_scheduler_script(rng) -> str:
    def random_job_name() -> str:
        return rng.choice("Jj") + str(rng.randrange(200))

    def random_line() -> str:
        return rng.choice(
            [
                f"insert_job: {random_job_name()}",
                f"  INSERT_JOB\t:{random_job_name()}  job_type: c",
                f"condition: s({random_job_name()}) & S({random_job_name()},12.00) or f({random_job_name()})",
                f"condition: success({random_job_name()}) | s( J1 ) & s(J2) & s(J2)",
                f"/* insert_job: {random_job_name()}\n */",
                'command: ""run "x" /* not closed',
                "command: ",
                "command:",
                'start_times: " 06:00, 07:00 "',
                'start_times: "06:00"',
                f"n_retrys: {rng.choice(['2', '+2', 'two', '2147483648'])}",
                f"Priority : {rng.choice(['1', '4', '9', '1.0'])}",
                "retry2: 4",
                "machine: m1",
            ]
        )

    return "".join(
        random_line() + rng.choice(["\n", "\r\n", "\r"])
        for _ in range(rng.randrange(25))
    ).rstrip("\n")


def _random_manifest(rng) -> str:
    def random_entry() -> str:
        fields = [
            f'"name": "{rng.choice("Jj")}{rng.randrange(50, 70)}"',
            f'"Command": "{rng.choice(["run", " run", ""])}"',
            *rng.sample(
                [
                    '"NAME": null',
                    '"command": "[last]"',
                    '"dependsOn": ["J1", null]',
                    '"DEPENDSON": null',
                    '"maxRetries": 0',
                    '"maxretries": "many"',
                    '"machine": "m1"',
                    '"priority": "High"',
                    '"Priority": '
                    + rng.choice(['"lOW"', '"urgent"', "3", "4", "true"]),
                    '"startTime": ' + rng.choice(['"23:59:59"', '"25:99:00"', "7"]),
                    '"Machine": false',
                    '"labels": {"name": "no"}',
                ],
                3,
            ),
        ]
        return "{" + ", ".join(fields) + "}"

    json_array = (
        "[\n" + ",\n".join(random_entry() for _ in range(rng.randrange(8))) + "]"
    )
    return rng.choice(
        [json_array] * 8
        + [
            json_array[:-1],
            json_array + "]",
            random_entry(),
            f"[{random_entry()}, null]",
            f"[{random_entry()}, 1]",
        ]
    )


def _random_job_catalog(rng) -> list[dict]:
    def random_dependency(job_index: int):
        return rng.choice(
            [f"j{max(job_index - rng.randrange(1, 6), 0)}"] * 10
            + [f"J{job_index + 1}", "GHOST", None]
        )

    return [
        job(
            f"J{n}",
            *(random_dependency(n) for _ in range(rng.randrange(3) if n else 0)),
            machine=rng.choice(["m1", "m1", "M1", None]),
            start_time=rng.choice(["11:45:00", "23:59:59", "24:00:00", "6:00", None]),
            priority=rng.choice(["Low", "Low", "Normal", "High", "Critical", "urgent"]),
            command=rng.choice(["run", None]),
            calendar=CALENDARS[n % len(CALENDARS)],
        )
        for n in range(60)
    ] + [
        job("LOOP", "loop"),
        job("PING", "PONG"),
        job("PONG", "PING", "J3"),
        {**job("IDLE"), "depends_on": None},
    ]


def _random_job_run(rng, run_index: int) -> dict:
    start = rng.choice(TIMESTAMPS[1:]) + timedelta(seconds=rng.choice([0, 30, 60]))
    end = start + timedelta(
        microseconds=rng.choice([0, 1999, 30_000_000, 60_000_000, -1_000_000])
    )
    return {
        "run_id": f"r{rng.randrange(1000)}-{run_index}",
        "job_name": rng.choice(
            ["j0", f"J{rng.randrange(65)}", f"J{rng.randrange(65)}", "J" * 129]
        ),
        "status": rng.choice(
            ["Succeeded", "Succeeded", "Succeeded", "Failed", "Running"]
        ),
        "attempt": rng.choice([0, 1, 1, 2]),
        "started_at": rng.choice([start] * 9 + [None]),
        "completed_at": rng.choice([end] * 9 + [None]),
        "error_message": rng.choice([None, "\U0001d538\n" * 1100]),
    }
