"""Pure-Python reference parser for the landing format, used to verify the Spark jobs."""

import json

from tradelake.schemas import TRADE_FIELDS


def _reject_json_constant(constant):
    raise ValueError(constant)


def parse_line(line: str) -> dict:
    """Parse a landing line into bronze fields. Assumes all trade fields are scalars."""
    try:
        record = json.loads(
            line, parse_int=str, parse_float=str, parse_constant=_reject_json_constant
        )
    except ValueError:
        record = None
    if not isinstance(record, dict):
        return {**dict.fromkeys(TRADE_FIELDS), "corrupt_record": line}
    fields = {name: record.get(name) for name in TRADE_FIELDS}
    string_fields = {
        name: json.dumps(value) if isinstance(value, bool) else value
        for name, value in fields.items()
    }
    return {**string_fields, "corrupt_record": None}


def bronze_rows(landing_lines: list[dict]) -> list[dict]:
    """Return the expected bronze rows for archived landing lines, excluding the ingestion timestamp."""
    return [
        {**parse_line(line["line_text"]), "source_file": line["file_name"]}
        for line in landing_lines
        if line["line_text"].strip()
    ]
