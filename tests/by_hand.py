"""Pure Python reference implementations for validating the Spark text parsing expressions."""

import re
from datetime import datetime
from decimal import Decimal


def wall_clock(text: str | None) -> datetime | None:
    if text is None or not re.fullmatch(
        r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", text, re.ASCII
    ):
        return None
    try:
        return datetime(*map(int, re.findall(r"\d+", text)))
    except ValueError:
        return None


def parse_decimal(text: str | None) -> float | None:
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return float(text) if text and re.fullmatch(pattern, text, re.ASCII) else None


def whole(text: str | None, bits: int) -> int | None:
    if parse_decimal(text) is None:
        return None
    value = Decimal(text)
    in_range = -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
    return int(value) if in_range and value == int(value) else None


def parse_csv_fields(line: str) -> list[str] | None:
    """Parse a CSV line character by character, returning None if its quoting is malformed."""
    fields, state = [""], "start"
    for character in line:
        if state == "quoted":
            state = "closed" if character == '"' else "quoted"
            fields[-1] += character.strip('"')
        elif character == ",":
            fields.append("")
            state = "start"
        elif character == '"' and state != "plain":
            fields[-1] += '"' * (state == "closed")
            state = "quoted"
        elif character == '"' or state == "closed":
            return None
        else:
            fields[-1] += character
            state = "plain"
    return None if state == "quoted" else fields
