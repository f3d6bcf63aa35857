"""Numeric and date/time column helpers."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR


def percent(part: Column | str, total: Column | str) -> Column:
    """Return 100 * part / total without rounding, or null if the total is 0."""
    return F.try_divide(F.try_multiply(F.lit(100.0), part), total)


def lookup(key: Column | str, mapping: Mapping[str, object]) -> Column:
    """Look up a key in a small literal map, returning null if it is missing."""
    entries = [F.lit(item) for pair in mapping.items() for item in pair]
    return F.try_element_at(F.create_map(*entries), key)


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal of any length as one expression that the optimiser constant-folds."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def _floor_micros(timestamp: Column | str, interval_micros: int) -> Column:
    micros = F.unix_micros(timestamp)
    return micros - F.pmod(micros, interval_micros)


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour, regardless of the session time zone."""
    return F.timestamp_micros(_floor_micros(timestamp, _MICROS_PER_HOUR))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    days = _floor_micros(timestamp, _MICROS_PER_DAY) / _MICROS_PER_DAY
    return F.date_from_unix_date(days.cast("int"))
