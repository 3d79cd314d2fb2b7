"""Column expressions: every rule here compiles to built-in Spark functions."""

from orderlake.functions.calendar import (
    day_abbrev, hour_boundaries_between, is_weekend_day, seconds_between, week_start,
)
from orderlake.functions.ids import parse_id
from orderlake.functions.money import amount, to_cents, round_half_up
from orderlake.functions.status import is_valid_status, normalize_status

__all__ = [
    "amount", "day_abbrev", "hour_boundaries_between", "is_valid_status", "is_weekend_day",
    "normalize_status", "parse_id", "round_half_up", "seconds_between", "to_cents", "week_start",
]
