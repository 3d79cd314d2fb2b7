"""Status normalisation and validity."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.schemas import STATUS_ALIASES, STATUSES


def normalize_status(status: Column, aliases: Mapping[str, str] = STATUS_ALIASES) -> Column:
    """Trim U+0020 spaces only, lowercase by Unicode rules, then map aliases.

    Tabs and no-break spaces stay, so such padding keeps a status invalid.
    Normalising a normalised value changes nothing.
    """
    lowered = F.lower(F.trim(status))
    out = None
    for spelling, target in aliases.items():
        out = (F.when(lowered == spelling, F.lit(target)) if out is None
               else out.when(lowered == spelling, F.lit(target)))
    return lowered if out is None else out.otherwise(lowered)


def is_valid_status(normalized: Column) -> Column:
    """True for one of the five statuses; false for anything else, null included."""
    return F.coalesce(normalized.isin(*STATUSES), F.lit(False))
