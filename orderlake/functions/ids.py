"""Identifier parsing for landed text ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters up to U+0020 (space and control characters) are trimmed around ids.
_BLANKS = "".join(chr(code) for code in range(0x21))
_INTEGER_TEXT = r"^[+-]?[0-9]+$"


def parse_id(text: Column) -> Column:
    """Parse an id landed as text into a bigint.

    After trimming characters up to U+0020 on both ends, the id must be an
    optional sign followed by digits and fit in 64 bits; anything else is null.
    """
    trimmed = F.trim(text, F.lit(_BLANKS))
    return F.when(trimmed.rlike(_INTEGER_TEXT), trimmed.try_cast("bigint"))
