"""Column expressions for delimited text lines.

Partner files are split the way a JVM ``String.split`` without a limit splits
them: empty fields at the end of a line are discarded before the width check,
empty fields inside the line stay as empty strings, and quotes are ordinary
characters.  Everything here is a built-in Spark expression, so parsing stays
inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters U+0000 to U+0020: what a JVM String.trim() strips from both ends.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_trailing_empty_fields(line: Column | str, separator: str) -> Column:
    """The line without the separators that only delimit empty trailing fields."""
    return F.rtrim(F.coalesce(_col(line), F.lit("")), F.lit(separator))


def split_fields(line: Column | str, separator: str) -> Column:
    """Fields of ``line`` split on the literal ``separator``, trailing empties dropped.

    A line with no content left (empty, or only separators) gives an empty array.
    """
    kept = strip_trailing_empty_fields(line, separator)
    return F.when(kept == "", F.array().cast("array<string>")).otherwise(
        F.split(kept, re.escape(separator))
    )


def field_count(fields: Column | str) -> Column:
    """Number of fields in a split field array."""
    return F.size(_col(fields))


def field(fields: Column | str, position: int) -> Column:
    """Field at a zero-based position, or null when the line is narrower."""
    return F.get(_col(fields), position)


def jvm_trim(value: Column | str) -> Column:
    """Remove every leading and trailing character from U+0000 to U+0020."""
    return F.btrim(_col(value), F.lit(CONTROL_AND_SPACE))


def block_key(city: Column | str, state: Column | str) -> Column:
    """Matching block of a venue: lower-cased city, one space, lower-cased state.

    Nothing else is normalized.  A null city or state gives a null key, which
    joins with nothing.
    """
    return F.concat(F.lower(_col(city)), F.lit(" "), F.lower(_col(state)))


def strict_int(value: Column | str) -> Column:
    """A base-10 32-bit integer written as an optional sign and digits.

    Surrounding characters up to U+0020 are ignored; anything else (``n/a``,
    ``12.0``, empty text, values beyond 32 bits) gives null.
    """
    trimmed = jvm_trim(value)
    return F.when(trimmed.rlike(r"\A[+-]?[0-9]+\z"), trimmed.try_cast("int"))
