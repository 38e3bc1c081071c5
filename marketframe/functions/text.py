"""Parsing and escaping helpers for quote lines and file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters allowed in a decimal number: ASCII digits, signs, decimal point, exponent and surrounding spaces.
DECIMAL_CHARACTERS = r"\A[0-9+\-.eE ]*+\z"

FIELD_ESCAPES = {",": "2C", "\n": "0A", "\r": "0D"}


def split_fields(line_column: str) -> Column:
    """Split a line on commas after stripping trailing commas. CSV quoting is not interpreted."""
    return F.expr(f"split(trim(TRAILING ',' FROM coalesce({line_column}, '')), ',')")


def first_field(line_column: str) -> Column:
    """Return a line's first field without splitting the rest."""
    return F.substring_index(line_column, ",", 1)


def decimal_number(text: Column) -> Column:
    """Parse ``text`` as a double, or return null. Stricter than a cast, which also accepts ``NaN``, ``1d`` and hex."""
    return F.when(text.rlike(DECIMAL_CHARACTERS), text.try_cast("double"))


def percent_decode(text: Column) -> Column:
    """Decode percent-encoded text, leaving plus signs and invalid encodings like ``50%.csv`` unchanged."""
    decoded = F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    return F.coalesce(F.when(text.contains("%"), decoded), text)


def escape_field(text: Column) -> Column:
    """Percent-encode delimiters (commas and line breaks) and percent signs that would be read as an escape sequence."""
    text = F.regexp_replace(
        text, f"%(?={'|'.join([*FIELD_ESCAPES.values(), '25'])})", "%25"
    )
    for character, code in FIELD_ESCAPES.items():
        text = F.replace(text, F.lit(character), F.lit(f"%{code}"))
    return text


def unescape_field(text: Column) -> Column:
    """Decode a field encoded by ``escape_field``."""
    for character, code in [*FIELD_ESCAPES.items(), ("%", "25")]:
        text = F.replace(text, F.lit(f"%{code}"), F.lit(character))
    return text
