"""Column expressions that split delimited text lines and convert fields strictly.

Everything here is a built-in Spark expression, so it runs inside the JVM and,
except for the per-piece ``transform``, inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed around every field: space and tab.
FIELD_BLANKS = " \t"


def _class_char(ch: str) -> str:
    """``ch`` escaped for use inside a Java regex character class."""
    return "\\" + ch if ch in "\\^-[]&" else ch


def _literal(ch: str) -> str:
    """``ch`` escaped for use as a Java regex literal."""
    return "\\" + ch if ch in "\\^$.|?*+()[]{}" else ch


def field_pattern(separator: str = ";", quote: str = '"') -> str:
    """Regex that, applied to ``separator + line``, captures one field per match.

    A quote switches quoting on or off, and a separator only splits outside quotes.
    ``\\G`` chains each match to the end of the previous one and the possessive
    quantifiers stop backtracking, so a field can never be cut inside quotes and
    the matcher runs in linear time even on long junk lines.
    """
    s, q = _class_char(separator), _class_char(quote)
    return rf"\G{_literal(separator)}((?:[^{s}{q}]|{_literal(quote)}[^{q}]*+{_literal(quote)}?)*+)"


def strip_line(line: Column) -> Column:
    """Drop one leading byte order mark and one trailing carriage return."""
    marked, returned = line.startswith("\ufeff"), line.endswith("\r")
    inner = line.substr(F.lit(1) + marked.cast("int"), F.length(line) - marked.cast("int") - returned.cast("int"))
    return F.when(marked | returned, inner).otherwise(line)


def is_blank(line: Column) -> Column:
    """True for a line that is empty or holds only spaces and tabs."""
    return F.trim(line, F.lit(FIELD_BLANKS)) == F.lit("")


def _unquote(trimmed: Column, quote: str) -> Column:
    quoted = (F.length(trimmed) >= 2) & trimmed.startswith(quote) & trimmed.endswith(quote)
    inner = F.replace(trimmed.substr(F.lit(2), F.length(trimmed) - 2), F.lit(quote * 2), F.lit(quote))
    return F.when(quoted, F.trim(inner, F.lit(FIELD_BLANKS))).otherwise(trimmed)


def split_fields(line: Column, separator: str = ";", quote: str = '"') -> Column:
    """ARRAY<STRING> of the line's fields.

    Each piece is trimmed of spaces and tabs; a piece wrapped in quotes loses them,
    reads a doubled quote as one quote and is trimmed again; an empty piece is NULL.
    The steps are separate array transforms so no piece is trimmed twice.
    """
    plain = F.split(line, F.lit(_literal(separator)), -1)
    quoted = F.regexp_extract_all(
        F.concat(F.lit(separator), line), F.lit(field_pattern(separator, quote)), F.lit(1)
    )
    # Most lines hold no quote at all: a plain split gives the same pieces.
    unquoted = F.transform(plain, lambda p: F.nullif(F.trim(p, F.lit(FIELD_BLANKS)), F.lit("")))
    trimmed = F.transform(quoted, lambda p: F.trim(p, F.lit(FIELD_BLANKS)))
    values = F.transform(trimmed, lambda t: _unquote(t, quote))
    requoted = F.transform(values, lambda v: F.nullif(v, F.lit("")))
    return F.when(F.instr(line, quote) == 0, unquoted).otherwise(requoted)


def to_long_strict(text: Column, max_digits: int = 18) -> Column:
    """BIGINT when ``text`` is 1 to ``max_digits`` ASCII digits, else NULL."""
    return F.when(text.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), text.try_cast("bigint"))


def to_int_strict(text: Column, max_digits: int = 9) -> Column:
    """INT when ``text`` is 1 to ``max_digits`` ASCII digits, else NULL."""
    return F.when(text.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), text.try_cast("int"))


def to_date_strict(text: Column) -> Column:
    """DATE when ``text`` is exactly ``yyyy-MM-dd`` and a real calendar date, else NULL.

    There is no year zero in the calendar, so ``0000-..`` is rejected as well.
    """
    shaped = text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & (F.substring(text, 1, 4) != "0000")
    return F.when(shaped, text.try_cast("date"))
