"""Column expressions for turning raw text cells into typed values.

All of them are built-in Spark expressions (regex tests and ``try_cast``),
so they stay inside whole-stage code generation and never raise under ANSI
mode: an invalid cell becomes NULL and a separate ``*_valid`` test says why.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns a text cell must match to be accepted as a typed value.  They end in \z,
# as $ would also accept a line end after the value.
INTEGER_PATTERN = r"\A-?[0-9]+\z"          # optional minus sign, ASCII digits
DIGITS_PATTERN = r"\A[0-9]+\z"             # ASCII digits only (an unsigned integer)
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"   # yyyy-MM-dd, from year 1
DECIMAL_2_PATTERN = r"\A-?[0-9]+(\.[0-9]{1,2})?\z"  # up to two decimals
NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"         # any number of decimals

# Characters trimmed from both ends of a printed cell.
PAD_PATTERN = r"\A[ \t]+|[ \t]+\z"


def with_computed(df, name: str, expr: Column):
    """Add column ``name`` = ``expr``, evaluated once per row.

    Many typed cells are derived from one split of the line.  Left as a
    plain projection, the optimizer inlines the split into every use (and
    into pushed-down filters), re-splitting the line dozens of times per
    row.  Producing it from a one-element ``explode`` makes it a generated
    column that later expressions reference instead of recompute.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_pad(cell) -> Column:
    """Remove spaces and tabs from both ends (``trim`` alone keeps tabs)."""
    return F.regexp_replace(_col(cell), PAD_PATTERN, "")


def blank_to_null(cell) -> Column:
    """An empty cell means NULL."""
    return F.nullif(_col(cell), F.lit(""))


def split_cells(line, sep: str) -> Column:
    """Split a line on a literal separator, keeping empty and trailing cells."""
    import re

    return F.split(_col(line), re.escape(sep), -1)


def split_trim(line, sep: str) -> Column:
    """Split a line into cells, each stripped of spaces and tabs, blanks as NULL."""
    return F.transform(split_cells(line, sep), lambda c: blank_to_null(strip_pad(c)))


def classify_cell(cell) -> Column:
    """Label a cell 'null', 'integer' (ASCII digits only) or 'text'.

    Signed and decimal numbers are text, as in the printout loader this
    mirrors.
    """
    c = _col(cell)
    return (F.when(c.isNull(), F.lit("null"))
            .when(c.rlike(DIGITS_PATTERN), F.lit("integer"))
            .otherwise(F.lit("text")))


def long_value(cell) -> Column:
    """BIGINT from an optional '-' and ASCII digits that fit; else NULL."""
    c = _col(cell)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def int_value(cell) -> Column:
    """INT from an optional '-' and ASCII digits that fit; else NULL."""
    c = _col(cell)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def date_value(cell) -> Column:
    """DATE from an existing yyyy-MM-dd day; else NULL."""
    c = _col(cell)
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def decimal_value(cell, precision: int, scale: int = 2) -> Column:
    """DECIMAL(p,s) from an optional '-', digits and up to ``scale`` decimals that fit."""
    c = _col(cell)
    pattern = r"\A-?[0-9]+(\.[0-9]{1,%d})?\z" % scale
    return F.when(c.rlike(pattern), c.try_cast(f"decimal({precision},{scale})"))


def invalid(cell, typed: Column) -> Column:
    """True when a non-blank cell failed to convert."""
    return _col(cell).isNotNull() & typed.isNull()


def cast_text(cell, type_name: str, strict: bool = False) -> Column:
    """Convert text to ``type_name``: raise on bad input when strict, else NULL."""
    c = _col(cell)
    return c.cast(type_name) if strict else c.try_cast(type_name)


def exceeds_varchar(cell, n: int) -> Column:
    """True when text is longer than VARCHAR(n) allows."""
    return F.char_length(_col(cell)) > n


def exceeds_decimal(cell, precision: int, scale: int) -> Column:
    """True when a numeric-looking cell does not fit DECIMAL(precision, scale).

    It violates when it has more than ``scale`` decimals or more integer
    digits (leading zeros aside) than ``precision - scale`` allows.
    """
    c = _col(cell)
    unsigned = F.regexp_replace(c, r"^-", "")
    int_part = F.regexp_replace(F.split(unsigned, r"\.", 2).getItem(0), r"^0+", "")
    frac_part = F.coalesce(F.try_element_at(F.split(unsigned, r"\.", 2), F.lit(2)), F.lit(""))
    return c.rlike(NUMBER_PATTERN) & (
        (F.char_length(frac_part) > scale) | (F.char_length(int_part) > precision - scale)
    )
