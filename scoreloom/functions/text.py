"""Column expressions for parsing and cleaning strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def clean_text(col: Column) -> Column:
    """Replace each NUL with a space, then strip trailing whitespace."""
    return F.rtrim(F.replace(col, F.lit("\0"), F.lit(" ")), F.lit(WHITE_SPACE))


def parse_strict_date(col: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format. Return null for malformed or invalid dates."""
    return F.when(
        col.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), col.try_cast("date")
    )


def parse_strict_integer(col: Column, min_digits: int, max_digits: int) -> Column:
    """Parse a string of `min_digits` to `max_digits` ASCII digits as an integer. Return null for any other input."""
    return F.when(
        col.rlike(rf"\A[0-9]{{{min_digits},{max_digits}}}\z"), col.try_cast("int")
    )


def format_year_month(col: Column) -> Column:
    """Format a date or a timestamp without time zone as yyyy-MM, regardless of the session time zone."""
    return F.substring(col.cast("date").cast("string"), 1, 7)


def get_matching_names(conditions: dict[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )


def coalesce_to_empty_array(col: Column) -> Column:
    """Replace a null string array with an empty array."""
    return F.coalesce(col, F.array().cast("array<string>"))
