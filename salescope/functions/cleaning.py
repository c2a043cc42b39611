"""Text cleaning and code lookups for the worker export and the sales sheets.

Everything here is a built-in Spark expression, so it runs inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.isspace() treats as white space: ASCII controls
# \t \n \v \f \r, the separators \x1c-\x1f, space, NEL, no-break space, and the
# Unicode spaces U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0"
    "\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Department codes of the worker export; only this spelling of sewing is mapped.
DEPARTMENT_CODES = {"finishing": 1, "sweing": 2}

# Weekday codes of the worker export, Sunday first.
DAY_CODES = {
    "sunday": 1,
    "monday": 2,
    "tuesday": 3,
    "wednesday": 4,
    "thursday": 5,
    "friday": 6,
    "saturday": 7,
}


def strip_whitespace(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (plain ``trim`` removes only spaces)."""
    return F.btrim(col, F.lit(WHITESPACE))


def clean_department(col: Column) -> Column:
    """Lower-case, then strip surrounding white space."""
    return strip_whitespace(F.lower(col))


def clean_day(col: Column) -> Column:
    """Lower-case only; a padded weekday stays unmapped."""
    return F.lower(col)


def lookup_code(col: Column, mapping: dict[str, int]) -> Column:
    """Integer code of ``col`` in ``mapping``; null for any other value."""
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.try_element_at(F.create_map(*pairs), col).cast("int")


def department_code(col: Column, mapping: dict[str, int] | None = None) -> Column:
    """Code of a cleaned department: finishing 1, sweing 2, otherwise null."""
    return lookup_code(clean_department(col), mapping or DEPARTMENT_CODES)


def day_code(col: Column) -> Column:
    """Code of a weekday: sunday 1 ... saturday 7, otherwise null."""
    return lookup_code(clean_day(col), DAY_CODES)


def nan_to_null(col: Column) -> Column:
    """NaN counts as missing, like null."""
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


def lower_trim(col: Column) -> Column:
    """Lower-case and strip, for grouping free-text labels such as a customer segment."""
    return strip_whitespace(F.lower(col))
