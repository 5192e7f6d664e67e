"""Text expressions with the null handling letters need.

Letters print a missing value as nothing at all, never as ``null`` and never
by dropping the whole sentence.  Spark's ``concat`` returns NULL as soon as one
part is NULL, ``concat_ws(" ", ...)`` drops the separator next to a NULL part and
``format_string`` prints ``null``; ``concat_ws("", ...)`` with explicit
separator literals gives the wanted result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_text(c: ColumnOrName) -> Column:
    """A value as letter text: strings unchanged, integers as plain digits,
    dates as YYYY-MM-DD, NULL stays NULL."""
    return _col(c).cast(T.StringType())


def concat_blank_nulls(*parts: ColumnOrName) -> Column:
    """Concatenate, reading NULL parts as empty text; never returns NULL."""
    return F.concat_ws("", *[as_text(p) for p in parts])


def optional_clause(prefix: str, value: ColumnOrName) -> Column:
    """``prefix`` followed by the value when the value is not NULL, else empty.
    A zero is a value and is printed."""
    v = _col(value)
    return F.when(v.isNotNull(), F.concat(F.lit(prefix), as_text(v))).otherwise(F.lit(""))


def vehicle_label(year: ColumnOrName = "Year", make: ColumnOrName = "Make",
                  model: ColumnOrName = "Model") -> Column:
    """Year, make and model separated by single spaces; both spaces are always
    present and a missing part prints as empty (a claim with no vehicle gets two
    spaces)."""
    return concat_blank_nulls(year, F.lit(" "), make, F.lit(" "), model)


def lenient_key(c: ColumnOrName) -> Column:
    """Comparison key that ignores letter case and trailing spaces.

    This is how a case-insensitive database collation with trailing-blank
    padding compares codes and keys.  Leading spaces still count."""
    return F.lower(F.rtrim(_col(c)))


def comparable(c: ColumnOrName) -> Column:
    """The value without outer white space and in lower case, in any script; NULL for a blank one."""
    trimmed = F.regexp_replace(_col(c), r"(?U)^\s+|(?<!\s)\s+\z", "")
    return F.nullif(F.lower(trimmed), F.lit(""))


def blank(c: ColumnOrName) -> Column:
    """True when the value is NULL or consists only of white space, in any script."""
    v = _col(c)
    return v.isNull() | v.rlike(r"(?U)^\s*\z")
