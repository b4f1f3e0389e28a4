"""Column expressions shared by the jobs.  All stay inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_double(c: str | Column) -> Column:
    """A double with NaN turned into NULL.

    Exported numbers use NaN for "missing"; Spark counts NaN as a value and
    it poisons sums and means, so every measure goes through this first.
    """
    c = col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def is_missing(c: str | Column) -> Column:
    """True for NULL and for NaN."""
    c = col(c)
    return c.isNull() | F.isnan(c)


def full_name(first: str | Column, last: str | Column) -> Column:
    """First name, a space, last name; a NULL part is skipped, not fatal.

    ``concat_ws`` skips NULL arguments, so a missing surname gives the first
    name followed by one space, as string concatenation does in SQL reports.
    """
    return F.concat_ws("", col(first), F.lit(" "), col(last))


def contains_any_lower(c: str | Column, terms: list[str] | tuple[str, ...]) -> Column:
    """Case-insensitive substring match on any of ``terms``; NULL never matches."""
    lowered = F.lower(col(c))
    cond = F.lit(False)
    for term in terms:
        cond = cond | lowered.contains(term.lower())
    return F.coalesce(cond, F.lit(False))



def guarded_ratio(a: str | Column, b: str | Column) -> Column:
    """a / (a + b) when the sum is positive, else 0.0 (NULL inputs give 0.0)."""
    a, b = col(a), col(b)
    total = a + b
    return F.when(total > 0, a.cast("double") / total).otherwise(F.lit(0.0))
