"""Strict date parsing for declared ``DATE`` columns.

Accepted texts, after trimming spaces: ``yyyy-mm-dd``, ``mm/dd/yyyy``,
``mm-dd-yyyy`` (one-digit month or day allowed where a separator follows) or
``yyyymmdd``, optionally followed by `` 00:00:00``; the day must exist in the
calendar.  Everything is a built-in expression; invalid text gives null, never
an error, so the check runs under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted layouts: (regex with year, month and day groups, group numbers).
_TIME = r"(?: +00:00:00)?"
DATE_LAYOUTS = (
    (rf"^([0-9]{{4}})-([0-9]{{1,2}})-([0-9]{{1,2}}){_TIME}$", (1, 2, 3)),
    (rf"^([0-9]{{1,2}})/([0-9]{{1,2}})/([0-9]{{4}}){_TIME}$", (3, 1, 2)),
    (rf"^([0-9]{{1,2}})-([0-9]{{1,2}})-([0-9]{{4}}){_TIME}$", (3, 1, 2)),
    (rf"^([0-9]{{4}})([0-9]{{2}})([0-9]{{2}}){_TIME}$", (1, 2, 3)),
)


# Canonical form every accepted layout is rewritten to before the strict parse.
CANONICAL_FORMAT = "yyyy-M-d"


def canonical(text: Column) -> Column:
    """``yyyy-m-d`` text of the first layout the trimmed text matches, else null."""
    t = F.trim(text)
    return F.coalesce(*[F.when(t.rlike(rx), F.regexp_replace(t, rx, f"${y}-${m}-${d}"))
                        for rx, (y, m, d) in DATE_LAYOUTS])


def parse_date(text: Column) -> Column:
    """The calendar date written in ``text``, or null when it is not one.

    Each layout is tested once, the matching one rewrites the text to one
    canonical layout, and that is parsed strictly, so a day that does not
    exist in its month gives null; year 0 is not a year."""
    c = canonical(text)
    return F.when(~c.startswith("0000"), F.try_to_date(c, CANONICAL_FORMAT))


def is_bad_date(text: Column) -> Column:
    """True for a non-null text that is not a valid date."""
    return text.isNotNull() & parse_date(text).isNull()
