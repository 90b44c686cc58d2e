"""Column masks.  Each function maps a text ``Column`` to a masked text
``Column`` and keeps nulls null; all are built-in expressions, so they stay
inside whole-stage code generation.

The first group (``mask_ssn`` .. ``full_token``) works on a value that was
already stripped by :func:`maskwell.functions.text.strip`; the caller guards
missing cells.  The second group (``key_token`` .. ``year_month``) implements
the analytics views, which read typed columns and never strip.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from maskwell.functions import rules
from maskwell.functions.text import ascii_digits


def _last_four_digits(v: Column, prefix: str, fallback: str) -> Column:
    digits = ascii_digits(v)
    return F.when(F.length(digits) >= 4, F.concat(F.lit(prefix), F.right(digits, F.lit(4)))) \
        .otherwise(F.lit(fallback))


def mask_ssn(v: Column) -> Column:
    """``XXX-XX-`` and the last four ASCII digits, or ``XXX-XX-XXXX`` with fewer."""
    return _last_four_digits(v, rules.SSN_PREFIX, rules.SSN_FALLBACK)


def mask_phone(v: Column) -> Column:
    """``###-###-`` and the last four ASCII digits, or ``###-###-####`` with fewer."""
    return _last_four_digits(v, rules.PHONE_PREFIX, rules.PHONE_FALLBACK)


def date_to_year(v: Column, fallback: str) -> Column:
    """The first ``19dd`` or ``20dd`` anywhere in the text, else ``fallback``."""
    return F.coalesce(F.regexp_substr(v, F.lit(rules.YEAR_PATTERN)), F.lit(fallback))


def name_initial(v: Column) -> Column:
    """Upper-cased first character and ``***``; a blank value gives ``***``."""
    return F.concat(F.upper(F.substring(v, 1, 1)), F.lit(rules.NAME_SUFFIX))


def zip_prefix(v: Column) -> Column:
    """The first three characters."""
    return F.substring(v, 1, rules.ZIP_KEEP)


def full_token(v: Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 text."""
    return F.sha2(v, 256)


def short_token(v: Column) -> Column:
    """The first eight hex characters of :func:`full_token`."""
    return F.substring(F.sha2(v, 256), 1, rules.SHORT_TOKEN_CHARS)


# ---- analytics view masks -------------------------------------------------

DIGESTS = ("sha256", "md5")


def key_token(key: Column, digest: str = "sha256") -> Column:
    """Token of an integer key: hex digest of its decimal text; null stays null."""
    text = key.cast("string")
    if digest == "sha256":
        return F.sha2(text, 256)
    if digest == "md5":
        return F.md5(text)
    raise ValueError(f"unknown digest {digest!r}; expected one of {DIGESTS}")


def prefix_mask(v: Column, keep: int, suffix: str = rules.NAME_SUFFIX) -> Column:
    """The first ``keep`` characters followed by ``suffix``; null stays null."""
    return F.concat(F.substring(v, 1, keep), F.lit(suffix))


def suffix_mask(v: Column, prefix: str) -> Column:
    """``prefix`` and the last four characters; a null value gives the bare prefix."""
    return F.concat_ws("", F.lit(prefix), F.right(v, F.lit(4)))


def extract_year(d: Column) -> Column:
    """Calendar year of a date."""
    return F.year(d)


def year_month(d: Column) -> Column:
    """``yyyy-MM`` of a date."""
    return F.date_format(d, "yyyy-MM")
