"""Find people who are in two registers, by names, birth dates and numbers that may have changed.

Only pairs that agree in something telling are compared: in the SSN, or in the birth date and one
other field.  How much each agreement says is learned without examples: the pairs are a mix of
two classes, matches and others, whose agreement rates are fitted by expectation-maximisation.
The fit needs only the number of pairs with each pattern of agreements, never the pairs."""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maskwell.functions.text import strip
from maskwell.session import written

FIELDS = ("ssn", "dob", "first_name", "last_name", "phone", "zip")
# Pairs that agree in one of these sets of fields are compared.
BLOCKS = (("ssn",), ("dob", "first_name"), ("dob", "last_name"), ("dob", "phone"), ("dob", "zip"))


def comparable(people: DataFrame, key: str, dob: Column) -> DataFrame:
    """``key`` and the fields in one spelling; null, blank and unfit values are null."""
    filled = lambda c: F.when(c != "", c)
    digits = lambda c: F.regexp_replace(c, "[^0-9]", "")
    return people.select(
        key, F.when(digits(F.col("ssn")).rlike("^(?!0{9})[0-9]{9}$"), digits(F.col("ssn"))).alias("ssn"), dob.alias("dob"),
        *[filled(F.lower(strip(F.col(c)))).alias(c) for c in ("first_name", "last_name")],
        filled(F.regexp_extract(digits(F.col("phone")), "^1?([0-9]{10})", 1)).alias("phone"),
        filled(F.substring(strip(F.col("zip")), 1, 5)).alias("zip"))


def candidates(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """The pairs to compare: both keys and ``pattern``, with a 1 for each field that agrees, a 0
    where it differs and a - where it is missing.

    A pair comes from the first set of fields in which it agrees, so it comes once."""
    a = left.select(left_key, *[F.col(f).alias(f"a_{f}") for f in FIELDS])
    b = right.select(right_key, *[F.col(f).alias(f"b_{f}") for f in FIELDS])
    equal = {f: F.col(f"a_{f}") == F.col(f"b_{f}") for f in FIELDS}
    agrees = [reduce(and_, [equal[f] for f in block]) for block in BLOCKS]
    before = lambda i: reduce(or_, [F.coalesce(x, F.lit(False)) for x in agrees[:i]], F.lit(False))
    pattern = F.concat(*[F.when(equal[f], "1").when(~equal[f], "0").otherwise("-") for f in FIELDS])
    return reduce(DataFrame.union, [
        a.join(b, agrees[i] & ~before(i)).select(left_key, right_key, pattern.alias("pattern")) for i in range(len(BLOCKS))])


def match_probabilities(counts: dict[str, int], least_move: float = 1e-9) -> dict[str, float]:
    """The probability of a match for each pattern of agreements, from how often each occurs.

    Agreements are independent within a class; a missing field says nothing."""
    if not counts:
        return {}
    patterns = sorted(counts)
    n = np.array([counts[p] for p in patterns], float)
    agree, differ = (np.array([[c == x for c in p] for p in patterns], float) for x in "10")
    share, rates = 0.5, np.array([[0.9], [0.1]]) * np.ones(len(FIELDS))  # of matches, of others

    def matches() -> np.ndarray:
        likely = [np.prod(np.where(agree > 0, r, 1) * np.where(differ > 0, 1 - r, 1), 1) for r in rates]
        both = share * likely[0] + (1 - share) * likely[1]
        return np.divide(share * likely[0], both, out=np.full(len(n), share), where=both > 0)

    while True:
        match = matches()
        weights = np.array([n * match, n * (1 - match)])
        seen = weights @ (agree + differ)
        now = np.divide(weights @ agree, seen, out=rates.copy(), where=seen > 0)
        moved = max(np.abs(now - rates).max(), abs((now_share := weights[0].sum() / n.sum()) - share))
        share, rates = now_share, now
        if moved < least_move:
            break
    return dict(zip(patterns, matches().tolist()))


def link(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """``left_key, right_key, match_probability`` for every pair that is compared.

    Both tables come from ``comparable``.  Only one number for each pattern, of which there are
    3^6 at most, reaches the driver."""
    pairs = written(candidates(left, right, left_key, right_key), "person_pairs")
    counts = {r["pattern"]: r["count"] for r in pairs.groupBy("pattern").count().collect()}
    learned = [(p, round(x, 4)) for p, x in match_probabilities(counts).items()]
    learned = pairs.sparkSession.createDataFrame(learned, "pattern string, match_probability double")
    return pairs.join(F.broadcast(learned), "pattern").select(left_key, right_key, "match_probability")
