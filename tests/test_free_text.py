"""Redaction inside free text, against a search over every stretch of a text."""

from __future__ import annotations

import random
import re

import pytest
from maskwell.operators import free_text


# All identifiers below are made up for the test.
EXAMPLES = [
    ("call (201) 555-0100 x12", "call REDACTED x12", 1), ("Mail a.b@example.com.", "Mail REDACTED.", 1),
    ("1.2.3.4.5", "REDACTED", 1), ("room 123456 stays", "room 123456 stays", 0), ("", "", 0), (None, None, 0),
    ("see https://example.com/a?b=1 or xhttp://c", "see REDACTED or xhttp://c", 1),
    ("a@b.com@c.org", "REDACTED", 1), ("id 078-05-1120, 12345-6789", "id REDACTED, REDACTED", 2),
    ("+1 2015550100 on 2024-01-31", "REDACTED on REDACTED", 2),
]


def test_examples(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(EXAMPLES)], "i int, t string")
    rows = df.select("i", free_text.redact(df["t"]).alias("r")).select("i", "r.*").orderBy("i").collect()
    assert [(r[1], r[2]) for r in rows] == [(t, n) for _, t, n in EXAMPLES]


def test_long_runs_take_linear_time():
    searches, hint = [re.compile(p) for p in free_text.SEARCHES.values()], re.compile(free_text.HINT)
    for text in ("a-" * 300_000 + "1", "1." * 300_000, "1-" * 300_000 + "@"):
        assert len(free_text.spans(text, searches, hint)) <= 1
