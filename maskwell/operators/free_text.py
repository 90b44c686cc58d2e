"""Redaction of identifiers inside free text, which masking by column leaves in the clear.

An identifier is a stretch of text that a value pattern accepts whole, with no white space at
its ends and neither end inside a run of letters and digits.  Identifiers may overlap; each
unbroken run of their characters becomes one placeholder.

Built-in functions can't report where overlapping matches lie, so the search is a small
Arrow-batched Python function.  Each search looks at a character a bounded number of times,
whatever the text holds.
"""

from __future__ import annotations

import re
from types import MappingProxyType

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from maskwell.functions import rules

EDGE = r"(?:(?<![^\W_])|(?![^\W_]))"  # not between two letters or digits
SHORT = ("SSN", "Phone/Fax", "Date", "ZIP", "IP Address")  # patterns of bounded length
# Where identifiers of each category lie: from the start of a match to the end of its last group.
SEARCHES = MappingProxyType({
    # a lookahead takes no text, so the next search may start inside this identifier
    **{c: rf"(?=[\d(+]){EDGE}(?=({rules.VALUE_PATTERNS[c].removeprefix('(?U)^').removesuffix('$')}){EDGE})"
       for c in SHORT},
    # only the longest name before an @ is tried; it may itself end an earlier address
    "Email": rf"(?<![\w._%+\-])[\w._%+\-]++@(?=([\w.\-]+\.[a-zA-Z]{{2,}}){EDGE})",
    "URL": rf"{EDGE}(https?://\S+)",
})
HINT = r"\d|@|://"  # every identifier has one of these


def spans(text: str, searches: list[re.Pattern], hint: re.Pattern) -> list[list[int]]:
    """Start and end of each unbroken run of identifiers, in order."""
    if not hint.search(text):
        return []
    out: list[list[int]] = []
    for start, end in sorted((m.start(), m.end(1)) for s in searches for m in s.finditer(text)):
        if out and start <= out[-1][1]:
            out[-1][1] = max(end, out[-1][1])
        else:
            out.append([start, end])
    return out


def redact(text: Column, placeholder: str = rules.REDACTED) -> Column:
    """``redacted_text`` and ``n_redacted``, the number of placeholders, as a struct.

    Null stays null, with 0 placeholders."""
    patterns, hinted = list(SEARCHES.values()), HINT

    def work(texts: pd.Series) -> pd.DataFrame:
        searches, hint = [re.compile(p) for p in patterns], re.compile(hinted)
        found = []
        for value in texts:
            if value is None:
                found.append((None, 0))
                continue
            parts, at, runs = [], 0, spans(value, searches, hint)
            for start, end in runs:
                parts += [value[at:start], placeholder]
                at = end
            found.append(("".join([*parts, value[at:]]), len(runs)))
        return pd.DataFrame(found, columns=["redacted_text", "n_redacted"])

    return F.pandas_udf(work, "redacted_text string, n_redacted int")(text)
