"""Policies: which rule each flagged column receives, and the projection that
applies them.

A policy is resolved once from a column profile.  Each flagged column takes
the first matching row of this table (``rule_order``):

====  ===============================================  ==============  ============
row   the column's categories / confidence             generalize      full
====  ===============================================  ==============  ============
1     SSN                                              mask_ssn        mask_ssn
2     Phone/Fax                                        mask_phone      mask_phone
3     Date                                             date_to_year    date_to_year
4     Name                                             name_initial    redact
5     ZIP                                              zip_prefix      zip_prefix
6     Geographic                                       redact or keep  redact
7     Unique ID, Health Plan ID, Medical Record #,     short_token     full_token
      Account Number
8     any other, High                                  unchanged       redact
9     any other, Medium                                unchanged       unchanged
====  ===============================================  ==============  ============

Under generalize, row 6 redacts a column whose name holds ``addr`` or
``street``, keeps (stripped) a column whose name holds a city word, and
redacts the rest.

Two further modes replace every rule: ``mask`` hides values behind
type-keeping placeholders and ``hash`` replaces every flagged value by its
SHA-256.

Applying a policy is one ``select``: each column becomes a ``CASE`` over its
own rule, so the projection needs no shuffle and stays in generated code.  When
the policy itself is data (one per uploaded file), :func:`apply_rule_column`
picks the rule per row instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maskwell.functions import masks, rules
from maskwell.functions.text import as_text, is_missing, named, strip

POLICY_MODES = ("generalize", "full", "mask", "hash")

# Rule names per mode for rows 1..9 of the rule table; row 6 under
# generalize is resolved from the column name.
RULE_NAMES = {
    "generalize": ("mask_ssn", "mask_phone", "date_to_year", "name_initial", "zip_prefix",
                   None, "short_token", "unchanged", "unchanged"),
    "full": ("mask_ssn", "mask_phone", "date_to_year", "redact", "zip_prefix",
             "redact", "full_token", "redact", "unchanged"),
    "mask": ("mask_ssn", "mask_phone", "placeholder_date", "placeholder_name",
             "placeholder_zip", "placeholder_location", "placeholder_id", "placeholder_masked",
             "unchanged"),
}

# Placeholder texts of the mask mode.
MASK_PLACEHOLDERS = {
    "placeholder_date": "1900-01-01",
    "placeholder_name": "X***",
    "placeholder_zip": "XXX##",
    "placeholder_location": "[LOCATION]",
    "placeholder_id": "[ID]",
    "placeholder_masked": "[MASKED]",
}


def _contains_any(words: Sequence[str], name: Column) -> Column:
    low = F.lower(name)
    out = F.lit(False)
    for w in words:
        out = out | low.contains(F.lit(w))
    return out


def rule_order(phi_types: Column, confidence: Column) -> Column:
    """The first row (1..9) of the rule table that matches."""
    def has(cat: str) -> Column:
        return F.array_contains(phi_types, F.lit(cat))

    ids = F.array(*[F.lit(c) for c in rules.ID_CATEGORIES])
    return (F.when(has("SSN"), 1).when(has("Phone/Fax"), 2).when(has("Date"), 3)
            .when(has("Name"), 4).when(has("ZIP"), 5).when(has("Geographic"), 6)
            .when(F.arrays_overlap(phi_types, ids), 7)
            .when(confidence == F.lit("High"), 8).otherwise(9))


def rule_name(mode: str, order: Column, column_name: Column) -> Column:
    """The rule a mode applies for a rule-table row."""
    if mode == "hash":
        return F.lit("full_token")
    names = RULE_NAMES[mode]
    expr = None
    for i, name in enumerate(names, start=1):
        if name is None:
            value = (F.when(_contains_any(rules.STREET_WORDS, column_name), F.lit("redact"))
                     .when(_contains_any(rules.CITY_WORDS, column_name), F.lit("keep"))
                     .otherwise(F.lit("redact")))
        else:
            value = F.lit(name)
        expr = F.when(order == i, value) if expr is None else expr.when(order == i, value)
    return expr


def resolve(prof: DataFrame, modes: Sequence[str] = ("generalize", "full"),
            keys: Sequence[str] = ("table_name",)) -> DataFrame:
    """Policy rows ``(keys.., column_name, mode, rule_order, rule)`` for every
    flagged column of a profile and every mode."""
    for m in modes:
        if m not in POLICY_MODES:
            raise ValueError(f"unknown mode {m!r}; expected one of {POLICY_MODES}")
    flagged = prof.where("flagged").select(*keys, "ordinal", "column_name", "phi_types", "confidence")
    order = rule_order(F.col("phi_types"), F.col("confidence"))
    parts = [flagged.select(*keys, "ordinal", "column_name", F.lit(m).alias("mode"),
                            order.alias("rule_order"),
                            rule_name(m, order, F.col("column_name")).alias("rule"))
             for m in modes]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def policy_map(policy: DataFrame, mode: str, **where: str) -> dict[str, str]:
    """Collect one table's rules for one mode as ``{column_name: rule}``.

    A policy has one row per flagged column, so this is bounded by the width of
    the table, never by its length."""
    sel = policy.where(F.col("mode") == mode)
    for k, v in where.items():
        sel = sel.where(F.col(k) == F.lit(v))
    return {r["column_name"]: r["rule"] for r in sel.select("column_name", "rule").collect()}


# ---- applying rules --------------------------------------------------------

def rule_column(rule: str, v: Column, original: Column, mode: str) -> Column:
    """The masked value of one rule.  ``v`` is the stripped text and
    ``original`` the unstripped text of a non-missing cell."""
    if rule == "mask_ssn":
        return masks.mask_ssn(v)
    if rule == "mask_phone":
        return masks.mask_phone(v)
    if rule == "date_to_year":
        return masks.date_to_year(v, rules.YEAR_FALLBACK[mode])
    if rule == "name_initial":
        return masks.name_initial(v)
    if rule == "zip_prefix":
        return masks.zip_prefix(v)
    if rule == "redact":
        return F.lit(rules.REDACTED)
    if rule == "keep":
        return v
    if rule == "short_token":
        return masks.short_token(v)
    if rule == "full_token":
        return masks.full_token(v)
    if rule == "unchanged":
        return original
    if rule == "placeholder_name":
        return F.when(v == F.lit(""), F.lit(rules.NAME_SUFFIX)).otherwise(F.lit(MASK_PLACEHOLDERS[rule]))
    if rule in MASK_PLACEHOLDERS:
        return F.lit(MASK_PLACEHOLDERS[rule])
    raise ValueError(f"unknown rule {rule!r}")


def rules_of(mode: str) -> list[str]:
    """Every rule that a mode can give a column."""
    if mode == "hash":
        return ["full_token"]
    named_rules = [r or "redact" for r in RULE_NAMES[mode]]
    return list(dict.fromkeys(named_rules + (["keep"] if None in RULE_NAMES[mode] else [])))


def masked_text(text: Column, rule: str | None, mode: str) -> Column:
    """Mask one text cell: missing cells become null; ``rule=None`` keeps the text."""
    if rule is None:
        return F.when(~is_missing(text), text)
    return F.when(~is_missing(text), rule_column(rule, strip(text), text, mode))


def apply_rule_column(rule: Column, text: Column, mode: str) -> Column:
    """Mask one text cell whose rule is itself a column (a policy held as data)."""
    v = strip(text)
    expr = F.when(rule.isNull(), text)
    for r in rules_of(mode):
        expr = expr.when(rule == F.lit(r), rule_column(r, v, text, mode))
    return F.when(~is_missing(text), expr)


def deidentify(df: DataFrame, policy: Mapping[str, str], mode: str,
               columns: Sequence[str] | None = None, carry: Sequence[str] = ()) -> DataFrame:
    """Apply a resolved policy in one projection.

    Every output column is text with the input name and position; missing
    cells become null in every column; unflagged columns keep their text.
    ``carry`` columns are passed through unchanged after the masked ones (for
    instance a row-order key that a later re-scan needs)."""
    if mode == "audit":
        raise ValueError("audit mode changes no values; there is nothing to apply")
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    names = list(columns) if columns is not None else [c for c in df.columns if c not in carry]
    out = [masked_text(as_text(named(n), dtypes[n]), policy.get(n), mode).alias(n) for n in names]
    return df.select(*out, *carry)
