"""Report tables: dataset summaries, per-column actions and the compliance
report, all as DataFrames that a job writes beside its output.

Wording of advice and descriptions is this library's own; the logic follows
the profile: which categories a column holds and which rule each mode applies.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maskwell.functions import rules
from maskwell.operators import policy as pol
from maskwell.operators import scoring

# Audit advice: the first category of this list found in a column decides it.
AUDIT_ADVICE = (
    ("SSN", "Mask social security numbers, keeping at most the last four digits."),
    ("Name", "Redact names or reduce them to an initial."),
    ("Date", "Reduce dates to the year."),
    ("Phone/Fax", "Mask phone and fax numbers, keeping at most the last four digits."),
    ("ZIP", "Cut ZIP codes to their first three digits."),
    ("Geographic", "Redact street-level and other location detail."),
)
AUDIT_GENERIC = "Review this column and de-identify it before the data is shared."

# Generalize treatments, in the order they are listed for a column.
GENERALIZE_TREATMENTS = (
    ("SSN", "SSN reduced to its last four digits"),
    ("Phone/Fax", "phone reduced to its last four digits"),
    ("Date", "date reduced to its year"),
    ("Name", "name reduced to an initial"),
    ("ZIP", "ZIP reduced to its first three digits"),
    ("Geographic", "place kept for cities, otherwise redacted"),
)
GENERALIZE_ID = ("ID", "identifier replaced by a short hash token")
GENERALIZE_GENERIC = ("generic", "value generalized where a rule applies")

FULL_DESCRIPTION = "Full de-identification rule applied to every flagged column."

DISCLAIMER = ("Scores are heuristics computed from column names and sampled values; "
              "they are not proof of compliance with any privacy rule.")


def dataset_summary(prof: DataFrame, row_counts: DataFrame) -> DataFrame:
    """``table_name, n_rows, n_columns, n_flagged`` from a profile and a frame of
    ``table_name, n_rows``."""
    cols = prof.groupBy("table_name").agg(F.count("*").cast("int").alias("n_columns"),
                                          F.count_if("flagged").cast("int").alias("n_flagged"))
    return row_counts.join(cols, "table_name").select("table_name", "n_rows", "n_columns", "n_flagged")


def audit_actions(prof: DataFrame, keys: Sequence[str] = ("table_name",)) -> DataFrame:
    """Audit advice per flagged column."""
    adv_for, adv = None, None
    for cat, text in AUDIT_ADVICE:
        cond = F.array_contains("phi_types", cat)
        adv_for = F.when(cond, F.lit(cat)) if adv_for is None else adv_for.when(cond, F.lit(cat))
        adv = F.when(cond, F.lit(text)) if adv is None else adv.when(cond, F.lit(text))
    return prof.where("flagged").select(*keys, "column_name",
                                        adv_for.otherwise(F.lit("generic")).alias("advice_for"),
                                        adv.otherwise(F.lit(AUDIT_GENERIC)).alias("advice"))


def _treatments() -> tuple[Column, Column]:
    ids = F.array(*[F.lit(c) for c in rules.ID_CATEGORIES])
    names = [F.when(F.array_contains("phi_types", cat), F.lit(cat)) for cat, _ in GENERALIZE_TREATMENTS]
    names.append(F.when(F.arrays_overlap("phi_types", ids), F.lit(GENERALIZE_ID[0])))
    phrases = [F.when(F.array_contains("phi_types", cat), F.lit(p)) for cat, p in GENERALIZE_TREATMENTS]
    phrases.append(F.when(F.arrays_overlap("phi_types", ids), F.lit(GENERALIZE_ID[1])))
    treat = F.array_compact(F.array(*names))
    phr = F.array_compact(F.array(*phrases))
    treat = F.when(F.size(treat) > 0, treat).otherwise(F.array(F.lit(GENERALIZE_GENERIC[0])))
    desc = F.when(F.size(phr) > 0, F.array_join(phr, ", ")).otherwise(F.lit(GENERALIZE_GENERIC[1]))
    return treat, desc


def generalize_actions(prof: DataFrame, keys: Sequence[str] = ("table_name",)) -> DataFrame:
    """Every Generalize treatment a flagged column is named for, and the rule applied."""
    treat, desc = _treatments()
    order = pol.rule_order(F.col("phi_types"), F.col("confidence"))
    return prof.where("flagged").select(
        *keys, "column_name", treat.alias("treatments"),
        pol.rule_name("generalize", order, F.col("column_name")).alias("applied_rule"),
        desc.alias("description"))


def full_actions(prof: DataFrame, keys: Sequence[str] = ("table_name",)) -> DataFrame:
    """The Full rule per flagged column and whether it really changes the values."""
    order = pol.rule_order(F.col("phi_types"), F.col("confidence"))
    rule = pol.rule_name("full", order, F.col("column_name"))
    return prof.where("flagged").select(*keys, "column_name", rule.alias("applied_rule"),
                                        (rule != F.lit("unchanged")).alias("changed"),
                                        F.lit(FULL_DESCRIPTION).alias("description"))


def _signed(c: Column) -> Column:
    return F.when(c >= 0, F.concat(F.lit("+"), c.cast("string"))).otherwise(c.cast("string"))


def compliance_report(prof: DataFrame, row_counts: DataFrame,
                      modes: Sequence[str] = rules.MODES,
                      pinned: Mapping[str, str] | None = None) -> DataFrame:
    """The report as rows ``table_name, mode, section, item, value``: summary,
    scores, findings, clean columns, actions and a disclaimer per table and mode.

    ``pinned`` has the rules by column that were set in advance and applied in place of
    those that the profile leads to."""
    summary = dataset_summary(prof, row_counts)
    scored = [m for m in modes if m in rules.MODES and m != "audit"]
    each_mode = F.explode(F.array(*[F.lit(m) for m in modes])).alias("mode")
    parts = []
    base = summary.select("*", each_mode)
    for item, col in (("rows", "n_rows"), ("columns", "n_columns"), ("flagged", "n_flagged")):
        parts.append(base.select("table_name", "mode", F.lit("summary").alias("section"),
                                 F.lit(item).alias("item"), F.col(col).cast("string").alias("value")))
    before = scoring.risk_scores(prof).select("*", each_mode)
    for item, val in (("before_score", F.col("score").cast("string")), ("before_grade", F.col("grade"))):
        parts.append(before.select("table_name", "mode", F.lit("score").alias("section"),
                                   F.lit(item).alias("item"), val.alias("value")))
    if scored:
        deltas = scoring.score_deltas(prof, scored)
        for item, val in (("after_score", F.col("after_score").cast("string")),
                          ("after_grade", F.col("after_grade")),
                          ("delta", _signed(F.col("delta")))):
            parts.append(deltas.select("table_name", "mode", F.lit("score").alias("section"),
                                       F.lit(item).alias("item"), val.alias("value")))
    finding = F.concat_ws("; ", F.array_join("phi_types", ", "), F.array_join("methods", ", "),
                          F.concat(F.col("confidence"), F.lit(" confidence")))
    flagged = prof.where("flagged").select("*", each_mode)
    parts.append(flagged.select("table_name", "mode", F.lit("finding").alias("section"),
                                F.col("column_name").alias("item"), finding.alias("value")))
    clean = prof.where(~F.col("flagged")).select("*", each_mode)
    parts.append(clean.select("table_name", "mode", F.lit("clean").alias("section"),
                              F.col("column_name").alias("item"), F.lit("").alias("value")))
    actions = {
        "audit": audit_actions(prof).select("table_name", "column_name", F.col("advice").alias("text")),
        "generalize": generalize_actions(prof).select("table_name", "column_name",
                                                      F.col("description").alias("text")),
        "full": full_actions(prof).select(
            "table_name", "column_name",
            F.concat(F.col("description"), F.lit(" Rule: "), F.col("applied_rule"), F.lit("."))
            .alias("text")),
    }
    for m in modes:
        if m not in actions:
            actions[m] = pol.resolve(prof, (m,)).select(
                "table_name", "column_name",
                F.concat(F.lit("Rule: "), F.col("rule"), F.lit(".")).alias("text"))
        if pinned:
            own = F.col("column_name").isin(*pinned)
            rule = F.create_map(*[F.lit(x) for pair in pinned.items() for x in pair])[F.col("column_name")]
            actions[m] = actions[m].where(~own).unionByName(prof.where(own).select(
                "table_name", "column_name", F.concat(F.lit("Rule, set in advance: "), rule, F.lit(".")).alias("text")))
        parts.append(actions[m].select("table_name", F.lit(m).alias("mode"),
                                       F.lit("action").alias("section"),
                                       F.col("column_name").alias("item"), F.col("text").alias("value")))
    parts.append(base.select("table_name", "mode", F.lit("disclaimer").alias("section"),
                             F.lit("disclaimer").alias("item"), F.lit(DISCLAIMER).alias("value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
