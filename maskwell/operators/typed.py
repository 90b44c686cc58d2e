"""Typed loads: raw text exports into the declared clinical tables.

A row is accepted when it passes every declared rule, otherwise it goes to a
quarantine with the name of every rule it failed.  Only null is missing here;
tokens such as ``NA`` are ordinary text.  Text is kept byte for byte, except
that trailing spaces beyond a declared length are cut.

Declared tables (text limits in characters):

* ``patients``: key ``patient_id`` (unique); first_name, last_name, gender 50;
  ssn 11; address 100; city 25; state 2; zip 10; phone 25; ``dob`` a date.
* ``medical_records``: serial ``record_id`` in load order; ``patient_id`` must
  name a patient; medication and pcp_name 100; ``admissions_date`` a date.
* ``insurance``: serial ``insurance_id`` in load order; ``patient_id`` must name
  a patient; insurance_provider 100; member_id and group_number 20;
  ``policy_effective_date`` a date.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maskwell.functions.dates import is_bad_date, parse_date
from maskwell.operators.integrity import fit_length, lookup_join, surrogate_keys, too_long
from maskwell.session import written

PATIENT_LENGTHS = {"first_name": 50, "last_name": 50, "ssn": 11, "gender": 50, "address": 100,
                   "city": 25, "state": 2, "zip": 10, "phone": 25}
VISIT_LENGTHS = {"medication": 100, "pcp_name": 100}
POLICY_LENGTHS = {"insurance_provider": 100, "member_id": 20, "group_number": 20}

# Raw column -> declared column, where the export uses another name.
VISIT_RENAMES = {"pcp": "pcp_name"}
POLICY_RENAMES = {"provider": "insurance_provider"}

PATIENT_COLUMNS = ("patient_id", "first_name", "last_name", "ssn", "dob", "gender", "address",
                   "city", "state", "zip", "phone")
VISIT_COLUMNS = ("record_id", "patient_id", "admissions_date", "diagnosis", "medication", "pcp_name")
POLICY_COLUMNS = ("insurance_id", "patient_id", "insurance_provider", "member_id", "group_number",
                  "policy_effective_date")


@dataclass(frozen=True)
class Checked:
    """A raw table with a ``reasons`` array per row (empty when accepted)."""

    df: DataFrame
    columns: tuple[str, ...]
    lengths: Mapping[str, int]
    date_column: str

    def accepted(self) -> DataFrame:
        """Accepted rows in the declared layout: dates typed, text fitted."""
        out = []
        for c in self.columns:
            if c == self.date_column:
                out.append(parse_date(F.col(c)).alias(c))
            elif c in self.lengths:
                out.append(fit_length(F.col(c), self.lengths[c]).alias(c))
            else:
                out.append(F.col(c))
        return self.df.where(F.size("reasons") == 0).select(*out)

    def rejected(self) -> DataFrame:
        """Rejected rows as they arrived, with the failed rules."""
        return self.df.where(F.size("reasons") > 0)


def _reasons(named: Sequence[tuple[str, Column]]) -> Column:
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in named]))


def _rule_checks(lengths: Mapping[str, int], date_column: str) -> list[tuple[str, Column]]:
    checks = [(f"{c}_too_long", F.coalesce(too_long(F.col(c), n), F.lit(False)))
              for c, n in lengths.items()]
    checks.append((f"{date_column}_not_a_date", is_bad_date(F.col(date_column))))
    return checks


def check_patients(patients: DataFrame) -> Checked:
    """Flag repeated patient ids (every copy), overlong text and bad birth dates."""
    repeated = (patients.groupBy("patient_id").agg(F.count("*").alias("__n"))
                .where(F.col("__n") > 1).select("patient_id", F.lit(True).alias("__repeated")))
    df = patients.join(repeated, "patient_id", "left")
    checks = [("patient_id_repeated", F.coalesce(F.col("__repeated"), F.lit(False)))]
    checks += _rule_checks(PATIENT_LENGTHS, "dob")
    df = df.select(*patients.columns, _reasons(checks).alias("reasons"))
    return Checked(df, PATIENT_COLUMNS, PATIENT_LENGTHS, "dob")


def _patient_keys(patients: DataFrame) -> DataFrame:
    keys = patients.select("patient_id").where(F.col("patient_id").isNotNull()).distinct()
    return written(keys, "patient_keys").select("patient_id", F.lit(True).alias("__known"))


def _check_child(child: DataFrame, patients: DataFrame, order_key: str, id_name: str,
                 renames: Mapping[str, str], lengths: Mapping[str, int], date_column: str,
                 columns: Sequence[str]) -> Checked:
    numbered = surrogate_keys(child, order_key, id_name)
    for old, new in renames.items():
        numbered = numbered.withColumnRenamed(old, new)
    df = lookup_join(numbered, _patient_keys(patients), "patient_id")
    orphan = F.col("patient_id").isNotNull() & F.col("__known").isNull()
    checks = [("patient_id_orphan", orphan)] + _rule_checks(lengths, date_column)
    keep = [c for c in numbered.columns]
    df = df.select(*keep, _reasons(checks).alias("reasons"))
    return Checked(df, tuple(columns), lengths, date_column)


def check_medical_records(visits: DataFrame, patients: DataFrame) -> Checked:
    """Number visit lines in load order, then flag orphans, overlong text and bad dates."""
    return _check_child(visits, patients, "line_no", "record_id", VISIT_RENAMES, VISIT_LENGTHS,
                        "admissions_date", VISIT_COLUMNS)


def check_insurance(policies: DataFrame, patients: DataFrame) -> Checked:
    """Number policy lines in load order, then flag orphans, overlong text and bad dates."""
    return _check_child(policies, patients, "line_no", "insurance_id", POLICY_RENAMES,
                        POLICY_LENGTHS, "policy_effective_date", POLICY_COLUMNS)
