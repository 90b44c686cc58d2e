"""Keys, typed loads and the masked analytics layer over a folder of raw exports.

Layers:

* raw exports (text, as delivered) -> **typed** tables with quarantines
  (``load_*_typed``);
* typed tables -> **analytics** tables (``analytics_*``), published into a
  namespace of their own that holds no raw or typed table
  (``publish_analytics_layer``).

Spark SQL has no roles or grants, so separation is by location: the analytics
namespace lives in its own folder, which the deployment exposes to analysts;
raw and typed folders are not exposed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maskwell.operators import integrity, typed, views
from maskwell.session import output_root, run_folder
from maskwell.sources.csv_io import preview
from maskwell.sources.tables import read_table

TYPED_NAMESPACE = "maskwell_typed"
ANALYTICS_NAMESPACE = "maskwell_analytics"


# ---- keys and integrity ------------------------------------------------------

# Reference SQL (standard SQL, runnable on DuckDB over the raw tables registered
# under their names) stating what the key and integrity queries return.
SURROGATE_RECORD_IDS_SQL = """
SELECT row_number() OVER (ORDER BY line_no) AS record_id, line_no
FROM medical_records
"""

SURROGATE_INSURANCE_IDS_SQL = """
SELECT row_number() OVER (ORDER BY line_no) AS insurance_id, line_no
FROM insurance
"""

PATIENT_KEY_VIOLATIONS_SQL = """
WITH counts AS (
  SELECT patient_id, count(*) AS n_rows FROM patients GROUP BY patient_id
), versions AS (
  SELECT patient_id, count(*) AS n_versions
  FROM (SELECT DISTINCT * FROM patients) GROUP BY patient_id
)
SELECT c.patient_id, c.n_rows, v.n_versions
FROM counts c JOIN versions v ON c.patient_id IS NOT DISTINCT FROM v.patient_id
WHERE c.n_rows > 1 OR c.patient_id IS NULL
"""

INTAKE_FORM_KEY_VIOLATIONS_SQL = """
WITH counts AS (
  SELECT form_id, count(*) AS n_rows FROM intake_forms GROUP BY form_id
), versions AS (
  SELECT form_id, count(*) AS n_versions
  FROM (SELECT DISTINCT * FROM intake_forms) GROUP BY form_id
)
SELECT c.form_id, c.n_rows, v.n_versions
FROM counts c JOIN versions v ON c.form_id = v.form_id
WHERE c.n_rows > 1
"""

VISIT_ORPHANS_SQL = """
SELECT line_no, patient_id FROM medical_records m
WHERE patient_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM patients p WHERE p.patient_id = m.patient_id)
"""

POLICY_ORPHANS_SQL = """
SELECT line_no, patient_id FROM insurance i
WHERE patient_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM patients p WHERE p.patient_id = i.patient_id)
"""

INTAKE_FORM_ORPHANS_SQL = """
SELECT DISTINCT form_id, patient_id FROM intake_forms f
WHERE patient_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM patients p WHERE p.patient_id = f.patient_id)
"""

PATIENT_PREVIEW_SQL = """
SELECT * FROM patients
ORDER BY patient_id, first_name NULLS FIRST, last_name NULLS FIRST, ssn NULLS FIRST,
         dob NULLS FIRST, gender NULLS FIRST, address NULLS FIRST, city NULLS FIRST,
         state NULLS FIRST, zip NULLS FIRST, phone NULLS FIRST
LIMIT 5
"""

SHORT_TOKEN_COLLISIONS_SQL = """
SELECT left(sha256(CAST(patient_id AS VARCHAR)), 8) AS short_token,
       count(DISTINCT patient_id) AS n_ids,
       min(patient_id) AS min_patient_id, max(patient_id) AS max_patient_id
FROM patients
GROUP BY 1
HAVING count(DISTINCT patient_id) > 1
"""


def surrogate_record_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Visit lines numbered 1..n in load order (rank of ``line_no``)."""
    df = read_table(spark, folder, "medical_records").select("line_no")
    return integrity.surrogate_keys(df, "line_no", "record_id").select("record_id", "line_no")


def surrogate_insurance_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Policy lines numbered 1..n in load order (rank of ``line_no``)."""
    df = read_table(spark, folder, "insurance").select("line_no")
    return integrity.surrogate_keys(df, "line_no", "insurance_id").select("insurance_id", "line_no")


def pk_violations_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Patient ids that are null or repeated, with their number of distinct versions."""
    return integrity.pk_violations(read_table(spark, folder, "patients"), "patient_id")


def pk_violations_intake_forms(spark: SparkSession, folder: str) -> DataFrame:
    """Intake form ids delivered more than once, with their number of distinct versions."""
    return integrity.pk_violations(read_table(spark, folder, "intake_forms"), "form_id") \
        .where(F.col("form_id").isNotNull())


def _orphans(spark: SparkSession, folder: str, child: str, key: str) -> DataFrame:
    patients = read_table(spark, folder, "patients")
    df = read_table(spark, folder, child).select(key, "patient_id")
    return integrity.fk_orphans(df, "patient_id", patients, "patient_id").select(key, "patient_id")


def fk_orphans_medical_records(spark: SparkSession, folder: str) -> DataFrame:
    """Visit lines whose non-null patient_id names no patient."""
    return _orphans(spark, folder, "medical_records", "line_no")


def fk_orphans_insurance(spark: SparkSession, folder: str) -> DataFrame:
    """Policy lines whose non-null patient_id names no patient."""
    return _orphans(spark, folder, "insurance", "line_no")


def fk_orphans_intake_forms(spark: SparkSession, folder: str) -> DataFrame:
    """Intake forms (one row per form) whose non-null patient_id names no patient."""
    return _orphans(spark, folder, "intake_forms", "form_id").distinct()


def domain_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Length and date violations per declared column of the three raw exports."""
    p = integrity.domain_violations(read_table(spark, folder, "patients"), "patients",
                                    typed.PATIENT_LENGTHS, ["dob"])
    visit_lengths = {"medication": 100, "pcp": 100}
    m = integrity.domain_violations(read_table(spark, folder, "medical_records"), "medical_records",
                                    visit_lengths, ["admissions_date"])
    policy_lengths = {"provider": 100, "member_id": 20, "group_number": 20}
    i = integrity.domain_violations(read_table(spark, folder, "insurance"), "insurance",
                                    policy_lengths, ["policy_effective_date"])
    return p.unionByName(m).unionByName(i)


def preview_patients(spark: SparkSession, folder: str) -> DataFrame:
    """The first five patient rows in key order, ties by the other columns."""
    df = read_table(spark, folder, "patients")
    return preview(df, [F.col(c).asc_nulls_first() for c in df.columns], 5)


# ---- typed loads -------------------------------------------------------------

def _checked(spark: SparkSession, folder: str, name: str) -> typed.Checked:
    patients = read_table(spark, folder, "patients")
    if name == "patients":
        return typed.check_patients(patients)
    if name == "medical_records":
        return typed.check_medical_records(read_table(spark, folder, "medical_records"), patients)
    if name == "insurance":
        return typed.check_insurance(read_table(spark, folder, "insurance"), patients)
    raise ValueError(f"no declared table {name!r}")


def write_typed(checked: typed.Checked, out: str) -> tuple[DataFrame, DataFrame]:
    """Write the flagged rows once, then split them into the typed table and its
    quarantine; returns (accepted, counts)."""
    spark = checked.df.sparkSession
    checked.df.write.parquet(f"{out}/checked")
    flagged = typed.Checked(spark.read.parquet(f"{out}/checked"), checked.columns, checked.lengths,
                            checked.date_column)
    flagged.accepted().write.parquet(f"{out}/typed")
    flagged.rejected().write.parquet(f"{out}/quarantine")
    counts = flagged.df.agg(F.count_if(F.size("reasons") == 0).alias("n_accepted"),
                            F.count_if(F.size("reasons") > 0).alias("n_rejected"))
    counts.write.json(f"{out}/counts")
    return spark.read.parquet(f"{out}/typed"), spark.read.json(f"{out}/counts")


def _load(spark: SparkSession, folder: str, name: str, out: str | None = None) -> DataFrame:
    out = out or run_folder(spark, f"load_{name}")
    accepted, _ = write_typed(_checked(spark, folder, name), out)
    return accepted


def load_patients_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Typed patients table; repeated ids, overlong text and bad dates quarantined."""
    return _load(spark, folder, "patients")


def load_medical_records_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Typed visits with record ids in load order; orphans, bad dates, overlong text quarantined."""
    return _load(spark, folder, "medical_records")


def load_insurance_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Typed policies with ids in load order; orphans, bad dates, overlong text quarantined."""
    return _load(spark, folder, "insurance")


# ---- analytics views (lazy, from the accepted rows) ---------------------------

def accepted(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return _checked(spark, folder, name).accepted()


def analytics_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Masked patients: key token, initials, SSN and phone suffixes, birth year, ZIP prefix."""
    return views.patients_view(accepted(spark, folder, "patients"))


def analytics_patients_md5(spark: SparkSession, folder: str) -> DataFrame:
    """Masked patients with MD5 key tokens, the digest older exports used."""
    return views.patients_view(accepted(spark, folder, "patients"), digest="md5")


def analytics_medical_records(spark: SparkSession, folder: str) -> DataFrame:
    """Masked visits: record and patient tokens, month, diagnosis, medication, physician prefix."""
    return views.medical_records_view(accepted(spark, folder, "medical_records"),
                                      accepted(spark, folder, "patients"))


def analytics_insurance(spark: SparkSession, folder: str) -> DataFrame:
    """Masked policies: tokens, insurer, constant id masks and the policy year."""
    return views.insurance_view(accepted(spark, folder, "insurance"),
                                accepted(spark, folder, "patients"))


# ---- publishing --------------------------------------------------------------

def _namespace(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")


def _save(df: DataFrame, table: str, location: str) -> None:
    """Write ``df`` to a new ``location`` and point ``table`` at it."""
    df.write.parquet(location)
    _register(df.sparkSession, table, location)


def _register(spark: SparkSession, table: str, location: str) -> None:
    """Point ``table`` at the Parquet folder ``location``.

    Earlier versions of the table are external tables at their own run
    folders; their files stay in place, so a rerun never deletes data.  A table
    with the same columns moves in one step and can be read all the while.  A
    managed table of the same name is refused."""
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(f"{table} exists and is not an external table; not replacing it")
        if spark.table(table).dtypes == spark.read.parquet(location).dtypes:
            place = location.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{place}'")
            spark.catalog.refreshTable(table)
            return
        spark.sql(f"DROP TABLE {table}")
    spark.catalog.createTable(table, path=location, source="parquet")


def publish_analytics_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Load the three exports into typed tables with quarantines, build the
    three masked analytics tables and publish them in their own namespace.
    Each run writes a new folder and repoints the tables at it, so a rerun
    replaces what the tables show without deleting earlier files."""
    root = f"{output_root(spark)}/warehouse"
    _namespace(spark, TYPED_NAMESPACE, f"{root}/typed")
    _namespace(spark, ANALYTICS_NAMESPACE, f"{root}/analytics")
    typed_root = run_folder(spark, "warehouse/typed/runs")
    pub_root = run_folder(spark, "warehouse/analytics/runs")
    loaded = {}
    for name in ("patients", "medical_records", "insurance"):
        write_typed(_checked(spark, folder, name), f"{typed_root}/{name}")
        _register(spark, f"{TYPED_NAMESPACE}.{name}", f"{typed_root}/{name}/typed")
        loaded[name] = spark.table(f"{TYPED_NAMESPACE}.{name}")
    published = {
        "analytics_patients": views.patients_view(loaded["patients"]),
        "analytics_medical_records": views.medical_records_view(loaded["medical_records"],
                                                                loaded["patients"]),
        "analytics_insurance": views.insurance_view(loaded["insurance"], loaded["patients"]),
    }
    parts = []
    for name, df in published.items():
        _save(df, f"{ANALYTICS_NAMESPACE}.{name}", f"{pub_root}/{name}")
        t = spark.table(f"{ANALYTICS_NAMESPACE}.{name}")
        parts.append(t.agg(F.count("*").alias("n_rows"))
                     .select(F.lit(name).alias("table_name"), "n_rows",
                             F.lit(len(t.columns)).alias("n_columns")))
    return reduce(DataFrame.unionByName, parts)


# ---- checks and analyst queries on the published tables ---------------------

PATIENT_EXPOSURE = (("patient_token", "patient_id"), ("first_name", "first_name"),
                    ("last_name", "last_name"), ("masked_ssn", "ssn"), ("address", "address"),
                    ("city", "city"), ("zip_region", "zip"), ("masked_phone", "phone"))
VISIT_EXPOSURE = (("pcp_masked", "pcp_name"),)
POLICY_EXPOSURE = (("member_id_masked", "member_id"), ("group_number_masked", "group_number"))


def exposure_check(spark: SparkSession, folder: str) -> DataFrame:
    """Raw identifier values that survive verbatim in the published analytics tables."""
    p_raw = accepted(spark, folder, "patients")
    m_raw = accepted(spark, folder, "medical_records")
    i_raw = accepted(spark, folder, "insurance")
    return (views.exposure(views.patients_view(p_raw), p_raw, "analytics_patients", PATIENT_EXPOSURE)
            .unionByName(views.exposure(views.medical_records_view(m_raw, p_raw), m_raw,
                                        "analytics_medical_records", VISIT_EXPOSURE))
            .unionByName(views.exposure(views.insurance_view(i_raw, p_raw), i_raw,
                                        "analytics_insurance", POLICY_EXPOSURE)))


def token_join_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Patient tokens of published visits and policies that do or do not join."""
    p = analytics_patients(spark, folder)
    return (views.token_integrity(analytics_medical_records(spark, folder), p,
                                  "analytics_medical_records")
            .unionByName(views.token_integrity(analytics_insurance(spark, folder), p,
                                               "analytics_insurance")))


def short_token_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct patient ids sharing one 8-character token."""
    return views.short_token_collisions(read_table(spark, folder, "patients"))


def analyst_visits_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Visits and distinct patients per admission month and diagnosis."""
    return (analytics_medical_records(spark, folder).groupBy("admissions_period", "diagnosis")
            .agg(F.count("*").alias("n_visits"),
                 F.count_distinct("patient_token").alias("n_patients")))


def analyst_patients_by_state_year(spark: SparkSession, folder: str) -> DataFrame:
    """Patient counts per state, birth year and gender."""
    return (analytics_patients(spark, folder).groupBy("state", "birth_year", "gender")
            .agg(F.count("*").alias("n_patients")))


# ---- reference SQL for the typed loads and the analytics layer ---------------
#
# Standard SQL, runnable on DuckDB over the raw tables registered under their
# names.  A date text is accepted when, trimmed of spaces, it is a real
# calendar day in one of the four layouts of ``maskwell.functions.dates``.

def _date_sql(col: str) -> str:
    """SQL for the date written in ``col``, or NULL when it is not one."""
    t = f"trim({col})"
    tm = "( +00:00:00)?$"
    layouts = [(f"^([0-9]{{4}})-([0-9]{{1,2}})-([0-9]{{1,2}}){tm}", 1, 2, 3),
               (f"^([0-9]{{1,2}})/([0-9]{{1,2}})/([0-9]{{4}}){tm}", 3, 1, 2),
               (f"^([0-9]{{1,2}})-([0-9]{{1,2}})-([0-9]{{4}}){tm}", 3, 1, 2),
               (f"^([0-9]{{4}})([0-9]{{2}})([0-9]{{2}}){tm}", 1, 2, 3)]

    def part(i: int) -> str:
        picks = [f"nullif(regexp_extract({t}, '{rx}', {groups[i]}), '')"
                 for rx, *groups in layouts]
        return f"CAST(coalesce({', '.join(picks)}) AS INTEGER)"

    y, m, d = part(0), part(1), part(2)
    return (f"CASE WHEN {y} >= 1 THEN "
            f"try_cast(printf('%04d-%02d-%02d', {y}, {m}, {d}) AS DATE) END")


def _too_long_sql(col: str, n: int) -> str:
    return f"coalesce(length(rtrim({col}, ' ')) > {n}, false)"


def _fit_sql(col: str, n: int) -> str:
    return f"CASE WHEN length({col}) > {n} THEN substr({col}, 1, {n}) ELSE {col} END"


def _accepted_sql(lengths: dict[str, int], date_col: str) -> str:
    bad = [_too_long_sql(c, n) for c, n in lengths.items()]
    bad.append(f"({date_col} IS NOT NULL AND {_date_sql(date_col)} IS NULL)")
    return " OR ".join(bad)


ACCEPTED_PATIENTS_SQL = f"""
SELECT patient_id, {_fit_sql('first_name', 50)} AS first_name,
       {_fit_sql('last_name', 50)} AS last_name, {_fit_sql('ssn', 11)} AS ssn,
       {_date_sql('dob')} AS dob, {_fit_sql('gender', 50)} AS gender,
       {_fit_sql('address', 100)} AS address, {_fit_sql('city', 25)} AS city,
       {_fit_sql('state', 2)} AS state, {_fit_sql('zip', 10)} AS zip,
       {_fit_sql('phone', 25)} AS phone
FROM (SELECT *, count(*) OVER (PARTITION BY patient_id) AS n_same_id FROM patients)
WHERE n_same_id = 1
  AND NOT ({_accepted_sql(typed.PATIENT_LENGTHS, 'dob')})
"""

ACCEPTED_VISITS_SQL = f"""
SELECT record_id, patient_id, {_date_sql('admissions_date')} AS admissions_date, diagnosis,
       {_fit_sql('medication', 100)} AS medication, {_fit_sql('pcp_name', 100)} AS pcp_name
FROM (SELECT row_number() OVER (ORDER BY line_no) AS record_id, patient_id, admissions_date,
             diagnosis, medication, pcp AS pcp_name
      FROM medical_records) v
WHERE NOT (patient_id IS NOT NULL
           AND NOT EXISTS (SELECT 1 FROM patients p WHERE p.patient_id = v.patient_id))
  AND NOT ({_accepted_sql(typed.VISIT_LENGTHS, 'admissions_date')})
"""

ACCEPTED_POLICIES_SQL = f"""
SELECT insurance_id, patient_id, {_fit_sql('insurance_provider', 100)} AS insurance_provider,
       {_fit_sql('member_id', 20)} AS member_id, {_fit_sql('group_number', 20)} AS group_number,
       {_date_sql('policy_effective_date')} AS policy_effective_date
FROM (SELECT row_number() OVER (ORDER BY line_no) AS insurance_id, patient_id,
             provider AS insurance_provider, member_id, group_number, policy_effective_date
      FROM insurance) i
WHERE NOT (patient_id IS NOT NULL
           AND NOT EXISTS (SELECT 1 FROM patients p WHERE p.patient_id = i.patient_id))
  AND NOT ({_accepted_sql(typed.POLICY_LENGTHS, 'policy_effective_date')})
"""

ANALYTICS_PATIENTS_SQL = f"""
WITH accepted AS ({ACCEPTED_PATIENTS_SQL})
SELECT sha256(CAST(patient_id AS VARCHAR)) AS patient_token,
       CASE WHEN first_name IS NOT NULL THEN left(first_name, 1) || '***' END AS first_name,
       'REDACTED' AS last_name,
       'XXX-XX-' || coalesce(right(ssn, 4), '') AS masked_ssn,
       CAST(year(dob) AS INTEGER) AS birth_year, gender, 'REDACTED' AS address,
       CASE WHEN city IS NOT NULL THEN left(city, 1) || '***' END AS city, state,
       left(zip, 3) AS zip_region,
       '###-###-' || coalesce(right(phone, 4), '') AS masked_phone
FROM accepted
"""

ANALYTICS_VISITS_SQL = f"""
WITH visits AS ({ACCEPTED_VISITS_SQL}), people AS ({ACCEPTED_PATIENTS_SQL})
SELECT sha256(CAST(v.record_id AS VARCHAR)) AS record_token,
       sha256(CAST(p.patient_id AS VARCHAR)) AS patient_token,
       strftime(v.admissions_date, '%Y-%m') AS admissions_period, v.diagnosis, v.medication,
       CASE WHEN v.pcp_name IS NOT NULL THEN left(v.pcp_name, 5) || '***' END AS pcp_masked
FROM visits v LEFT JOIN people p ON v.patient_id = p.patient_id
"""

ANALYTICS_POLICIES_SQL = f"""
WITH policies AS ({ACCEPTED_POLICIES_SQL}), people AS ({ACCEPTED_PATIENTS_SQL})
SELECT sha256(CAST(i.insurance_id AS VARCHAR)) AS insurance_token,
       sha256(CAST(p.patient_id AS VARCHAR)) AS patient_token, i.insurance_provider,
       'MEMXXXXXX' AS member_id_masked, 'GRPXXXX' AS group_number_masked,
       CAST(year(i.policy_effective_date) AS INTEGER) AS policy_effective_year
FROM policies i LEFT JOIN people p ON i.patient_id = p.patient_id
"""

VISITS_BY_PERIOD_SQL = f"""
SELECT admissions_period, diagnosis, count(*) AS n_visits,
       count(DISTINCT patient_token) AS n_patients
FROM ({ANALYTICS_VISITS_SQL})
GROUP BY admissions_period, diagnosis
"""

PATIENTS_BY_STATE_YEAR_SQL = f"""
SELECT state, birth_year, gender, count(*) AS n_patients
FROM ({ANALYTICS_PATIENTS_SQL})
GROUP BY state, birth_year, gender
"""

_DOMAIN_CHECKS = (
    ("patients", {"first_name": 50, "last_name": 50, "ssn": 11, "gender": 50, "address": 100,
                  "city": 25, "state": 2, "zip": 10, "phone": 25}, "dob"),
    ("medical_records", {"medication": 100, "pcp": 100}, "admissions_date"),
    ("insurance", {"provider": 100, "member_id": 20, "group_number": 20},
     "policy_effective_date"),
)

DOMAIN_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS table_name, '{c}' AS column_name, 'length' AS \"check\", "
     f"{n} AS max_length, count({c}) AS n_checked, "
     f"count(*) FILTER (WHERE {_too_long_sql(c, n)}) AS n_violations FROM {t}"
     for t, lengths, _ in _DOMAIN_CHECKS for c, n in lengths.items()]
    + [f"SELECT '{t}', '{d}', 'date', CAST(NULL AS INTEGER), count({d}), "
       f"count(*) FILTER (WHERE {d} IS NOT NULL AND {_date_sql(d)} IS NULL) FROM {t}"
       for t, _, d in _DOMAIN_CHECKS])

_EXPOSURE_SOURCES = (
    ("analytics_patients", "published_patients", "typed_patients", PATIENT_EXPOSURE),
    ("analytics_medical_records", "published_visits", "typed_visits", VISIT_EXPOSURE),
    ("analytics_insurance", "published_policies", "typed_policies", POLICY_EXPOSURE),
)

EXPOSURE_SQL = (
    f"WITH typed_patients AS ({ACCEPTED_PATIENTS_SQL}),\n"
    f"typed_visits AS ({ACCEPTED_VISITS_SQL}),\n"
    f"typed_policies AS ({ACCEPTED_POLICIES_SQL}),\n"
    f"published_patients AS ({ANALYTICS_PATIENTS_SQL}),\n"
    f"published_visits AS ({ANALYTICS_VISITS_SQL}),\n"
    f"published_policies AS ({ANALYTICS_POLICIES_SQL})\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, '{col}' AS column_name, '{raw}' AS raw_column, "
        f"count(*) FILTER (WHERE {col} IN (SELECT CAST({raw} AS VARCHAR) FROM {typed} "
        f"WHERE {raw} IS NOT NULL)) AS n_exposed FROM {published}"
        for name, published, typed, pairs in _EXPOSURE_SOURCES for col, raw in pairs))

TOKEN_JOIN_SQL = (
    f"WITH people AS ({ANALYTICS_PATIENTS_SQL}),\n"
    f"visits AS ({ANALYTICS_VISITS_SQL}),\n"
    f"policies AS ({ANALYTICS_POLICIES_SQL})\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, count(*) AS n_rows,\n"
        f"  count(*) FILTER (WHERE patient_token IS NULL) AS n_null_token,\n"
        f"  count(*) FILTER (WHERE patient_token IN (SELECT patient_token FROM people)) AS n_matched,\n"
        f"  count(*) FILTER (WHERE patient_token IS NOT NULL\n"
        f"                   AND patient_token NOT IN (SELECT patient_token FROM people)) AS n_unmatched\n"
        f"FROM {source}"
        for name, source in (("analytics_medical_records", "visits"),
                             ("analytics_insurance", "policies"))))
