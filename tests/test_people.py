"""Jobs on people in published tables, against plain Python on small tables."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from maskwell.functions import masks
from maskwell.functions.dates import parse_date
from maskwell.operators import anonymity, coverage, linkage, privacy, shapes
from maskwell.operators.detect import Table
from maskwell.plans import release, warehouse
from maskwell.sources.tables import raw_table

QUASI = release.QUASI_IDENTIFIERS


def test_policy_in_force(spark):
    """Ties, missing dates and patients, and a patient with very many visits on one day."""
    day = lambda n: None if n is None else date(2024, 1, n)
    policies = [(1, 7, "a", 5), (2, 7, "b", 9), (3, 7, "c", 9), (4, 8, "d", 2), (5, None, "e", 1), (6, 7, "f", None), (7, 9, None, 3)]
    visits = [(i, p, d) for i, (p, d) in enumerate(
        [*product([7, 8, 9, 10, None], [1, 2, 3, 5, 8, 9, 20, None]), *[(7, 10)] * 500])]
    df = spark.createDataFrame([(i, p, n, day(d)) for i, p, n, d in policies],
                               "insurance_id long, patient_id long, insurance_provider string, policy_effective_date date")
    seen = spark.createDataFrame([(i, p, day(d)) for i, p, d in visits], "record_id long, patient_id long, admissions_date date")

    def plain(patient, at):
        fits = [(d, i) for i, p, _, d in policies if None not in (patient, at, d) and p == patient and d <= at]
        return max(fits)[1] if fits else None

    got = coverage.policy_in_force(seen, df).select("record_id", "policy.insurance_id").collect()
    assert sorted(map(tuple, got)) == [(i, plain(p, d)) for i, p, d in visits]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_visit_coverage(spark, request, which):
    folder = request.getfixturevalue(which)
    visits, policies = (warehouse.accepted(spark, folder, t).collect() for t in ("medical_records", "insurance"))
    held = defaultdict(list)
    for p in policies:
        if p.patient_id is not None and p.policy_effective_date is not None:
            held[p.patient_id].append((p.policy_effective_date, p.insurance_id))
    want = [(v.record_id, max((x for x in held[v.patient_id] if v.admissions_date and x[0] <= v.admissions_date), default=(0, None))[1])
            for v in visits]
    tokens = {i: t for i, t in spark.range(1, 1 + max(len(visits), len(policies)) * 2).select(
        "id", masks.key_token(F.col("id"))).collect()} | {None: None}
    got = release.visit_coverage(spark, folder).select("record_token", "insurance_token").collect()
    assert sorted(map(tuple, got), key=str) == sorted([(tokens[a], tokens[b]) for a, b in want], key=str)


def plain_levels(row):
    year, region, gender, state = row
    return ([None if year is None else year - year % w for w in (1, 5, 10, 20)] + [None],
            [None if region is None else region[:n] for n in (3, 2, 1)] + [None], [gender, None], [state, None])


@pytest.mark.parametrize("k,withheld", [(5, 0.05), (3, 0.2), (40, 0.0)])
def test_k_anonymity(spark, odd, k, withheld):
    people = warehouse.analytics_patients(spark, odd).select("patient_token", *QUASI)
    rows = [(r[0], plain_levels(r[1:])) for r in people.collect()]
    allowed = {}
    for c in product(range(5), range(4), range(2), range(2)):
        groups = Counter(tuple(v[i] for v, i in zip(x, c)) for _, x in rows)
        if sum(n for n in groups.values() if n < k) <= withheld * len(rows):
            allowed[c] = groups
    finer = lambda a, b: a != b and all(x <= y for x, y in zip(a, b))
    minimal = [c for c in allowed if not any(finer(a, c) for a in allowed)]
    best = min(minimal, key=lambda c: (-sum(n >= k for n in allowed[c].values()), c))
    want = [(t, *key) for t, x in rows if allowed[best][key := tuple(v[i] for v, i in zip(x, best))] >= k]
    got = anonymity.generalised(people, k, withheld).select("patient_token", *QUASI).collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert anonymity.generalised(people.limit(0)).count() == 0


def test_identifying_sets(spark, odd):
    columns = ["first_name", "birth_year", "gender", "city", "state"]
    people = warehouse.analytics_patients(spark, odd).select(*columns)
    rows = [tuple(r) for r in people.collect()]
    for share in (0.05, 0.5):
        want = {}
        for size in range(1, 6):
            for s in combinations(range(5), size):
                alone = sum(n == 1 for n in Counter(tuple(r[i] for i in s) for r in rows).values())
                if alone >= share * len(rows) and not any(set(x) < set(s) for x in want):
                    want[s] = alone
        got = anonymity.identifying_sets(people, columns, share).collect()
        assert sorted((r.column_set, r.n_columns, r.n_singled_out, r.share) for r in got) == sorted(
            (", ".join(columns[i] for i in s), len(s), n, n / len(rows)) for s, n in want.items())
    assert anonymity.identifying_sets(people.limit(0), columns).count() == 0


def test_links_are_all_pairs_that_agree_enough(spark, odd):
    a, b = (linkage.comparable(df, key, dob) for df, key, dob in (
        (warehouse.accepted(spark, odd, "patients"), "patient_id", F.col("dob")),
        (spark.read.parquet(f"{odd}/registrations.parquet"), "registration_id", parse_date(F.col("dob")))))
    left, right = a.collect(), b.collect()
    fields = linkage.FIELDS
    agree = lambda x, y: "".join("-" if None in (x[f], y[f]) else "01"[x[f] == y[f]] for f in fields)
    by = defaultdict(list)
    for y in right:
        for f in ("ssn", "dob"):
            if y[f] is not None:
                by[f, y[f]].append(y)
    want = {}
    for x in left:
        for y in by["ssn", x["ssn"]] + by["dob", x["dob"]]:
            p = agree(x, y)
            if p[0] == "1" or (p[1] == "1" and "1" in p[2:]):
                want[x["patient_id"], y["registration_id"]] = p
    got = {(r.patient_id, r.registration_id): r.pattern for r in linkage.candidates(a, b, "patient_id", "registration_id").collect()}
    assert got == want and want


def test_learned_probabilities_tell_matches(spark):
    """Two made-up classes: matches agree in most fields, others in the birth date and little else."""
    sure, unsure = linkage.match_probabilities({"111111": 80, "110111": 30, "11-101": 10, "010010": 300, "010001": 250, "011000": 100}), {}
    assert min(sure[p] for p in ("111111", "110111", "11-101")) > 0.95 > 0.05 > max(sure[p] for p in ("010010", "010001", "011000"))
    assert linkage.match_probabilities(unsure) == {}


def test_private_counts(spark, small, tmp_path):
    visits = warehouse.accepted(spark, small, "medical_records").select("patient_id", "admissions_date")
    months = defaultdict(set)
    for p, d in visits.collect():
        if p is not None and d is not None and date(2020, 1, 1) <= d < date(2027, 1, 1):
            months[p].add(f"{d:%Y-%m}")
    exact = Counter(m for own in months.values() for m in sorted(own)[:3])
    ledger = privacy.Ledger(spark, str(tmp_path / "ledger"), budget=2.0)
    got = dict(map(tuple, privacy.monthly_people(visits, ledger, "2020-01-01", 84).collect()))
    errors = [abs(n - exact[m]) for m, n in got.items()]
    assert len(got) == 84 and max(errors) < 100 and 1 < sum(errors) / 84 < 6
    ledger.charge(0.75)
    assert sorted(ledger.spent()) == [0.75, 1.0]
    with pytest.raises(ValueError, match="privacy budget"):
        privacy.monthly_people(visits, ledger, "2020-01-01", 84, epsilon=0.5)


def test_noise_has_its_scale():
    draws = [privacy.noise(3.0) for _ in range(20_000)]
    assert abs(sum(draws)) / len(draws) < 0.2 and 2.8 < sum(map(abs, draws)) / len(draws) < 3.2


@pytest.mark.parametrize("name", ["patients", "insurance", "intake_forms"])
def test_rare_shapes(spark, odd, name):
    table = raw_table(spark, odd, name)
    kinds = [(str.islower, "a"), (str.isupper, "A"), (str.isdecimal, "9")]
    sign = lambda c: next((s for test, s in kinds if test(c)), c)
    plain = lambda v: re.sub("\1+", "a", "".join("\1" if sign(c) == "a" else sign(c) for c in v))
    want = {}
    for c in (f.name for f in table.df.schema.fields if f.dataType.typeName() == "string"):
        values = [r[0] for r in table.df.select(c).collect() if r[0] is not None]
        counts = Counter(map(plain, values))
        usual = {s for s, n in counts.items() if n >= 0.01 * len(values)}
        if sum(counts[s] for s in usual) >= 0.95 * len(values):
            want |= {(name, c, v, plain(v)): n for v, n in Counter(values).items() if plain(v) not in usual}
    assert {tuple(r)[:4]: r.n_rows for r in shapes.rare_shapes(table).collect()} == want


def test_shapes_in_any_script(spark):
    df = spark.createDataFrame([("(201) 555-0100",), ("Ann-Lee",), ("Élan ß٣",)], "v string")
    assert [r[0] for r in df.select(shapes.shape(F.col("v"))).collect()] == ["(999) 999-9999", "Aa-Aa", "Aa a9"]
    same = Table("t", df.limit(0), ())
    assert shapes.rare_shapes(same).count() == 0
