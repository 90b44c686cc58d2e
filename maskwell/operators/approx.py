"""Approximate pattern rates with a stated error bound.

The share of a column's non-missing values that match a pattern is estimated
from a Bernoulli row sample.  Given ``m`` sampled non-missing values, the
sampled share is the mean of ``m`` draws without replacement from the column,
so by Hoeffding's inequality it is off by more than ``error`` with probability
at most ``2 exp(-2 m error^2)``.  Splitting the failure probability
``1 - confidence`` evenly over all ``K`` (column, pattern) pairs, a column
needs

    m >= ln(2 K / (1 - confidence)) / (2 error^2)

sampled values (about 55,000 for 300 pairs, 1% error and 99% confidence) for
every one of its estimates to hold at once.  The row sampling rate of a table
is chosen from its row count (Parquet footers, no scan) so that a column
without missing cells reaches that size; a column that still falls short in
the sample (mostly missing cells) is counted exactly in a second, narrower
pass that reads only those columns.  Tables smaller than the required sample
are counted exactly in one pass.

The work per table is one partial aggregation over a sample: eight counters
per column, no shuffle beyond the final one-row merge, so the cost falls with
the sampling rate while the error bound stays fixed as the data grows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maskwell.functions import rules
from maskwell.functions.text import is_scannable
from maskwell.operators.detect import Table, columns_frame, full_counts

OVERSAMPLE = 1.1


def required_sample(pairs: int, error: float, confidence: float) -> int:
    """Sampled values per column that bound every estimate at once (Hoeffding
    with a union bound over ``pairs`` estimates)."""
    return math.ceil(math.log(2 * max(pairs, 1) / (1 - confidence)) / (2 * error * error))


def _subset(table: Table, ordinals: Sequence[int]) -> Table:
    fields = table.profiled()
    return Table(table.name, table.df, table.order_by, tuple(fields[o - 1].name for o in ordinals))


def _collect_wide(parts: Sequence[tuple[Table, Sequence[int]]], patterns
                  ) -> dict[tuple[str, int], tuple[int, ...]]:
    """Wide counts of the listed columns of several tables in one job, collected
    as ``{(table, ordinal): (n_values, m0, ...)}`` - one row per column."""
    if not parts:
        return {}
    n_pat = len(patterns)
    frames = [full_counts(_subset(t, ords), patterns) for t, ords in parts]
    back = {t.name: ords for t, ords in parts}
    wide = frames[0]
    for f in frames[1:]:
        wide = wide.unionByName(f)
    return {(r["table_name"], back[r["table_name"]][r["ordinal"] - 1]):
            (r["n_values"], *[r[f"m{j}"] for j in range(n_pat)]) for r in wide.collect()}


def approx_rates(tables: Sequence[Table], error: float = 0.01, confidence: float = 0.99,
                 seed: int = 17, patterns=rules.VALUE_PATTERNS) -> DataFrame:
    """``table_name, column_name, category, match_rate`` for every scannable
    column and pattern; ``match_rate`` is null for a column without values."""
    tables = list(tables)
    spark = tables[0].df.sparkSession
    scannable = {t.name: [i + 1 for i, f in enumerate(t.profiled()) if is_scannable(f.dataType)]
                 for t in tables}
    need = required_sample(sum(len(v) for v in scannable.values()) * len(patterns), error,
                           confidence)
    first, sampled = [], []
    for t in tables:
        if not scannable[t.name]:
            continue
        n_rows = t.df.count()
        rate = min(1.0, OVERSAMPLE * need / n_rows) if n_rows else 1.0
        if rate < 1.0:
            sampled.append(t)
            t = Table(t.name, t.df.sample(False, rate, seed), t.order_by, t.columns)
        first.append((t, scannable[t.name]))
    counts = _collect_wide(first, patterns)
    # Columns whose sample holds too few values are counted exactly.
    short = [(t, [o for o in scannable[t.name] if counts[(t.name, o)][0] < need]) for t in sampled]
    counts.update(_collect_wide([(t, ords) for t, ords in short if ords], patterns))
    rows = [(name, o, cat, m / n if n else None)
            for (name, o), (n, *matches) in counts.items() for cat, m in zip(patterns, matches)]
    est = spark.createDataFrame(rows, "table_name string, ordinal int, category string, "
                                      "match_rate double")
    return (columns_frame(spark, tables).where("values_scanned")
            .join(est, ["table_name", "ordinal"])
            .select("table_name", "column_name", "category", "match_rate"))
