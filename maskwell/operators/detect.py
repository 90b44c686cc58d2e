"""Detection: which columns hold identifiers, by header and by value.

A column is matched two ways:

* **header layer** - every category of the keyword catalog with a keyword that
  occurs in the lower-cased column name;
* **value layer** - every value pattern that matches at least half of the
  column's sample (its first ``sample_size`` non-missing values in a stated row
  order) or, in a full scan, half of all its non-missing values.

Both layers merge into a *profile*: one row per column with the categories
found, the layers that found them, a confidence and a flag.

Physical shape.  A sampled profile is one scan of the table: each row is turned
into ``(ordinal, value)`` pairs by a generator inside the scan stage, missing
cells are dropped, and a ``row_number() <= n`` filter over
``partitionBy(ordinal)`` lets Spark insert a partial per-partition group limit
before the shuffle, so at most ``n`` rows per column and partition cross the
network.  A full scan is a single global aggregation with eight counters per
column and no generator at all.  Both results have one row per column, which
is all that later stages (scores, policies, reports) read.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from maskwell.functions import rules
from maskwell.functions.text import as_text, is_missing, is_scannable, named, present, strip

PROFILE_SCHEMA = ("table_name string, ordinal int, column_name string, phi_types array<string>, "
                  "methods array<string>, confidence string, flagged boolean, values_scanned boolean")

def _empty() -> Column:
    return F.array().cast("array<string>")


# ---- header layer ----------------------------------------------------------

def header_hits(name: Column, catalog=rules.HEADER_KEYWORDS) -> Column:
    """Categories whose keyword occurs in the lower-cased name, in catalog order."""
    low = F.lower(name)
    picks = [F.when(reduce(lambda a, b: a | b, [low.contains(F.lit(w)) for w in words]), F.lit(cat))
             for cat, words in catalog.items()]
    return F.array_compact(F.array(*picks))


# ---- value layer -----------------------------------------------------------

def pattern_flags(value: Column, patterns=rules.VALUE_PATTERNS) -> list[Column]:
    """One boolean per pattern: does the stripped value match it whole?"""
    return stripped_flags(strip(value), patterns)


def stripped_flags(stripped: Column, patterns=rules.VALUE_PATTERNS) -> list[Column]:
    """One boolean per pattern over an already stripped value.  Aggregations
    strip each value once in a projection below them and test the result."""
    return [stripped.rlike(p) for p in patterns.values()]


STRIPPED = "__stripped"


def with_stripped(df: DataFrame, value: str = "value") -> DataFrame:
    """Add the stripped text of ``value`` as a column, computed once per row."""
    return df.withColumn(STRIPPED, strip(F.col(value)))


def _match_counts(patterns) -> list[Column]:
    """Match counters over the ``with_stripped`` column."""
    return [F.count_if(flag).cast("long").alias(f"m{i}")
            for i, flag in enumerate(stripped_flags(F.col(STRIPPED), patterns))]


def hit(n_values: Column, n_matches: Column, share: float = rules.HIT_SHARE) -> Column:
    """A pattern hits when the sample is non-empty and the match share reaches ``share``."""
    return (n_values > 0) & (n_matches >= n_values * F.lit(share))


def value_hits(patterns=rules.VALUE_PATTERNS, share: float = rules.HIT_SHARE) -> Column:
    """Hit categories of a wide count row (``n_values``, ``m0``..``m6``), in pattern order."""
    picks = [F.when(hit(F.col("n_values"), F.col(f"m{i}"), share), F.lit(cat))
             for i, cat in enumerate(patterns)]
    return F.array_compact(F.array(*picks))


def rates_long(wide: DataFrame, keys: Sequence[str], patterns=rules.VALUE_PATTERNS,
               share: float = rules.HIT_SHARE) -> DataFrame:
    """Turn wide counts into one row per (keys, category) with ``hit``."""
    items = [F.struct(F.lit(cat).alias("category"), F.col(f"m{i}").alias("n_matches"))
             for i, cat in enumerate(patterns)]
    return (wide.select(*keys, "n_values", F.inline(F.array(*items)))
            .withColumn("hit", hit(F.col("n_values"), F.col("n_matches"), share)))


# ---- columns and values -------------------------------------------------------

@dataclass(frozen=True)
class Table:
    """A table to profile: its name, data, row order and profiled columns.

    ``order_by`` names the columns that give the row order of the sample; ties
    are broken by the value text.  ``columns`` defaults to every column; order
    columns that are not in ``columns`` are read but never profiled.
    """

    name: str
    df: DataFrame
    order_by: tuple[str, ...] = ()
    columns: tuple[str, ...] | None = None

    def profiled(self) -> list[T.StructField]:
        fields = {f.name: f for f in self.df.schema.fields}
        names = self.columns if self.columns is not None else tuple(fields)
        return [fields[n] for n in names]


def columns_frame(spark: SparkSession, tables: Iterable[Table]) -> DataFrame:
    """One row per profiled column: ``table_name``, ``ordinal`` (1-based),
    ``column_name`` and ``values_scanned``.  Built from schemas only."""
    rows = [(t.name, i + 1, f.name, is_scannable(f.dataType))
            for t in tables for i, f in enumerate(t.profiled())]
    return spark.createDataFrame(
        rows, "table_name string, ordinal int, column_name string, values_scanned boolean")


def long_values(table: Table, keep_missing: bool = False, only: Iterable[str] | None = None) -> DataFrame:
    """The table as ``(table_name, ordinal, o0.., value)`` rows, values as
    text, missing cells dropped unless ``keep_missing``; of the columns ``only``, if given."""
    df = table.df
    dtypes = dict((f.name, f.dataType) for f in df.schema.fields)
    orders = [named(c).alias(f"o{i}") for i, c in enumerate(table.order_by)]
    items = [F.struct(F.lit(i + 1).alias("ordinal"), as_text(named(f.name), f.dataType).alias("value"))
             for i, f in enumerate(table.profiled()) if is_scannable(dtypes[f.name]) and (only is None or f.name in only)]
    if not items:
        empty = ", ".join([f"o{i} string" for i in range(len(orders))] + ["ordinal int", "value string"])
        return df.sparkSession.createDataFrame([], f"table_name string, {empty}")
    out = df.select(F.lit(table.name).alias("table_name"), *orders, F.inline(F.array(*items)))
    if not keep_missing:
        out = out.where(~is_missing(F.col("value")))
    return out


def first_rows(table: Table, size: int, missing_is_null_only: bool = False) -> list[tuple[Table, list[str]]]:
    """Parts of a table that hold the first ``size`` values of its columns: the rows up to some key,
    and the columns that have enough values there.

    Values are counted by ranges of the key, of which each is four times as large as the one
    before.  Only columns with few values in the first quarter of the keys keep all rows."""
    columns = [f for f in table.profiled() if is_scannable(f.dataType)]
    kind = table.df.select(*map(named, table.order_by)).schema.fields
    if len(kind) != 1 or not isinstance(kind[0].dataType, (T.IntegralType, T.DecimalType)) or not columns:
        return [(table, [f.name for f in columns])]
    key = named(table.order_by[0])
    least, most = table.df.agg(F.min(key), F.max(key)).first()
    if least is None:
        return [(table, [f.name for f in columns])]
    cuts = sorted({int(least + (most - least) // 4 ** i) for i in range(5, 0, -1)})
    place = sum((F.when(key > cut, 1).otherwise(0) for cut in cuts), F.lit(0))
    text = lambda f: as_text(named(f.name), f.dataType)
    held = lambda f: text(f).isNotNull() if missing_is_null_only else ~is_missing(text(f))
    counts = sorted(table.df.groupBy(place.alias("place"))
                    .agg(*[F.count_if(held(f)) for f in columns]).collect())
    parts: dict[int | None, list[str]] = {}
    for i, f in enumerate(columns):
        seen, bound = 0, None
        for row in counts:
            seen += row[i + 1]
            if seen >= size and row[0] < len(cuts):
                bound = cuts[row[0]]
                break
        parts.setdefault(bound, []).append(f.name)
    return [(table if bound is None else replace(table, df=table.df.where(key.isNull() | (key <= bound))), names)
            for bound, names in parts.items()]


def sample_values(table: Table, size: int = rules.SAMPLE_SIZE, missing_is_null_only: bool = False
                  ) -> DataFrame:
    """The first ``size`` non-missing values of each column in the table's row
    order, ties broken by the value text: ``(table_name, ordinal, position, value)``.

    Only the rows that can hold them are sorted.  ``missing_is_null_only`` drops only nulls (used to
    re-scan masked outputs, where missing cells are already null)."""
    long = reduce(DataFrame.unionByName, [long_values(part, missing_is_null_only, names)
                                          for part, names in first_rows(table, size, missing_is_null_only)])
    if missing_is_null_only:
        long = long.where(F.col("value").isNotNull())
    orders = [F.col(f"o{i}").asc_nulls_first() for i in range(len(table.order_by))]
    w = Window.partitionBy("table_name", "ordinal").orderBy(*orders, F.col("value"))
    return (long.withColumn("position", F.row_number().over(w))
            .where(F.col("position") <= size)
            .select("table_name", "ordinal", "position", "value"))


def sample_counts(samples: DataFrame, keys: Sequence[str] = ("table_name", "ordinal"),
                  patterns=rules.VALUE_PATTERNS) -> DataFrame:
    """Wide pattern counts per sampled column: ``keys``, ``n_values``, ``m0``..``m6``."""
    return with_stripped(samples).groupBy(*keys).agg(F.count("value").alias("n_values"),
                                                     *_match_counts(patterns))


def full_counts(table: Table, patterns=rules.VALUE_PATTERNS) -> DataFrame:
    """Wide pattern counts over every non-missing value of every column, in one
    global aggregation: ``table_name``, ``ordinal``, ``n_values``, ``m0``..``m6``."""
    df = table.df
    texts, aggs, items = [], [], []
    n_pat = len(patterns)
    for i, f in enumerate(table.profiled()):
        if not is_scannable(f.dataType):
            continue
        v = present(as_text(named(f.name), f.dataType))
        texts += [v.alias(f"v{i}"), strip(v).alias(f"s{i}")]
        aggs.append(F.count(f"v{i}").alias(f"c{i}_n"))
        for j, flag in enumerate(stripped_flags(F.col(f"s{i}"), patterns)):
            aggs.append(F.count_if(flag).alias(f"c{i}_m{j}"))
        items.append(F.struct(F.lit(i + 1).alias("ordinal"), F.col(f"c{i}_n").alias("n_values"),
                              *[F.col(f"c{i}_m{j}").cast("long").alias(f"m{j}") for j in range(n_pat)]))
    if not items:
        cols = ", ".join(["table_name string, ordinal int, n_values long"]
                         + [f"m{j} long" for j in range(n_pat)])
        return df.sparkSession.createDataFrame([], cols)
    return (df.select(*texts).agg(*aggs)
            .select(F.lit(table.name).alias("table_name"), F.inline(F.array(*items))))


# ---- profile -------------------------------------------------------------------

def assemble(columns: DataFrame, wide: DataFrame, keys: Sequence[str] = ("table_name", "ordinal"),
             values_only: bool = False, patterns=rules.VALUE_PATTERNS,
             share: float = rules.HIT_SHARE, catalog=rules.HEADER_KEYWORDS) -> DataFrame:
    """Merge the header layer of ``columns`` with the value counts of ``wide``
    (a column missing from ``wide`` has no value hits) into profile rows."""
    joined = columns.join(wide, list(keys), "left")
    kw = _empty() if values_only else header_hits(F.col("column_name"), catalog)
    rx = F.coalesce(value_hits(patterns, share), _empty())
    has_kw, has_rx = F.size(F.col("kw")) > 0, F.size(F.col("rx")) > 0
    return (joined.select("*", kw.alias("kw"), rx.alias("rx"))
            .select(*[c for c in columns.columns if c != "values_scanned"],
                    F.array_distinct(F.concat("kw", "rx")).alias("phi_types"),
                    F.array_compact(F.array(F.when(has_kw, F.lit("keyword")),
                                            F.when(has_rx, F.lit("regex")))).alias("methods"),
                    F.when(has_kw & has_rx, "High").when(has_kw | has_rx, "Medium")
                    .otherwise("Low").alias("confidence"),
                    (F.size(F.array_distinct(F.concat("kw", "rx"))) > 0).alias("flagged"),
                    *(["values_scanned"] if "values_scanned" in columns.columns else [])))


def profile(tables: Sequence[Table], sample_size: int | None = rules.SAMPLE_SIZE,
            values_only: bool = False, patterns=rules.VALUE_PATTERNS,
            share: float = rules.HIT_SHARE, catalog=rules.HEADER_KEYWORDS,
            missing_is_null_only: bool = False) -> DataFrame:
    """Column profile of one or more tables.

    ``sample_size=None`` scans every value instead of a sample (row order then
    never matters).  ``values_only`` skips the header layer, as when re-scanning
    masked output whose headers still name identifiers."""
    tables = list(tables)
    spark = tables[0].df.sparkSession
    cols = columns_frame(spark, tables)
    parts = []
    for t in tables:
        if sample_size is None:
            parts.append(full_counts(t, patterns))
        else:
            parts.append(sample_counts(sample_values(t, sample_size, missing_is_null_only),
                                       patterns=patterns))
    wide = reduce(DataFrame.unionByName, parts)
    return assemble(cols, wide, values_only=values_only, patterns=patterns, share=share,
                    catalog=catalog)


def header_categories(spark: SparkSession, tables: Sequence[Table],
                      catalog=rules.HEADER_KEYWORDS) -> DataFrame:
    """Header layer alone: ``table_name, ordinal, column_name, categories``."""
    return (columns_frame(spark, tables)
            .select("table_name", "ordinal", "column_name",
                    header_hits(F.col("column_name"), catalog).alias("categories")))


def pattern_rates(tables: Sequence[Table], sample_size: int | None = rules.SAMPLE_SIZE,
                  patterns=rules.VALUE_PATTERNS, share: float = rules.HIT_SHARE) -> DataFrame:
    """One row per (table, column, category) with ``n_values``, ``n_matches`` and
    ``hit``, over the sample or (``sample_size=None``) over every value.  Columns
    without any value still get their rows, with zero counts."""
    tables = list(tables)
    spark = tables[0].df.sparkSession
    cols = columns_frame(spark, tables).where("values_scanned")
    parts = []
    for t in tables:
        if sample_size is None:
            parts.append(full_counts(t, patterns))
        else:
            parts.append(sample_counts(sample_values(t, sample_size), patterns=patterns))
    wide = reduce(DataFrame.unionByName, parts)
    zero = F.lit(0).cast("long")
    filled = cols.join(wide, ["table_name", "ordinal"], "left").select(
        "table_name", "ordinal", "column_name",
        F.coalesce("n_values", zero).alias("n_values"),
        *[F.coalesce(f"m{j}", zero).alias(f"m{j}") for j in range(len(patterns))])
    return rates_long(filled, ["table_name", "ordinal", "column_name"], patterns, share)


def flagged_findings(prof: DataFrame) -> DataFrame:
    """Flagged columns with their categories and methods joined by ``', '``."""
    return prof.where("flagged").select(
        "table_name", "column_name",
        F.array_join("phi_types", ", ").alias("phi_types"),
        F.array_join("methods", ", ").alias("methods"), "confidence")


def clean_columns(prof: DataFrame) -> DataFrame:
    """Columns that detection leaves unflagged."""
    return prof.where(~F.col("flagged")).select("table_name", "column_name", "ordinal")


def categories_found(prof: DataFrame) -> DataFrame:
    """Distinct categories over the flagged columns of each table, with the
    number of columns holding each."""
    return (prof.where("flagged").select("table_name", F.explode("phi_types").alias("category"))
            .groupBy("table_name", "category").agg(F.count("*").alias("n_columns")))


def disagreement(sampled: DataFrame, full: DataFrame) -> DataFrame:
    """Columns whose sampled and full-scan profiles differ in types or confidence."""
    a = sampled.select("table_name", "column_name", F.col("phi_types").alias("sampled_types"),
                       F.col("confidence").alias("sampled_confidence"))
    b = full.select("table_name", "column_name", F.col("phi_types").alias("full_types"),
                    F.col("confidence").alias("full_confidence"))
    return (a.join(b, ["table_name", "column_name"])
            .where((F.col("sampled_types") != F.col("full_types"))
                   | (F.col("sampled_confidence") != F.col("full_confidence")))
            .select("table_name", "column_name", "sampled_types", "full_types",
                    "sampled_confidence", "full_confidence"))


def profile_columns(kw: Column, rx: Column) -> list[Column]:
    """Profile fields from header hits ``kw`` and value hits ``rx`` (arrays)."""
    has_kw, has_rx = F.size(kw) > 0, F.size(rx) > 0
    types = F.array_distinct(F.concat(kw, rx))
    return [types.alias("phi_types"),
            F.array_compact(F.array(F.when(has_kw, F.lit("keyword")),
                                    F.when(has_rx, F.lit("regex")))).alias("methods"),
            F.when(has_kw & has_rx, "High").when(has_kw | has_rx, "Medium").otherwise("Low")
            .alias("confidence"),
            (F.size(types) > 0).alias("flagged")]


def grouped_profile(cells: DataFrame, keys: Sequence[str], order_col: str,
                    size: int = rules.SAMPLE_SIZE, patterns=rules.VALUE_PATTERNS,
                    share: float = rules.HIT_SHARE, catalog=rules.HEADER_KEYWORDS) -> DataFrame:
    """Profile many small tables held as long-form cells in one pass.

    ``cells`` has ``keys``, ``ordinal``, ``column_name``, ``order_col`` and
    ``value`` (null when missing); header rows carry ``order_col = 0`` and a
    null value, so a column without data still has its name.  The first
    ``size`` non-missing values per (keys, ordinal) form the sample."""
    kept = cells.where((F.col(order_col) == 0) | F.col("value").isNotNull())
    w = Window.partitionBy(*keys, "ordinal").orderBy(F.col(order_col), F.col("value"))
    # Every column has exactly one header row, which sorts first: position 1.
    sample = kept.withColumn("__pos", F.row_number().over(w)).where(F.col("__pos") <= size + 1)
    wide = with_stripped(sample).groupBy(*keys, "ordinal").agg(
        F.max(F.when(F.col(order_col) == 0, F.col("column_name"))).alias("column_name"),
        F.count("value").alias("n_values"), *_match_counts(patterns))
    return wide.select(*keys, "ordinal", "column_name",
                       *profile_columns(header_hits(F.col("column_name"), catalog),
                                        F.coalesce(value_hits(patterns, share), _empty())))
