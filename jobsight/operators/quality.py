"""Profiling and data-quality checks; each returns a DataFrame instead of printing.

Per-column profiles are one aggregation over the table (one scan, partial
aggregation), reshaped into long form with ``stack`` over the single result row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobsight.functions.text import is_blank
from jobsight.operators.cleaning import blank_categories, non_blank_categories
from jobsight.operators.normalize import with_parsed_categories
from jobsight.operators.ranking import combine_rows, global_row_number
from jobsight.schema import CATEGORIES, JOB_ID, SALARY_AVG, SALARY_COLUMNS, SALARY_MAX, SALARY_MIN, UNINFORMATIVE_COLUMNS

_FLOATS = (T.DoubleType, T.FloatType)


def _is_float(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, _FLOATS)


def _q(c: str) -> Column:
    return F.col(f"`{c}`")


def _missing(df: DataFrame, c: str) -> Column:
    """Null, or NaN for floating columns."""
    col = _q(c)
    return (col.isNull() | F.isnan(col)) if _is_float(df, c) else col.isNull()


def _stack(row: DataFrame, items: list[tuple[str, ...]], names: str) -> DataFrame:
    """Reshape one wide row into len(items) long rows; each item is a tuple of SQL expressions."""
    body = ", ".join(", ".join(i) for i in items)
    return row.selectExpr(f"stack({len(items)}, {body}) as ({names})")


def _lit(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def blank_flags(df: DataFrame) -> DataFrame:
    """(column_name, position, has_blank): any null, NaN or whitespace-only value per column."""
    aggs = []
    for c in df.columns:
        dt = df.schema[c].dataType
        if isinstance(dt, T.StringType):
            cond = is_blank(_q(c))
        else:
            cond = _missing(df, c)
        aggs.append(F.bool_or(cond).alias(f"b{len(aggs)}"))
    row = df.agg(*aggs)
    items = [(_lit(c), str(i + 1), f"coalesce(b{i}, false)") for i, c in enumerate(df.columns)]
    return _stack(row, items, "column_name, position, has_blank").select(
        "column_name", F.col("position").cast("int"), "has_blank"
    )


def blank_count(df: DataFrame, col: str = CATEGORIES) -> DataFrame:
    """(n_blank, n_rows) for one column."""
    return df.agg(
        F.count_if(is_blank(F.col(col))).cast("bigint").alias("n_blank"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def non_null_counts(df: DataFrame) -> DataFrame:
    """(column_name, n_non_null, n_rows); NaN counts as missing, blank text does not."""
    aggs = [F.count_if(~_missing(df, c)).alias(f"n{i}") for i, c in enumerate(df.columns)]
    row = df.agg(F.count(F.lit(1)).alias("rows"), *aggs)
    items = [(_lit(c), f"n{i}", "rows") for i, c in enumerate(df.columns)]
    return _stack(row, items, "column_name, n_non_null, n_rows").select(
        "column_name", F.col("n_non_null").cast("bigint"), F.col("n_rows").cast("bigint")
    )


def _distinct_input(df: DataFrame, c: str) -> Column:
    col = _q(c)
    return F.when(~F.isnan(col), col) if _is_float(df, c) else col


def distinct_counts(df: DataFrame, table_name: str, approx: bool = False, rsd: float = 0.02) -> DataFrame:
    """(table_name, column_name, n_distinct): distinct non-null, non-NaN values per column.

    Exact counts run as one aggregate per column, which reads only that column; several distinct
    counts in one aggregate would copy every row once per column. ``approx`` uses HyperLogLog++
    sketches in one pass, whose memory per column is fixed whatever the table size.
    """
    if not approx:
        counts = [
            df.agg(F.count_distinct(_distinct_input(df, c)).alias("n_distinct")).select(
                F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"), "n_distinct"
            )
            for c in df.columns
        ]
        return reduce(DataFrame.union, counts)
    row = df.agg(*[F.approx_count_distinct(_distinct_input(df, c), rsd).alias(f"d{i}") for i, c in enumerate(df.columns)])
    items = [(_lit(table_name), _lit(c), f"d{i}") for i, c in enumerate(df.columns)]
    return _stack(row, items, "table_name, column_name, n_distinct")


def table_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count, column_count, column_names) per named table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            "row_count",
            F.lit(len(df.columns)).alias("column_count"),
            F.array(*[F.lit(c) for c in df.columns]).alias("column_names"),
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def inverted_salary() -> Column:
    return F.coalesce(F.col(SALARY_MIN) > F.col(SALARY_MAX), F.lit(False)) & ~F.isnan(SALARY_MIN) & ~F.isnan(SALARY_MAX)


def out_of_range_salary() -> Column:
    a, lo, hi = F.col(SALARY_AVG), F.col(SALARY_MIN), F.col(SALARY_MAX)
    below = F.coalesce((a < lo) & ~F.isnan(a) & ~F.isnan(lo), F.lit(False))
    above = F.coalesce((a > hi) & ~F.isnan(a) & ~F.isnan(hi), F.lit(False))
    return below | above


def salary_inverted(df: DataFrame) -> DataFrame:
    """Non-blank-category rows with salary_minimum > salary_maximum."""
    return non_blank_categories(df).where(inverted_salary()).select(JOB_ID, *SALARY_COLUMNS)


def salary_out_of_range(df: DataFrame) -> DataFrame:
    """Non-blank-category rows whose average lies outside their own range."""
    return non_blank_categories(df).where(out_of_range_salary()).select(JOB_ID, *SALARY_COLUMNS)


#: Types whose text tells every two values apart that aren't equal.
_TEXT_TYPES = (T.StringType(), T.BooleanType(), T.ByteType(), T.ShortType(), T.IntegerType(), T.LongType(), T.FloatType(), T.DoubleType())


def row_key(df: DataFrame) -> Column:
    """A short key that is equal for equal rows only; nulls and NaNs compare equal, as do 0.0 and -0.0.

    It is the SHA-256 digest of the values, each written with its length so that neighbours can't
    run together. Columns of types such as timestamps and arrays are kept beside it as they are.
    """
    texts, others = [], []
    for c in df.columns:
        if df.schema[c].dataType in _TEXT_TYPES:
            text = (_q(c) + F.lit(0.0) if _is_float(df, c) else _q(c)).cast("string")  # -0.0 + 0.0 is 0.0
            texts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
        else:
            others.append(_q(c))
    return F.struct(F.unhex(F.sha2(F.concat(*texts), 256)).alias("digest"), *others)


def duplicate_rows(df: DataFrame, ignore=UNINFORMATIVE_COLUMNS) -> DataFrame:
    """(n_rows, n_duplicates) over non-blank-category rows; nulls and NaNs compare equal.

    Counted as rows minus distinct rows. Only a short key of each row is shuffled, not the row.
    """
    base = non_blank_categories(df).drop(*ignore)
    return base.agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct(row_key(base)).alias("_distinct")
    ).select("n_rows", (F.col("n_rows") - F.col("_distinct")).alias("n_duplicates"))


def duplicate_keys(df: DataFrame, keys=(JOB_ID,)) -> DataFrame:
    """(n_rows, n_ids, n_repeats) over non-blank-category rows; null is one id value."""
    base = non_blank_categories(df)
    per_key = base.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.sum("_n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_ids")
    ).select(
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        "n_ids",
        (F.coalesce(F.col("n_rows"), F.lit(0)) - F.col("n_ids")).cast("bigint").alias("n_repeats"),
    )


def company_names(df: DataFrame, col: str = "postedCompany_name") -> DataFrame:
    """Distinct raw names with their rank in code-point order and their upper-case form.

    Names are ranked by a distributed sort, not a single-partition window, since the
    number of distinct names grows with the data.
    """
    names = non_blank_categories(df).where(F.col(col).isNotNull()).select(F.col(col).alias("raw_name")).distinct()
    ranked = global_row_number(names, [F.col("raw_name")], "name_rank")
    return ranked.select("raw_name", "name_rank", F.upper("raw_name").alias("upper_name"))


def describe_columns(df: DataFrame, columns, group_label: str | None = None) -> DataFrame:
    """(column_name, count, mean, std, min, p25, p50, p75, max) over non-null, non-NaN values.

    One aggregate over the table; exact quartiles by linear interpolation.
    """
    aggs = []
    for i, c in enumerate(columns):
        v = F.when(~F.isnan(F.col(c)), F.col(c))
        aggs += [
            F.count(v).alias(f"c{i}"),
            F.avg(v).alias(f"m{i}"),
            F.stddev_samp(v).alias(f"s{i}"),
            F.min(v).alias(f"lo{i}"),
            F.percentile(v, [0.25, 0.5, 0.75]).alias(f"q{i}"),
            F.max(v).alias(f"hi{i}"),
        ]
    row = df.agg(*aggs)
    items = [
        (_lit(c), f"c{i}", f"m{i}", f"s{i}", f"lo{i}", f"q{i}[0]", f"q{i}[1]", f"q{i}[2]", f"hi{i}")
        for i, c in enumerate(columns)
    ]
    out = _stack(row, items, "column_name, count, mean, std, min, p25, p50, p75, max")
    return out.select(
        "column_name",
        F.col("count").cast("bigint"),
        *[F.col(c).cast("double") for c in ("mean", "std", "min", "p25", "p50", "p75", "max")],
    )


def quarantine_reasons(parsed: str = "_parsed") -> Column:
    """The basic checks a row fails, in a fixed order; ``parsed`` holds the parsed list."""
    blank = blank_categories()
    checks = [
        ("null_id", F.col(JOB_ID).isNull()),
        ("blank_categories", blank),
        ("empty_parse", ~blank & (F.size(F.col(parsed)) == 0)),
        ("salary_inverted", inverted_salary()),
        ("salary_out_of_range", out_of_range_salary()),
    ]
    arr = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return F.filter(arr, lambda x: x.isNotNull())


def with_quarantine_reasons(df: DataFrame) -> DataFrame:
    """Every row with ``reasons``, the list of basic checks it fails (maybe empty)."""
    parsed = with_parsed_categories(df, target="_parsed")
    return parsed.withColumn("reasons", quarantine_reasons("_parsed")).drop("_parsed")


def quality_report(df: DataFrame) -> DataFrame:
    """(check_name, n) for the raw postings' checks, from two aggregates.

    Counts of rows, blanks, empty parses and salary inconsistencies come from one
    scan; duplicate rows and repeated ids need their own distinct aggregates.
    """
    blank = blank_categories()
    nb = ~blank
    parsed = with_parsed_categories(df.select(CATEGORIES, *SALARY_COLUMNS), target="_parsed")
    simple = parsed.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(blank).alias("blank_categories"),
        F.count_if(nb & (F.size("_parsed") == 0)).alias("empty_parse"),
        F.count_if(nb & inverted_salary()).alias("salary_inverted"),
        F.count_if(nb & out_of_range_salary()).alias("salary_out_of_range"),
    )
    dup = duplicate_rows(df).select("n_duplicates")
    keys = duplicate_keys(df).select("n_repeats")
    row = combine_rows(simple, dup, keys)
    names = ["rows", "blank_categories", "empty_parse", "salary_inverted", "salary_out_of_range"]
    items = [(_lit(n), n) for n in names] + [(_lit("duplicate_rows"), "n_duplicates"), (_lit("repeated_ids"), "n_repeats")]
    return _stack(row, items, "check_name, n").select("check_name", F.col("n").cast("bigint"))


SOURCE_TYPE_NAMES = {
    T.StringType: "string",
    T.IntegerType: "int",
    T.LongType: "bigint",
    T.DoubleType: "double",
    T.FloatType: "float",
    T.BooleanType: "boolean",
    T.ShortType: "smallint",
    T.ByteType: "tinyint",
}


def _type_name(dt: T.DataType) -> str:
    for k, v in SOURCE_TYPE_NAMES.items():
        if isinstance(dt, k):
            return v
    return dt.simpleString()


def schema_narrowing(
    df: DataFrame,
    ratio: float = 0.5,
    keep_text=(CATEGORIES,),
    approx: bool = False,
    sample_fraction: float | None = None,
    seed: int = 0,
) -> DataFrame:
    """(column_name, source_type, distinct_ratio, target_type) from a whole-table profile.

    Text with distinct/rows < ``ratio`` becomes 'category' (except ``keep_text``),
    integers become 'int' when every value fits 32 bits, doubles become 'float'.
    The ranges come from one aggregate, the distinct counts from ``distinct_counts``. With
    ``sample_fraction`` the profile reads a seeded row sample instead; it is faster but
    can miss values outside 32 bits, so whole-table profiling is the default.
    """
    if sample_fraction is not None:
        df = df.sample(withReplacement=False, fraction=sample_fraction, seed=seed)
    aggs = [F.count(F.lit(1)).alias("rows")]
    items = []
    for i, c in enumerate(df.columns):
        dt = df.schema[c].dataType
        name = _type_name(dt)
        target = _lit("float" if isinstance(dt, _FLOATS) else name)
        if isinstance(dt, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
            aggs += [F.min(_q(c)).cast("bigint").alias(f"lo{i}"), F.max(_q(c)).cast("bigint").alias(f"hi{i}")]
            target = f"if(coalesce(lo{i} >= -2147483648 and hi{i} <= 2147483647, true), 'int', 'bigint')"
        may_repeat = isinstance(dt, T.StringType) and c not in keep_text
        items.append((_lit(c), _lit(name), target, str(may_repeat).lower(), "rows"))
    columns = _stack(df.agg(*aggs), items, "column_name, source_type, target_type, may_repeat, rows")
    share = F.coalesce(F.try_divide(F.col("n_distinct").cast("double"), F.col("rows").cast("double")), F.lit(0.0))
    return (
        columns.join(distinct_counts(df, "", approx), "column_name")
        .withColumn("distinct_ratio", share)
        .select(
            "column_name",
            "source_type",
            "distinct_ratio",
            F.when(F.col("may_repeat") & (share < ratio), "category").otherwise(F.col("target_type")).alias("target_type"),
        )
    )


NARROW_CASTS = {"category": "string", "string": "string", "int": "int", "bigint": "bigint", "float": "float", "boolean": "boolean"}


def apply_narrowing(df: DataFrame, plan: dict[str, str]) -> DataFrame:
    """Cast columns to a type plan {column: target_type}; 'category' stays text in Spark."""
    casts = {c: F.col(f"`{c}`").cast(NARROW_CASTS.get(t, t)) for c, t in plan.items() if c in df.columns}
    return df.withColumns(casts)
