"""Profiling of any table: shape, statistics, NULLs, frequencies, samples.

Column names are arguments, so the operators work on every layer. Whole-table
answers are single aggregates turned into rows with ``inline``/``stack``; no
result passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailhouse.functions import patterns


def _rows(one_row: DataFrame, structs: list) -> DataFrame:
    """Turn one aggregated row into several, one struct each."""
    return one_row.select(F.inline(F.array(*structs)))


def table_shape(df: DataFrame) -> DataFrame:
    """One row per column: position, name, type, column count and row count."""
    counted = df.agg(F.count(F.lit(1)).alias("_rows"))
    n = len(df.schema.fields)
    structs = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.lit(n).alias("column_count"),
            F.col("_rows").alias("row_count"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return _rows(counted, structs)


def describe_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Typed count, mean, sample standard deviation, min and max per column."""
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        aggs += [
            F.count(v).alias(f"c{i}"),
            F.avg(v).alias(f"m{i}"),
            F.stddev_samp(v).alias(f"s{i}"),
            F.min(v).alias(f"lo{i}"),
            F.max(v).alias(f"hi{i}"),
        ]
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"c{i}").alias("count"),
            F.col(f"m{i}").alias("mean"),
            F.col(f"s{i}").alias("stddev"),
            F.col(f"lo{i}").alias("min"),
            F.col(f"hi{i}").alias("max"),
        )
        for i, c in enumerate(columns)
    ]
    return _rows(df.agg(*aggs), structs)


def null_counts(df: DataFrame, nonzero_only: bool = True) -> DataFrame:
    """NULLs per column in one pass; only columns with NULLs by default."""
    names = df.columns
    counted = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(names)])
    structs = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count"))
        for i, c in enumerate(names)
    ]
    out = _rows(counted, structs)
    return out.filter(F.col("null_count") > 0) if nonzero_only else out


def distinct_count(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of a column, NULL counted as one value."""
    c = F.col(column)
    return df.agg(
        (F.count_distinct(c) + F.coalesce(F.max(F.when(c.isNull(), 1).otherwise(0)), F.lit(0)))
        .cast("long")
        .alias("distinct_count")
    )


def value_frequencies(
    df: DataFrame,
    column: str,
    n: int | None = None,
    keep_null: bool = True,
    order: str = "count",
) -> DataFrame:
    """Rows per value of a column.

    ``order="count"`` sorts by count descending with the value as tie-break
    (NULL first); ``order="value"`` sorts by the value. ``n`` keeps the top n.
    """
    c = F.col(column)
    src = df if keep_null else df.filter(c.isNotNull())
    counts = src.groupBy(c.alias(column)).agg(F.count(F.lit(1)).alias("count"))
    if order == "count":
        counts = counts.orderBy(F.col("count").desc(), F.col(column).asc_nulls_first())
    elif order == "value":
        counts = counts.orderBy(F.col(column).asc_nulls_first())
    else:
        raise ValueError(f"unknown order {order!r}")
    return counts.limit(n) if n is not None else counts


def spelling_variants(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values that collide after upper-casing and trimming white space.

    Counts per raw value first, so the window only sees distinct spellings.
    """
    c = F.col(column)
    counts = df.filter(c.isNotNull()).groupBy(c.alias(column)).agg(F.count(F.lit(1)).alias("count"))
    normal = F.upper(F.regexp_replace(F.col(column), r"^\s+|\s+\z", ""))
    with_norm = counts.withColumn("normal_form", normal)
    spellings = F.count(F.lit(1)).over(Window.partitionBy("normal_form"))
    return (
        with_norm.withColumn("_spellings", spellings)
        .filter(F.col("_spellings") > 1)
        .select(column, "count", "normal_form")
        .orderBy("normal_form", column)
    )


def sentinel_count(df: DataFrame, column: str, value: str) -> DataFrame:
    """Rows whose column equals the sentinel exactly."""
    return df.agg(F.count_if(F.col(column) == value).alias("count"))


def non_numeric_values(df: DataFrame, column: str, context: list[str]) -> DataFrame:
    """Distinct non-NULL values that are not plain numbers, with context columns."""
    c = F.col(column)
    return df.filter(c.isNotNull() & ~c.rlike(patterns.NUMERIC)).select(column, *context).distinct()


def nonstandard_dates(df: DataFrame, column: str = "event_dates", n: int = 20) -> DataFrame:
    """The first n distinct non-NULL date texts that are not plain dd.MM.yyyy."""
    c = F.col(column)
    return (
        df.filter(c.isNotNull() & ~c.rlike(patterns.PLAIN_DATE))
        .select(column)
        .distinct()
        .orderBy(column)
        .limit(n)
    )


def contains_count(df: DataFrame, column: str, needle: str) -> DataFrame:
    """Rows whose column contains the text."""
    return df.agg(F.count_if(F.col(column).contains(needle)).alias("count"))


def categories_by_prefix(df: DataFrame, column: str = "athlete_age_category", prefixes: tuple[str, ...] = ("W", "M")) -> DataFrame:
    """Distinct values starting with one of the prefixes, in either case."""
    c = F.col(column)
    first = F.upper(F.substring(c, 1, 1))
    return (
        df.filter(c.isNotNull() & first.isin(*prefixes))
        .select(first.alias("prefix"), c.alias(column))
        .distinct()
        .orderBy("prefix", column)
    )


def quantile_summary(df: DataFrame, column: str, accuracy: int = 10000) -> DataFrame:
    """Exact min and max, approximate quartiles (rank error at most n/accuracy)."""
    c = F.col(column)
    q = F.percentile_approx(c, [0.25, 0.5, 0.75], accuracy)
    return df.agg(F.min(c).alias("min_speed"), q.alias("_q"), F.max(c).alias("max_speed")).select(
        "min_speed",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
        "max_speed",
    )


def column_range(df: DataFrame, column: str, low: str = "min_value", high: str = "max_value") -> DataFrame:
    """Smallest and largest non-NULL value."""
    return df.agg(F.min(column).alias(low), F.max(column).alias(high))


def date_range_samples(silver: DataFrame, n: int = 20) -> DataFrame:
    """The first n distinct (date text, parsed date) pairs of ranges kept in silver."""
    return (
        silver.filter(F.col("event_dates").contains("-"))
        .select("event_dates", "event_date")
        .distinct()
        .orderBy(F.col("event_dates").asc_nulls_first(), F.col("event_date").asc_nulls_first())
        .limit(n)
    )
