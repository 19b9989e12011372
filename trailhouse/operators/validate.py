"""Validation and reconciliation checks between and within layers.

Checks that count several things fuse them into one aggregate per input, and
one-row answers from different tables are combined by a union and a tiny
aggregate rather than a join. Checks that should find nothing on healthy data
are written so they can fire: feed them unfiltered rows to see them work.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailhouse.functions import dates, patterns
from trailhouse.schemas import DEDUP_KEYS, KEY_COLUMNS

SPEED_COLUMN = "athlete_average_speed"


def _speed() -> Column:
    return F.col(SPEED_COLUMN)


def counts_row(tables: dict[str, DataFrame], conditions: dict[str, Column] | None = None) -> DataFrame:
    """One row with a count per name, of all rows or of those meeting the name's condition.

    Names that share a DataFrame are counted in one scan of it.
    """
    conditions = conditions or {}
    frames = {id(df): df for df in tables.values()}
    parts = []
    for key, df in frames.items():
        names = [name for name, table in tables.items() if id(table) == key]
        counts = [F.count_if(conditions.get(name, F.lit(True))).alias(name) for name in names]
        named = F.array(*[F.struct(F.lit(name).alias("k"), F.col(name).alias("n")) for name in names])
        parts.append(df.agg(*counts).select(F.inline(named)))
    unioned = reduce(DataFrame.unionByName, parts)
    return unioned.agg(*[F.max(F.when(F.col("k") == name, F.col("n"))).alias(name) for name in tables])


def _stack(one_row: DataFrame, names: list[str], key: str, value: str) -> DataFrame:
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return one_row.select(F.expr(f"stack({len(names)}, {pairs}) as ({key}, {value})"))


def layer_loss(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Rows in each layer, rows dropped and the percentage dropped."""
    c = counts_row({"bronze_rows": bronze, "silver_rows": silver})
    dropped = F.col("bronze_rows") - F.col("silver_rows")
    return c.select(
        "bronze_rows",
        "silver_rows",
        dropped.alias("rows_dropped"),
        F.when(F.col("bronze_rows") > 0, dropped * 100.0 / F.col("bronze_rows")).alias("percent_dropped"),
    )


def rule_conditions() -> dict[str, Column]:
    """Per silver rule, the condition of a row that breaks it."""
    length = F.col("event_distance_length")
    perf = F.col("athlete_performance")
    return {
        "country_xxx": F.col("athlete_country") == patterns.UNKNOWN_COUNTRY,
        "day_event": length.rlike(patterns.DAY_UNIT),
        "stage_event": length.contains("/"),
        "multi_day_performance": perf.rlike(patterns.MULTI_DAY),
        "null_event_date": F.col("event_date").isNull(),
        "bad_speed": _speed().isNull() | (_speed() <= 0),
        "null_speed": _speed().isNull(),
        "null_speed_km_event": _speed().isNull() & length.rlike(patterns.KM),
    }


def rule_violations(silver: DataFrame) -> DataFrame:
    """Silver rows breaking each cleaning rule, all rules listed."""
    conds = rule_conditions()
    one = silver.agg(*[F.count_if(c).alias(n) for n, c in conds.items()])
    return _stack(one, list(conds), "rule", "violations")


def is_cross_month(dates_text: Column | None = None) -> Column:
    """Whether the date text is a range crossing a month boundary."""
    text = F.col("event_dates") if dates_text is None else dates_text
    return text.rlike(patterns.CROSS_MONTH)


def cross_month_counts(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Cross-month date-range rows in bronze and in silver."""
    c = counts_row(
        {"bronze": bronze, "silver": silver},
        {"bronze": is_cross_month(), "silver": is_cross_month()},
    )
    return _stack(c, ["bronze", "silver"], "layer", "rows")


def cross_month_by_year(bronze: DataFrame) -> DataFrame:
    """Cross-month rows per final four-digit year, most first."""
    year = F.regexp_extract(F.col("event_dates"), r"(\d{4})\z", 1)
    return (
        bronze.filter(is_cross_month())
        .groupBy(year.alias("year"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), "year")
    )


def cross_month_by_month(bronze: DataFrame) -> DataFrame:
    """Cross-month rows per two-digit start month, most first."""
    month = F.regexp_extract(F.col("event_dates"), r"^\d{2}\.(\d{2})\.", 1)
    return (
        bronze.filter(is_cross_month())
        .groupBy(month.alias("start_month"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), "start_month")
    )


def cross_month_by_distance(bronze: DataFrame, n: int = 20) -> DataFrame:
    """The n length labels with most cross-month rows."""
    return (
        bronze.filter(is_cross_month())
        .groupBy("event_distance_length")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col("event_distance_length").asc_nulls_first())
        .limit(n)
    )


def cross_month_net_loss(bronze: DataFrame) -> DataFrame:
    """Cross-month rows passing the stage, day, country and multi-day rules."""
    length = F.col("event_distance_length")
    passes = (
        is_cross_month()
        & ~length.contains("/")
        & ~length.rlike(patterns.DAY_UNIT)
        & (F.col("athlete_country") != patterns.UNKNOWN_COUNTRY)
        & ~F.col("athlete_performance").rlike(patterns.MULTI_DAY)
    )
    return bronze.agg(F.count_if(passes).alias("count"))


def _distinct_with_null(column: str) -> Column:
    c = F.col(column)
    return (F.count_distinct(c) + F.coalesce(F.max(F.when(c.isNull(), 1).otherwise(0)), F.lit(0))).cast("long")


def key_cardinalities(silver: DataFrame) -> DataFrame:
    """Distinct names and keys (a NULL counts as one) against total rows.

    Keys are counted in binary form, half as long as their hexadecimal text.
    """
    binary = silver.select("event_name", *[F.unhex(c).alias(c) for c in KEY_COLUMNS])
    return binary.agg(
        _distinct_with_null("event_name").alias("event_names"),
        _distinct_with_null("event_id").alias("event_ids"),
        _distinct_with_null("athlete_id").alias("athlete_ids"),
        _distinct_with_null("result_id").alias("result_ids"),
        F.count(F.lit(1)).alias("total_rows"),
    )


def duplicate_groups(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Key groups holding more than one row, and total rows."""
    keys = keys or DEDUP_KEYS
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.count_if(F.col("_n") > 1).alias("duplicate_groups"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("total_rows"),
    )


def country_case_variants(df: DataFrame) -> DataFrame:
    """Upper-cased countries reached from more than one distinct spelling."""
    spellings = df.filter(F.col("athlete_country").isNotNull()).select("athlete_country").distinct()
    return (
        spellings.groupBy(F.upper("athlete_country").alias("upper"))
        .agg(F.count(F.lit(1)).alias("count"))
        .filter(F.col("count") > 1)
        .orderBy(F.col("count").desc(), "upper")
    )


def gender_mismatch(df: DataFrame) -> Column:
    category = F.col("athlete_age_category")
    gender = F.col("athlete_gender")
    return (category.startswith("F") & (gender == "M")) | (category.startswith("M") & (gender == "F"))


def gender_category_mismatches(df: DataFrame) -> DataFrame:
    """Rows whose category prefix contradicts the gender, per (category, gender)."""
    return (
        df.filter(gender_mismatch(df))
        .groupBy("athlete_age_category", "athlete_gender")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .orderBy(F.col("cnt").desc(), "athlete_age_category", "athlete_gender")
    )


def unparsed_date_count(bronze: DataFrame) -> DataFrame:
    """Rows the archived range rule leaves without a date, NULL text included."""
    return bronze.agg(
        F.count_if(dates.legacy_start_date(F.col("event_dates")).isNull()).alias("count")
    )


def silver_validation_report(silver: DataFrame, min_year: int = 1900, max_year: int = 2010,
                             min_speed: float = 0.5, max_speed: float = 20.0) -> DataFrame:
    """Every silver invariant with its violations and whether it passed."""
    conds = rule_conditions()
    year = F.col("athlete_year_of_birth")
    row_checks = {
        **conds,
        "birth_year_range": year.isNotNull() & ~year.between(min_year, max_year),
        "speed_range": ~_speed().between(min_speed, max_speed),
        "gender_mismatch": gender_mismatch(silver),
    }
    one = silver.agg(
        (F.count(F.lit(1)) - F.count_distinct("result_id")).alias("result_id_unique"),
        *[F.count_if(c).alias(n) for n, c in row_checks.items()],
    )
    names = ["result_id_unique", *conds, "birth_year_range", "speed_range", "gender_mismatch"]
    stacked = _stack(one, names, "check", "violations")
    dups = _stack(duplicate_groups(silver).select("duplicate_groups"), ["duplicate_groups"], "check", "violations")
    order = {n: i for i, n in enumerate([*names[:-1], "duplicate_groups", "gender_mismatch"])}
    ordering = F.create_map(*[x for n, i in order.items() for x in (F.lit(n), F.lit(i))])
    return (
        stacked.unionByName(dups)
        .select("check", F.col("violations").cast("long").alias("violations"))
        .withColumn("passed", F.col("violations") == 0)
        .orderBy(ordering[F.col("check")])
    )


def dimension_grain(dim_event: DataFrame, dim_athlete: DataFrame) -> DataFrame:
    """Rows against distinct non-NULL keys for both dimensions."""
    def one(df: DataFrame, name: str, key: str) -> DataFrame:
        return df.agg(
            F.lit(name).alias("dimension"),
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(key).alias("distinct_keys"),
        )

    return one(dim_event, "dim_event", "event_id").unionByName(one(dim_athlete, "dim_athlete", "athlete_id"))


def fact_row_parity(silver: DataFrame, fact: DataFrame) -> DataFrame:
    """Silver rows against fact rows."""
    return counts_row({"silver_rows": silver, "fact_rows": fact})


def mart_fanout(fact: DataFrame, distance_mart: DataFrame, time_mart: DataFrame) -> DataFrame:
    """Fact rows of each type against the rows of that type's mart."""
    c = counts_row(
        {"fd": fact, "ft": fact, "md": distance_mart, "mt": time_mart},
        {"fd": F.col("event_type") == "distance", "ft": F.col("event_type") == "time"},
    )
    return c.select(
        F.inline(
            F.array(
                F.struct(F.lit("distance").alias("event_type"), F.col("fd").alias("fact_rows"), F.col("md").alias("mart_rows")),
                F.struct(F.lit("time").alias("event_type"), F.col("ft").alias("fact_rows"), F.col("mt").alias("mart_rows")),
            )
        )
    )


def mart_completeness(fact: DataFrame, distance_mart: DataFrame, time_mart: DataFrame) -> DataFrame:
    """Rows of both marts together against fact rows."""
    c = counts_row({"md": distance_mart, "mt": time_mart, "fact_rows": fact})
    return c.select((F.col("md") + F.col("mt")).alias("mart_rows"), "fact_rows")


def duplicate_dimension_rows(dim: DataFrame, key: str = "athlete_id") -> DataFrame:
    """Every row of a key held by more than one row, with that key's row count.

    A dimension key holds a handful of rows at most, so a window per key is
    cheap and avoids a second scan of the dimension.
    """
    counted = dim.withColumn("count", F.count(F.lit(1)).over(Window.partitionBy(key)))
    return counted.filter(F.col("count") > 1).orderBy(*[F.col(c).asc_nulls_first() for c in dim.columns])


def silver_mart_parity(silver: DataFrame, distance_mart: DataFrame, time_mart: DataFrame) -> DataFrame:
    """Silver rows of each type against the rows of that type's mart."""
    c = counts_row(
        {"sd": silver, "st": silver, "md": distance_mart, "mt": time_mart},
        {"sd": F.col("event_type") == "distance", "st": F.col("event_type") == "time"},
    )
    return c.select(
        F.inline(
            F.array(
                F.struct(F.lit("distance").alias("event_type"), F.col("sd").alias("silver_rows"), F.col("md").alias("mart_rows")),
                F.struct(F.lit("time").alias("event_type"), F.col("st").alias("silver_rows"), F.col("mt").alias("mart_rows")),
            )
        )
    )


def mixed_type_events(silver: DataFrame) -> DataFrame:
    """Event keys whose rows carry more than one distinct event type."""
    return (
        silver.groupBy("event_id")
        .agg(F.count_distinct("event_type").alias("type_count"))
        .filter(F.col("type_count") > 1)
    )


def mixed_type_event_rows(silver: DataFrame, n: int = 20) -> DataFrame:
    """The first n rows of mixed-type events, by id, name, date, type, length."""
    cols = ["event_id", "event_name", "event_date", "event_type", "event_distance_length"]
    return (
        silver.join(mixed_type_events(silver).select("event_id"), "event_id", "left_semi")
        .select(*cols)
        .orderBy(*[F.col(c).asc_nulls_first() for c in cols])
        .limit(n)
    )


def gold_reconciliation_report(
    silver: DataFrame,
    dim_event: DataFrame,
    dim_athlete: DataFrame,
    fact: DataFrame,
    distance_mart: DataFrame,
    time_mart: DataFrame,
) -> DataFrame:
    """Expected against actual row counts across the star schema."""
    def agg_of(df: DataFrame, *cols: Column) -> DataFrame:
        return df.agg(*cols)

    ev = agg_of(dim_event, F.count_distinct("event_id").alias("e_keys"), F.count(F.lit(1)).alias("e_rows"))
    at = agg_of(dim_athlete, F.count_distinct("athlete_id").alias("a_keys"), F.count(F.lit(1)).alias("a_rows"))
    rest = counts_row(
        {"silver": silver, "fact": fact, "fd": fact, "ft": fact, "md": distance_mart, "mt": time_mart},
        {"fd": F.col("event_type") == "distance", "ft": F.col("event_type") == "time"},
    )

    def pairs(df: DataFrame, items: list[tuple[str, Column, Column]]) -> DataFrame:
        return df.select(
            F.inline(
                F.array(
                    *[
                        F.struct(F.lit(name).alias("check"), e.cast("long").alias("expected"), a.cast("long").alias("actual"))
                        for name, e, a in items
                    ]
                )
            )
        )

    report = (
        pairs(ev, [("dim_event_grain", F.col("e_keys"), F.col("e_rows"))])
        .unionByName(pairs(at, [("dim_athlete_grain", F.col("a_keys"), F.col("a_rows"))]))
        .unionByName(
            pairs(
                rest,
                [
                    ("fact_parity", F.col("silver"), F.col("fact")),
                    ("distance_mart", F.col("fd"), F.col("md")),
                    ("time_mart", F.col("ft"), F.col("mt")),
                    ("mart_total", F.col("fact"), F.col("md") + F.col("mt")),
                ],
            )
        )
    )
    return report.withColumn("passed", F.col("expected") == F.col("actual"))
