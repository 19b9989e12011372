"""Silver cleaning: normalise, parse, key, filter and deduplicate results.

Each step is a stateless projection or filter, so the same chain runs on a
batch DataFrame or on a stream. Only deduplication differs: a batch brings the
rows of an event edition together and keeps the smallest copy of each key, a
stream keeps the first copy it sees in its state store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailhouse.functions import dates, keys, measures, patterns, text
from trailhouse.rules import CURRENT_RULES, LEGACY_RULES, CleaningRules
from trailhouse.schemas import EDITION, KEY_COLUMNS, RESULT_KEY, SILVER_COLUMNS

# Silver rules in the order they apply; a dropped row is charged to the first.
RULE_NAMES = [
    "multi_day_performance",
    "day_event",
    "speed_out_of_range",
    "missing_performance",
    "invalid_country",
    "gender_mismatch",
    "missing_required",
    "duplicate",
]


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Rename every column to snake_case (``Event distance/length`` -> ``event_distance_length``)."""
    return df.toDF(*[text.snake_case(c) for c in df.columns])


def normalize_results_text(df: DataFrame, rules: CleaningRules = CURRENT_RULES) -> DataFrame:
    """Normalise country, event name, birth year and age category; add event_country."""
    country = F.col("athlete_country")
    category = F.col("athlete_age_category")
    name = text.clean_event_name(F.col("event_name"), trim=rules.trim_event_name)
    replaced = {
        "athlete_country": text.upper_country(country) if rules.upper_country else country,
        "event_name": name,
        "athlete_year_of_birth": text.bounded_birth_year(
            F.col("athlete_year_of_birth"), rules.min_birth_year, rules.max_birth_year
        ),
        "athlete_age_category": (
            text.normalize_age_category(category) if rules.normalize_category else category
        ),
    }
    cols = [replaced[c].alias(c) if c in replaced else F.col(c) for c in df.columns]
    return df.select(*cols, text.event_country(name).alias("event_country"))


def parse_results_measures(df: DataFrame) -> DataFrame:
    """Add seconds, km, hours, distance km and event type; recompute the speed."""
    perf = F.col("athlete_performance")
    length = F.col("event_distance_length")
    parsed = df.withColumns(
        {
            "performance_seconds": measures.performance_seconds(perf),
            "performance_km": measures.performance_km(perf),
            "event_hours": measures.event_hours(length),
            "event_distance_km": measures.event_distance_km(length),
            "event_type": measures.event_type(length),
        }
    )
    return parsed.withColumn(
        "athlete_average_speed",
        measures.average_speed(
            F.col("performance_km"),
            F.col("event_hours"),
            F.col("performance_seconds"),
            F.col("event_distance_km"),
        ),
    )


def parse_event_date(df: DataFrame, rules: CleaningRules = CURRENT_RULES) -> DataFrame:
    """Add ``event_date``, the start date of ``event_dates``."""
    return df.withColumn("event_date", dates.event_date(F.col("event_dates"), rules.date_ranges))


def event_key() -> Column:
    """Key of an event edition, from its name and start date."""
    return keys.hash_key(F.col("event_name"), F.col("event_date"))


def results_keys(df: DataFrame) -> DataFrame:
    """Add event_id, athlete_id (replacing the archive's person number) and result_id."""
    athlete_id = keys.hash_key(
        F.col("athlete_country"),
        F.col("athlete_year_of_birth"),
        F.col("athlete_gender"),
        F.col("athlete_age_category"),
    )
    keyed = df.withColumns({"event_id": event_key(), "athlete_id": athlete_id})
    return keyed.withColumn(
        "result_id",
        keys.hash_key(
            F.col("event_id"),
            F.col("athlete_id"),
            F.col("event_date"),
            F.col("athlete_performance"),
        ),
    )


def computed_once(df: DataFrame, but: tuple[str, ...] = ()) -> DataFrame:
    """The same rows, with every column computed before any later filter runs.

    Catalyst pushes a filter below the projection that defines its columns
    and inlines their expressions, so a filter on the parsed speed would
    evaluate every regular expression again (and generate code too large for
    the JIT). A filter is never pushed below a generator, so passing the row
    through a one-element ``inline`` makes the parse run once per row. Columns
    in ``but`` go past it, so that Spark still knows how rows are dealt by them.
    """
    return df.select(*but, F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns if c not in but]))))


def parse_results(bronze: DataFrame, rules: CleaningRules = CURRENT_RULES) -> DataFrame:
    """Every bronze row normalised and parsed, with its start date, before any key or filter."""
    return parse_event_date(parse_results_measures(normalize_results_text(bronze, rules)), rules)


def prepare_results(bronze: DataFrame, rules: CleaningRules = CURRENT_RULES) -> DataFrame:
    """Every bronze row normalised, parsed and keyed, before any filter."""
    return computed_once(results_keys(parse_results(bronze, rules)))


def rule_keep_conditions(rules: CleaningRules = CURRENT_RULES) -> list[tuple[str, Column]]:
    """(rule, condition to keep a row) in silver order, over prepared rows.

    A condition that evaluates to NULL drops the row, except in the gender
    rule, where an unknown gender or category keeps it.
    """
    perf = F.col("athlete_performance")
    length = F.col("event_distance_length")
    speed = F.col("athlete_average_speed")
    country = F.col("athlete_country")
    category = F.col("athlete_age_category")
    gender = F.col("athlete_gender")
    conds: list[tuple[str, Column]] = [
        ("multi_day_performance", ~perf.rlike(patterns.MULTI_DAY)),
        ("day_event", ~length.rlike(rules.day_pattern)),
        ("speed_out_of_range", speed.between(rules.min_speed, rules.max_speed)),
        ("missing_performance", perf.isNotNull()),
    ]
    if rules.drop_unknown_country:
        conds.append(("invalid_country", country != F.lit(rules.unknown_country)))
    if rules.drop_gender_mismatch:
        mismatch = (category.startswith("F") & (gender == "M")) | (
            category.startswith("M") & (gender == "F")
        )
        conds.append(("gender_mismatch", ~F.coalesce(mismatch, F.lit(False))))
    conds.append(
        (
            "missing_required",
            perf.isNotNull()
            & F.col("event_date").isNotNull()
            & F.col("event_type").isNotNull()
            & speed.isNotNull(),
        )
    )
    return conds


def apply_silver_rules(prepared: DataFrame, rules: CleaningRules = CURRENT_RULES) -> DataFrame:
    """Keep the prepared rows that pass every row rule."""
    keep = None
    for _, cond in rule_keep_conditions(rules):
        keep = cond if keep is None else keep & cond
    return prepared.filter(keep)


def deduplicate_results(df: DataFrame, keys_: list[str] = RESULT_KEY) -> DataFrame:
    """One row per result.

    A result is one (event_id, athlete_id, athlete_performance). ``result_id``
    hashes exactly these (the event key already fixes the date), so the
    single key ``result_id`` deduplicates the same groups with a third of
    the key bytes to shuffle, sort and keep in streaming state.

    A stream keeps the first copy it sees, with the keys in its state store
    for the whole history (no watermark: results arrive decades late). A
    batch keeps the copy whose remaining columns, in order, are smallest, so
    reruns agree; the ``min`` is partially aggregated before the shuffle, so a
    key holding a large share of the rows never lands whole in one task.
    """
    if df.isStreaming:
        return df.dropDuplicates(keys_)
    rest = [c for c in df.columns if c not in keys_]
    survivor = F.min(F.struct(*[F.col(c) for c in rest])).alias("_survivor")
    picked = df.groupBy(*keys_).agg(survivor)
    return picked.select(*keys_, *[F.col(f"_survivor.{c}").alias(c) for c in rest]).select(
        *df.columns
    )


def distinct_streamed_results(kept: DataFrame) -> DataFrame:
    """Silver's columns for streamed rows that passed the rules, one row per result.

    Keys are long and don't compress, so rows travel without them and get them
    afterwards. They are spread by the first 128 bits of the result key, which
    are also what the state store and its checkpoint hold for every result.
    """
    attributes = [c for c in SILVER_COLUMNS if c not in KEY_COLUMNS]
    keyed = results_keys(kept).select(*attributes, F.unhex(F.left("result_id", F.lit(32))).alias("_result"))
    return results_keys(deduplicate_results(keyed, ["_result"])).select(*SILVER_COLUMNS)


#: What a row must carry for the rest of silver to be worked out from it. What an edition's rows have
#: in common comes first: then it lies at the same place in each of them, and compresses well.
TRAVELLING = [
    *EDITION, "event_dates", "year_of_event", "source_file", "event_distance_length", "event_number_of_finishers",
    "athlete_gender", "athlete_country", "athlete_year_of_birth", "athlete_age_category", "athlete_performance", "athlete_club",
]


def results_by_edition(bronze: DataFrame, rules: CleaningRules = CURRENT_RULES) -> DataFrame:
    """Dated results, normalised and parsed, with the rows of each event edition in one task.

    A dated edition has one event key, so equal results meet there. Rows
    travel about as short as they landed: speeds and other parsed measures are
    worked out where the rows arrive. An edition's rows also share most of
    their text, which makes them small on the way and in a stored table.
    """
    dated = computed_once(parse_event_date(normalize_results_text(bronze, rules), rules).select(*TRAVELLING))
    together = dated.where(F.col("event_date").isNotNull()).repartition(*EDITION)
    parsed = parse_results_measures(together.withColumn("athlete_average_speed", F.lit(None)))
    return computed_once(parsed.withColumn("event_country", text.event_country(F.col("event_name"))), tuple(EDITION))


def silver_results(bronze: DataFrame, rules: CleaningRules = CURRENT_RULES) -> DataFrame:
    """Bronze to silver: normalise, parse, filter, key, deduplicate, project."""
    if rules.deduplicate and not bronze.isStreaming:
        keyed = results_keys(apply_silver_rules(results_by_edition(bronze, rules), rules)).select(*SILVER_COLUMNS)
        return deduplicate_results(keyed, [*EDITION, *KEY_COLUMNS])
    kept = apply_silver_rules(computed_once(parse_results(bronze, rules)), rules)
    return distinct_streamed_results(kept) if rules.deduplicate else results_keys(kept).select(*SILVER_COLUMNS)


RULE_COLUMN = "dropped_by"


def label_drop_rule(prepared: DataFrame, rules: CleaningRules = CURRENT_RULES) -> DataFrame:
    """Add ``dropped_by``: the first row rule that drops the row, NULL when kept."""
    label = None
    for name, cond in rule_keep_conditions(rules):
        dropped = ~F.coalesce(cond, F.lit(False))
        label = F.when(dropped, F.lit(name)) if label is None else label.when(dropped, F.lit(name))
    return prepared.withColumn(RULE_COLUMN, label)


def drop_reasons_of_labelled(labelled: DataFrame, rules: CleaningRules = CURRENT_RULES) -> DataFrame:
    """Rows charged to each rule, from rows labelled by :func:`label_drop_rule`.

    A single aggregate counts the labels and the distinct results among the
    surviving rows; the surplus copies are the duplicates. All eight rules
    are reported, with zero where nothing was dropped.
    """
    rule = F.col(RULE_COLUMN)
    survives = rule.isNull()
    counts = [F.count_if(rule == name).alias(name) for name in RULE_NAMES[:-1]]
    passing = F.count_if(survives)
    # In binary form the keys take half the memory.
    distinct_kept = F.count_distinct(F.when(survives, F.unhex("result_id")))
    duplicates = passing - distinct_kept if rules.deduplicate else F.lit(0).cast("long")
    totals = labelled.select(RULE_COLUMN, "result_id").agg(*counts, duplicates.alias("duplicate"))
    stacked = ", ".join(f"'{n}', `{n}`" for n in RULE_NAMES)
    return totals.select(
        F.expr(f"stack({len(RULE_NAMES)}, {stacked}) as (rule, rows_dropped)")
    ).select(F.col("rule"), F.col("rows_dropped").cast("long"))


def drop_reasons(bronze: DataFrame, rules: CleaningRules = CURRENT_RULES) -> DataFrame:
    """Rows dropped by each silver rule, each charged to the first rule that drops it."""
    labelled = label_drop_rule(prepare_results(bronze, rules), rules)
    return drop_reasons_of_labelled(labelled, rules)


def strict_complete_results(bronze: DataFrame, optional: tuple[str, ...] = ("athlete_club",)) -> DataFrame:
    """Archived completeness rule: every column but the optional ones non-NULL."""
    return drop_nulls_except(snake_case_columns(bronze), optional)


# ---------------------------------------------------------------------------
# The individual steps as DataFrame operators, for callers composing their own
# rule sets. ``silver_results`` applies the same expressions in one pass.


def normalize_country(df: DataFrame) -> DataFrame:
    """Upper-case ``athlete_country`` (surrounding spaces are kept)."""
    return df.withColumn("athlete_country", text.upper_country(F.col("athlete_country")))


def clean_event_name(df: DataFrame, trim: bool = True) -> DataFrame:
    """Remove every ``"`` from ``event_name``, then trim spaces."""
    return df.withColumn("event_name", text.clean_event_name(F.col("event_name"), trim))


def bound_birth_year(df: DataFrame, lo: int = 1900, hi: int = 2010) -> DataFrame:
    """Truncate ``athlete_year_of_birth`` to an int; NULL outside [lo, hi]."""
    return df.withColumn("athlete_year_of_birth", text.bounded_birth_year(F.col("athlete_year_of_birth"), lo, hi))


def normalize_age_category(df: DataFrame) -> DataFrame:
    """A leading ``W`` in ``athlete_age_category`` becomes ``F``."""
    return df.withColumn("athlete_age_category", text.normalize_age_category(F.col("athlete_age_category")))


def extract_event_country(df: DataFrame) -> DataFrame:
    """Add ``event_country`` from the final brackets of ``event_name``."""
    return df.withColumn("event_country", text.event_country(F.col("event_name")))


def parse_performance_seconds(df: DataFrame) -> DataFrame:
    return df.withColumn("performance_seconds", measures.performance_seconds(F.col("athlete_performance")))


def parse_performance_km(df: DataFrame) -> DataFrame:
    return df.withColumn("performance_km", measures.performance_km(F.col("athlete_performance")))


def parse_event_hours(df: DataFrame) -> DataFrame:
    return df.withColumn("event_hours", measures.event_hours(F.col("event_distance_length")))


def parse_event_distance_km(df: DataFrame) -> DataFrame:
    return df.withColumn("event_distance_km", measures.event_distance_km(F.col("event_distance_length")))


def classify_event_type(df: DataFrame) -> DataFrame:
    return df.withColumn("event_type", measures.event_type(F.col("event_distance_length")))


def recompute_speed(df: DataFrame) -> DataFrame:
    """Overwrite ``athlete_average_speed`` from the parsed columns."""
    return df.withColumn(
        "athlete_average_speed",
        measures.average_speed(
            F.col("performance_km"), F.col("event_hours"), F.col("performance_seconds"), F.col("event_distance_km")
        ),
    )


HELPER_COLUMNS = ["performance_seconds", "performance_km", "event_hours"]


def drop_helper_columns(df: DataFrame) -> DataFrame:
    """Remove the parsing helper columns that silver does not keep."""
    return df.drop(*HELPER_COLUMNS)


def _rule(df: DataFrame, name: str, rules: CleaningRules) -> DataFrame:
    return df.filter(dict(rule_keep_conditions(rules))[name])


def drop_multi_day_performances(df: DataFrame) -> DataFrame:
    """Drop performances of several days (``3d 02:03:00 h``) and NULL ones."""
    return _rule(df, "multi_day_performance", CURRENT_RULES)


def drop_day_events(df: DataFrame, rules: CleaningRules = CURRENT_RULES) -> DataFrame:
    """Drop races measured in days (``6d``) and NULL lengths."""
    return _rule(df, "day_event", rules)


def filter_plausible_speed(df: DataFrame, lo: float = 0.5, hi: float = 20.0) -> DataFrame:
    """Keep speeds within [lo, hi]; a NULL speed is dropped."""
    return df.filter(F.col("athlete_average_speed").between(lo, hi))


def drop_missing_performance(df: DataFrame) -> DataFrame:
    return df.filter(F.col("athlete_performance").isNotNull())


def drop_unknown_country(df: DataFrame, code: str = "XXX") -> DataFrame:
    """Drop the unknown-country sentinel, and NULL countries with it."""
    return df.filter(F.col("athlete_country") != F.lit(code))


def drop_gender_mismatch(df: DataFrame) -> DataFrame:
    """Drop category ``F…`` with gender ``M`` and ``M…`` with ``F``; unknowns stay."""
    return _rule(df, "gender_mismatch", CURRENT_RULES)


def drop_missing_required(df: DataFrame) -> DataFrame:
    """Require performance, start date, event type and speed."""
    return _rule(df, "missing_required", CURRENT_RULES)


def drop_nulls_except(df: DataFrame, optional: tuple[str, ...] = ("athlete_club",)) -> DataFrame:
    """Keep rows with every column filled except the optional ones."""
    return df.dropna(how="any", subset=[c for c in df.columns if c not in optional])


def silver_results_legacy(bronze: DataFrame) -> DataFrame:
    """The archived, looser rule set (see ``LEGACY_RULES``)."""
    return silver_results(bronze, LEGACY_RULES)
