"""Reports on made-up results, with the expected rows written out."""

from __future__ import annotations

from trailhouse.operators import analytics, profile

RESULTS = "year_of_event int, event_name string, athlete_country string, athlete_gender string, athlete_average_speed double"


def results(spark):
    return spark.createDataFrame(
        [
            (2001, "A", "FRA", "M", 8.0),
            (2001, "A", "FRA", "F", 8.01),
            (2001, "B", "BEL", "M", 10.0),
            (None, "B", "BEL", "X", 9.0),
            (2003, None, None, "F", 7.0),
            (2003, "C", "AUT", None, 6.5),
        ],
        RESULTS,
    )


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_years_with_null_first_and_null_names_not_counted(spark):
    assert rows(analytics.yearly_participation(results(spark))) == [(None, 1, 1), (2001, 3, 2), (2003, 2, 1)]


def test_countries_tie_by_name_with_null_first_and_means_round_half_up(spark):
    found = [(c, n, float(v)) for c, n, v in rows(analytics.top_countries(results(spark), 3))]
    assert found == [("BEL", 2, 9.5), ("FRA", 2, 8.01), (None, 1, 7.0)]


def test_gender_statistics_leave_out_other_and_unknown_genders(spark):
    found = [(g, n, *map(float, rest)) for g, n, *rest in rows(analytics.gender_speed_stats(results(spark)))]
    assert found == [("F", 2, 7.505, 7.0, 8.01), ("M", 2, 9.0, 8.0, 10.0)]


def test_quantiles_are_within_their_rank_error(spark):
    speeds = spark.range(1, 20_002).selectExpr("cast(id as double) as speed")
    low, *quartiles, high = profile.quantile_summary(speeds, "speed").first()
    assert (low, high) == (1, 20_001)
    assert all(abs(found - exact) <= 3 for found, exact in zip(quartiles, (5001, 10_001, 15_001)))
