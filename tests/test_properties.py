"""Properties of the silver rules on generated rows.

The rows are made up for the test from small pools of realistic and junk
values, so repeated keys, NULLs and malformed text all occur.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from rows import bronze_rows

from trailhouse.operators import clean

POOLS = {
    "event_dates": ["09.03.2019", "09.-10.03.2019", "20.05.-10.06.2018", "9.3.2019", "31.02.2019", None],
    "event_name": ["Fjord Trail (NOR)", ' "Fjord Trail" (NOR) ', "Ridge Run", None],
    "event_distance_length": ["50km", "100mi", "24h", "6h", "6d", "50 mi", "120km/3stages", None],
    "athlete_performance": ["5:00:00 h", "9:59:59 h", "180.6 km", "60.0 km", "3d 02:03:00 h", "DNF", None],
    "athlete_country": ["SWE", "swe", "XXX", "USA ", None],
    "athlete_gender": ["M", "F", "X", None],
    "athlete_age_category": ["M35", "W35", "F40", None],
    "athlete_year_of_birth": [1980.0, 1193.0, 2021.0, None],
    "athlete_club": ["Club A", "Club B", None],
    "source_file": ["a.csv", "b.csv"],
}

records = st.lists(
    st.fixed_dictionaries({k: st.sampled_from(v) for k, v in POOLS.items()}), min_size=1, max_size=25
)


def _rows(df):
    return sorted(tuple((v is None, str(v)) for v in r) for r in df.collect())


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(changes=records, parts=st.integers(min_value=1, max_value=5))
def test_silver_ignores_partitioning_and_accounts_for_every_row(spark, changes, parts):
    bronze = bronze_rows(spark, *changes)
    one = clean.silver_results(bronze.coalesce(1))
    many = clean.silver_results(bronze.repartition(parts))
    assert _rows(one) == _rows(many)
    silver_rows = one.count()
    assert silver_rows == one.select("result_id").distinct().count()
    dropped = sum(r.rows_dropped for r in clean.drop_reasons(bronze).collect())
    assert dropped + silver_rows == len(changes)
