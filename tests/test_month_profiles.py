"""Profiles of every span of landing months against the rows themselves."""

import datetime as dt

import duckdb
import pytest

from lanewise import workspace
from lanewise.plans import month_profiles
from tests.conftest import data_dir


def check(profile, sites, cars):
    """Site counts within 5 %, exact below 100; quantiles within 2 % of the ranks."""
    true = len({s for s in sites if s is not None})
    assert profile["count_points"] == true if true < 100 else abs(profile["count_points"] - true) <= 0.05 * true
    known = [c for c in cars if c is not None]
    for name, share in (("median_cars", 0.5), ("p95_cars", 0.95)):
        value = profile[name]
        if not known:
            assert value is None
            continue
        assert sum(c < value for c in known) <= (share + 0.02) * len(known)
        assert sum(c <= value for c in known) >= (share - 0.02) * len(known)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_span(spark, scale):
    rows = duckdb.sql(f"""SELECT strftime(landed_at AT TIME ZONE 'UTC', '%Y-%m'), Count_point_id, Cars_and_taxis
                          FROM read_parquet('{data_dir(scale)}/traffic_counts.parquet')""").fetchall()
    months = sorted({r[0] for r in rows})
    found = {(r["first_month"], r["last_month"]): r for r in month_profiles.traffic_profile_by_span(spark, data_dir(scale)).collect()}
    assert set(found) == {(a, b) for a in months for b in months if a <= b}
    for (first, last), profile in found.items():
        span = [r for r in rows if first <= r[0] <= last]
        assert profile["rows"] == len(span)
        check(profile, [r[1] for r in span], [r[2] for r in span])


def test_loads_of_one_month_merge_and_a_repeated_load_counts_once(spark):
    profiles = month_profiles.MonthProfiles(spark, workspace.new_run_dir(spark, "profiles"))

    def load(number, rows):
        day = dt.datetime(2024, 5, 31, 23, 59, tzinfo=dt.timezone.utc)
        profiles.add(spark.createDataFrame([(day, *r) for r in rows], "landed_at TIMESTAMP, Count_point_id BIGINT, Cars_and_taxis INT"), number)
    load(0, [(1, None), (None, None)])
    assert tuple(profiles.profile("2024-05", "2024-05").first()) == (2, 1, None, None)
    for _ in range(2):
        load(1, [(1, 10), (2, 10), (3, 90)])
    load(2, [])
    assert [tuple(r) for r in profiles.every_span().collect()] == [("2024-05", "2024-05", 5, 3, 10, 90)]
    assert tuple(profiles.profile("2024-06", "2025-01").first()) == (0, 0, None, None)
