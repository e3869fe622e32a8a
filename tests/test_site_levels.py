"""Suspect counts and yearly site levels against their reference SQL, and on small rows."""

import pytest

from lanewise.plans import site_levels as S
from tests.conftest import assert_same_rows, data_dir

CASES = [(S.suspect_counts, S.SUSPECT_COUNTS_SQL), (S.site_year_estimates, S.SITE_YEAR_ESTIMATES_SQL)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference_sql(spark, scale, report, sql):
    assert_same_rows(report(spark, data_dir(scale)), sql, data_dir(scale), ["traffic_counts"])


def test_suspects_at_even_sites_steady_sites_and_small_ones(spark):
    counts = {1: [10, 10, 11, 11, 12, 12, 13, 13, 14, 14, 500], 2: [7] * 10 + [8], 3: [1] * 8 + [900], 0: [1] * 20 + [99]}
    rows = [(100 * site + i, site, n) for site, values in counts.items() for i, n in enumerate(values)]
    current = spark.createDataFrame(rows, "Record_ID BIGINT, Count_point_id BIGINT, Motor_Vehicles_Count INT")
    assert sorted(map(tuple, S.suspect_counts_of(current).collect())) == [(110, 1, 500, 12.0, 1.0), (210, 2, 8, 7.0, 0.0)]


def test_levels_are_carried_on_with_the_growth_of_the_region(spark):
    # Site 1 doubles each year and sets its region's growth; site 2 is counted once, site 3 has no region.
    rows = [(1, 2020, 10, 5), (1, 2021, 20, 5), (1, 2022, 40, 5), (2, 2020, 3, 5), (3, 2021, 4, 0)]
    current = spark.createDataFrame(rows, "Count_point_id BIGINT, Year INT, Motor_Vehicles_Count INT, Region_id INT")
    sites = spark.createDataFrame([(1, 5), (2, 5), (3, None)], "Count_point_id BIGINT, Region_id INT")
    assert sorted(map(tuple, S.site_year_estimates_of(current, sites).collect())) == [
        (1, 2020, 10.0, True), (1, 2021, 20.0, True), (1, 2022, 40.0, True),
        (2, 2020, 3.0, True), (2, 2021, 6.0, False), (2, 2022, 12.0, False), (3, 2021, 4.0, True), (3, 2022, 4.0, False)]
