"""Physical plans keep the properties the jobs rely on at scale."""

import pytest
from lanewise.plans import current_records, employment_jobs, site_levels
from tests.conftest import data_dir, plan_of


def test_history_reads_prune_version_partitions(spark):
    table = employment_jobs.build_history(spark, data_dir("sf0.001"), until=2)
    plan = plan_of(table.as_of(1))
    assert "PartitionFilters: [isnotnull(_v" in plan and "PartitionFilters: [isnotnull(_retired_v" in plan


@pytest.mark.parametrize("report", [current_records.volume_forecast, site_levels.site_year_estimates, current_records.count_point_directory, site_levels.suspect_counts, current_records.matched_site_growth])
def test_reports_on_current_records_move_only_the_columns_they_use(spark, report):
    assert "Start_junction_road_name" not in plan_of(report(spark, data_dir("sf0.001")))
