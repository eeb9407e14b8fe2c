"""Test that every exact query matches its reference SQL on sample, edge-case and empty data."""

import pytest

from tests.support import assert_matches_reference, run_reference_sql, create_archive
from tillstream.catalog import reports
from tillstream.definitions import SQL_FILES

REPORTS = reports()
REPORTS_WITH_SQL = [name for name in REPORTS if name in SQL_FILES]


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_query_matches_reference_sql(spark, archives, data, name):
    assert run_reference_sql(name, archives[data]).num_rows > 0
    assert_matches_reference(REPORTS[name](spark, archives[data]), name, archives[data])


@pytest.mark.parametrize("name", REPORTS)
def test_query_handles_empty_tables(spark, name):
    archive_dir = create_archive(spark)
    result_df = REPORTS[name](spark, archive_dir)
    if name in REPORTS_WITH_SQL:
        assert_matches_reference(result_df, name, archive_dir)
    else:
        assert result_df.count() == {
            "gmv_hourly_forecast": 72,
            "dashboard_live_refresh": 2 * (48 + 3),
        }.get(name, 0)
