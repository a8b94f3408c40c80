import pytest

from fibrelake.plans import changes
from tests.compare import assert_same

CASES = {
    "provider_churn_by_technology": (changes.run_provider_churn_by_technology, changes.PROVIDER_CHURN_BY_TECHNOLOGY_SQL),
    "missing_reports_filled": (changes.run_missing_reports_filled, changes.MISSING_REPORTS_FILLED_SQL),
    "release_change_feed": (changes.run_release_change_feed, changes.RELEASE_CHANGE_FEED_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_matches_expected_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    run, sql = CASES[name]
    assert assert_same(run(spark, data_dir), data_dir, sql) > 0
