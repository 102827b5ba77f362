"""Each job against SQL that states its result, over the sf0.01 tables and the odd tables."""

import pytest

from tidewater.plans import (documents, fleet,
                             )

from .compare import assert_same
from .conftest import data

CASES = [
    (fleet.fleet_violation_details_job, fleet.FLEET_VIOLATION_DETAILS_SQL),
    (fleet.fleet_violations_job, fleet.FLEET_VIOLATIONS_SQL),
    (fleet.fleet_violation_counts_job, fleet.FLEET_VIOLATION_COUNTS_SQL),
    (fleet.fleet_geo_events_job, fleet.FLEET_GEO_EVENTS_SQL),
    (fleet.fleet_driver_pay_job, fleet.FLEET_DRIVER_PAY_SQL),
    (fleet.driver_timesheet_totals_job, fleet.DRIVER_TIMESHEET_TOTALS_SQL),
    (fleet.fleet_feed_rejects_job, fleet.FLEET_FEED_REJECTS_SQL),
    (fleet.fleet_driver_coverage_job, fleet.FLEET_DRIVER_COVERAGE_SQL),
    (fleet.certified_driver_violations_job, fleet.CERTIFIED_DRIVER_VIOLATIONS_SQL),
    (fleet.unknown_driver_events_job, fleet.UNKNOWN_DRIVER_EVENTS_SQL),
    (fleet.driver_violation_rate_job, fleet.DRIVER_VIOLATION_RATE_SQL),
    (fleet.daily_route_violations_job, fleet.DAILY_ROUTE_VIOLATIONS_SQL),
    (fleet.late_event_report_job, fleet.LATE_EVENT_REPORT_SQL),
    (fleet.distinct_trucks_per_route_job, fleet.DISTINCT_TRUCKS_PER_ROUTE_SQL),
    (fleet.replay_from_offsets_job, fleet.FEED_REPLAY_FROM_OFFSETS_SQL),
    (fleet.retention_window_job, fleet.FEED_RETENTION_WINDOW_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, folder):
    root = data(folder)
    assert_same(job(spark, root), root, sql)
