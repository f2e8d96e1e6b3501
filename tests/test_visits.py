"""Jobs on users' paths against SQL statements of the same results, run in DuckDB."""

from __future__ import annotations

import pytest

from eddy.plans import visits
from tests.helpers import assert_matches_sql, duck


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,sql", [
    ("user_click_sessions", visits.USER_CLICK_SESSIONS_SQL),
    ("page_transitions", visits.PAGE_TRANSITIONS_SQL),
    ("daily_user_retention", visits.DAILY_USER_RETENTION_SQL),
    ("user_click_triples_event_time", visits.USER_CLICK_TRIPLES_EVENT_TIME_SQL),
])
def test_visit_job_matches_sql(spark, data_root, folder, name, sql):
    base = f"{data_root}/{folder}"
    assert_matches_sql(getattr(visits, name)(spark, base), duck(base), sql, name)
