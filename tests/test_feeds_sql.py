"""Incident and complaint products compared with their reference SQL."""

import pytest

from pulsecity.plans import complaints as C
from pulsecity.plans import incidents as I
from tests.oracle import assert_same

CASES = [
    (I.run_incident_victims, I.INCIDENT_VICTIMS_SQL),
    (I.run_top_incident_reasons, I.TOP_INCIDENT_REASONS_SQL),
    (I.run_alert_delay_text, I.ALERT_DELAY_TEXT_SQL),
    (I.run_incident_batch_gate, I.INCIDENT_BATCH_GATE_SQL),
    (I.run_land_incidents, I.LAND_INCIDENTS_SQL),
    (I.run_incidents_nested, I.INCIDENTS_NESTED_SQL),
    (I.run_incident_reports, I.INCIDENT_REPORTS_SQL),
    (C.run_complaint_flat_rows, C.COMPLAINT_FLAT_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), sql, data_dir)
