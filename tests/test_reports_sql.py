"""Report feeds and cursors compared with their reference SQL."""

import pytest

from pulsecity.plans import reports as P
from tests.oracle import assert_same

CASES = [
    ("run_ticket_reports", P.TICKET_REPORTS_SQL),
    ("run_media_messages", P.MEDIA_MESSAGES_SQL),
    ("run_media_reports", P.MEDIA_REPORTS_SQL),
    ("run_chat_reports", P.CHAT_REPORTS_SQL),
    ("run_feed_cursors", P.FEED_CURSORS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(getattr(P, job)(spark, data_dir), sql, data_dir)
