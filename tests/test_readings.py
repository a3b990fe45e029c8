from collections import Counter

import pytest

from pulsecity.plans import readings as R
from tests.oracle import assert_same

CASES = [
    ("run_clean_readings", R.CLEAN_READINGS_SQL),
    ("run_device_id_resolution", R.DEVICE_ID_RESOLUTION_SQL),
    ("run_daily_flow", R.DAILY_FLOW_SQL),
    ("run_daily_measurements", R.DAILY_MEASUREMENTS_SQL),
    ("run_latency_base", R.LATENCY_BASE_SQL),
    ("run_hourly_latency_percentiles", R.HOURLY_LATENCY_PERCENTILES_SQL),
    ("run_device_liveness", R.DEVICE_LIVENESS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(getattr(R, job)(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_inactivity_matches_reference_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    # The median is approximate; compare every other column exactly.
    df = R.run_device_inactivity(spark, data_dir).drop("median_latency")
    sql = f"SELECT * EXCLUDE (median_latency) FROM ({R.DEVICE_INACTIVITY_SQL})"
    assert_same(df, sql, data_dir)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_latency_summary_matches_reference_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    df = R.run_device_latency_summary(spark, data_dir).drop("median_delay")
    sql = f"SELECT * EXCLUDE (median_delay) FROM ({R.DEVICE_LATENCY_SUMMARY_SQL})"
    assert_same(df, sql, data_dir)


def _previous_next_by_hand(clean_rows):
    """Sorted readings per device; silent days get local midnight with the outer neighbours."""
    import datetime as dt
    from zoneinfo import ZoneInfo

    tz = ZoneInfo(R.LOCAL_TZ)
    local = lambda t: t.replace(tzinfo=dt.timezone.utc).astimezone(tz)
    dates = [local(r["datahora"]).date() for r in clean_rows if r["codcet"] is not None]
    lo, hi = min(dates), max(dates)
    per_device = {}
    for r in clean_rows:
        if r["codcet"] is None:
            continue
        per_device.setdefault((r["codcet"], r["empresa"]), []).append(r["datahora"])
    out = []
    for dev, times in per_device.items():
        times.sort()
        for i, t in enumerate(times):
            out.append((*dev, local(t).date(), t, times[i - 1] if i else None,
                        times[i + 1] if i + 1 < len(times) else None, True))
        days = {local(t).date() for t in times}
        day = lo
        while day <= hi:
            if day not in days:
                midnight = dt.datetime.combine(day, dt.time(), tz).astimezone(dt.timezone.utc).replace(tzinfo=None)
                before = [t for t in times if local(t).date() < day]
                after = [t for t in times if local(t).date() > day]
                out.append((*dev, day, midnight, max(before) if before else None,
                            min(after) if after else None, False))
            day += dt.timedelta(days=1)
    return Counter(out)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_previous_next_matches_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = R.run_previous_next(spark, data_dir)
    cols = ["codcet", "empresa", "date", "datahora", "ultima_leitura_anterior", "proxima_leitura_futura", "leitura"]
    want = _previous_next_by_hand(R.load_clean_readings(spark, data_dir).collect())
    assert Counter(tuple(r) for r in got.select(*cols).collect()) == want
