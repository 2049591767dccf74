"""Approximate profiles stay within their stated error bounds."""

from __future__ import annotations

import bisect

from helpers import duck, sf_dir
from panelcast.plans import explore
from panelcast.plans.reference_sql import DISTINCT_PROFILE_SQL, NORMALIZE_READINGS_SQL


def test_approx_distinct_within_five_percent(spark):
    data = sf_dir("odd")
    exact = dict(duck(data).execute(DISTINCT_PROFILE_SQL).fetchall())
    est = {r.column_name: r.estimate for r in explore.approx_distinct_profile(spark, data).collect()}
    assert set(est) == set(exact)
    for name, n in exact.items():
        assert abs(est[name] - n) <= 0.05 * n, name


def test_approx_quantiles_are_station_values_near_target_rank(spark):
    data = sf_dir("odd")
    values: dict = {}
    rows = duck(data).execute(f"SELECT station_id, no2_ug_m3 FROM ({NORMALIZE_READINGS_SQL})").fetchall()
    for sid, v in rows:
        values.setdefault(sid, []).append(v)
    for vs in values.values():
        vs.sort()
    for r in explore.approx_station_quantiles(spark, data).collect():
        vs = values[r.station_id]
        assert r.rows == len(vs)
        for q, got in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            lo, hi = bisect.bisect_left(vs, got), bisect.bisect_right(vs, got)
            assert lo < hi, "returned value must occur in the station's readings"
            target = q * len(vs)
            assert lo - 0.01 * len(vs) <= target <= hi + 0.01 * len(vs)
