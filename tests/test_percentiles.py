"""Percentiles from daily sketches against exact ranks."""

import bisect
import datetime as dt
import math

import pytest

from tagcalc.operators import percentiles
from tagcalc.plans import jobs
from tagcalc.sources.tables import read_table


@pytest.mark.parametrize("dataset", ["sf0.1", "odd"])
def test_ranks_stay_within_one_percent_over_any_range(spark, data_root, scratch_dir, dataset):
    readings = read_table(spark, f"{data_root}/{dataset}", "tag_readings")
    sketches = jobs.store_daily_sketches(readings, f"{scratch_dir}/sketches")
    rows = [(r.tag, r.ts.date(), r.value) for r in readings.select("tag", "ts", "value").where("value is not null").collect() if math.isfinite(r.value)]
    for start, end in [("2024-02-01", "2024-04-30"), ("2024-03-05", "2024-03-05"), ("2024-01-01", "2024-12-31"), ("2030-01-01", "2030-01-02")]:
        values = {}
        for tag, day, value in rows:
            if dt.date.fromisoformat(start) <= day <= dt.date.fromisoformat(end):
                values.setdefault(tag, []).append(value)
        found = percentiles.percentiles_between(sketches, start, end).collect()
        assert {r.tag: r.readings for r in found} == {tag: len(v) for tag, v in values.items()}
        for r in found:
            exact, n = sorted(values[r.tag]), r.readings
            assert exact[0] <= r.p05 <= r.p50 <= r.p95 <= exact[-1]
            for name, p in percentiles.PERCENTILES.items():
                assert bisect.bisect_left(exact, r[name]) <= (p + 0.01) * n + 1, (r, name)
                assert bisect.bisect_right(exact, r[name]) >= (p - 0.01) * n - 1, (r, name)
