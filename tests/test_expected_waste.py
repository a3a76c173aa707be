"""Expected waste against a day-by-day simulation over the stock reports."""

import datetime as dt
from collections import defaultdict

from larder.plans import planning_jobs
from larder.sources.tables import Tables


def simulate(batches, start, pace):
    """Uses ``pace`` units a day of what expires first; returns what is left of each batch at its expiry."""
    left, day = dict(batches), start
    while day < max(left):
        need = pace
        for expiry in sorted(left):
            if expiry > day and need > 0:
                used = min(left[expiry], need)
                left[expiry] -= used
                need -= used
        day += dt.timedelta(days=1)
    return left


def test_expected_waste_matches_a_simulation(spark, root):
    usage = defaultdict(float)
    for r in planning_jobs._usage(Tables(spark, root)).collect():
        usage[r.location_id, r.item_id, r.date] += r.used
    batches, latest = defaultdict(lambda: defaultdict(float)), {}
    rows = [r for r in Tables(spark, root).stock_reports.distinct().collect() if r.location_id is not None and r.quantity_on_hand is not None]
    for r in rows:
        key = r.location_id, r.item_id
        latest[key] = max(latest.get(key, r.report_date), r.report_date)
    for r in rows:
        key = r.location_id, r.item_id
        if r.report_date == latest[key] and r.quantity_on_hand > 0 and r.expiry_date:
            batches[key][r.expiry_date] += r.quantity_on_hand
    found = planning_jobs.expected_waste_by_batch(spark, root).collect()
    assert len(found) == sum(map(len, batches.values())) > 0
    expected = {}
    for key, held in batches.items():
        pace = max(sum(usage.get((*key, latest[key] - dt.timedelta(days=d)), 0) for d in range(1, 29)), 0) / 28
        expected |= {(*key, expiry): n for expiry, n in simulate(held, latest[key], pace).items()}
    for r in found:
        assert abs(r.expected_waste - expected[r.location_id, r.item_id, r.expiry_date]) < 1e-6
        assert 0 <= r.expected_waste <= r.quantity
    assert any(0 < r.expected_waste < r.quantity for r in found)
