"""Campaign features on made-up campaigns with overlaps, a null type and an open end."""

import datetime as dt

from pyspark.sql import functions as F

from larder.operators.features import campaign_features


def _epoch(y, m, d):
    return int(dt.datetime(y, m, d, 12, tzinfo=dt.timezone.utc).timestamp())


def test_campaign_features_rules(spark):
    # Made-up campaigns: 1 and 2 overlap, 3 has no type, 4 has no end.
    camps = spark.createDataFrame([
        (1, "discount", _epoch(2024, 3, 1), _epoch(2024, 3, 10), 10.0),
        (2, "bundle", _epoch(2024, 3, 5), _epoch(2024, 3, 20), 20.0),
        (3, None, _epoch(2024, 4, 1), _epoch(2024, 4, 2), None),
        (4, "loyalty", _epoch(2024, 5, 1), None, 5.0)],
        "campaign_id long, type string, start_date long, end_date long, discount_value double")
    days = [dt.date(2024, 2, 27), dt.date(2024, 3, 6), dt.date(2024, 3, 12), dt.date(2024, 3, 22),
            dt.date(2024, 4, 1), dt.date(2024, 5, 2)]
    dates = spark.createDataFrame([(d,) for d in days], "date date")
    got = {r.date: r for r in campaign_features(dates, camps).collect()}
    pre = got[dt.date(2024, 2, 27)]
    assert pre.is_campaign_active == 0 and pre.is_pre_campaign == 1 and pre.days_since_campaign_start == 999
    both = got[dt.date(2024, 3, 6)]
    assert both.is_campaign_active == 1 and both.campaign_intensity == 2
    assert both.campaign_discount_pct == 10.0 and both.campaign_type_encoded == 1
    assert both.days_since_campaign_start == 5 and both.days_until_campaign_end == 4
    assert both.campaign_duration == 9 and abs(both.campaign_progress - 0.5) < 1e-12
    one = got[dt.date(2024, 3, 12)]
    assert one.campaign_intensity == 1 and one.campaign_type_encoded == 2 and one.is_post_campaign == 1
    assert got[dt.date(2024, 3, 22)].is_post_campaign == 1 and got[dt.date(2024, 3, 22)].is_campaign_active == 0
    untyped = got[dt.date(2024, 4, 1)]
    assert untyped.is_campaign_active == 1 and untyped.campaign_type_encoded == 0
    assert untyped.campaign_discount_pct == 0.0
    assert got[dt.date(2024, 5, 2)].is_campaign_active == 0
    assert dates.count() == campaign_features(dates, camps).where(F.col("date").isNotNull()).count()
