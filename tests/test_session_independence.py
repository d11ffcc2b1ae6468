"""Results do not depend on the session time zone or on adaptive execution."""

from __future__ import annotations

import pytest

from ledgerline.plans import clickstream, responses, retail


@pytest.mark.parametrize("module,name", [
    (responses, "snapshot_candidates"), (clickstream, "hourly_login_profile"),
    (clickstream, "feed_window"), (clickstream, "link_funnel"), (clickstream, "user_sessions"),
    (retail, "daily_sales"),
], ids=lambda x: x if isinstance(x, str) else "")
def test_same_rows_under_another_zone_without_adaptive_execution(spark, small_root, module, name):
    def rows():
        df = getattr(module, f"{name}_plan")(spark, small_root)
        # Compare wall-clock values as text so the zone used to show
        # instants does not matter; sums may differ in the last bits when the
        # partitioning changes, so floats are compared to 9 significant digits.
        return sorted(tuple(f"{v:.9g}" if isinstance(v, float) else str(v) for v in r)
                      for r in df.collect())

    baseline = rows()
    old_zone = spark.conf.get("spark.sql.session.timeZone")
    old_aqe = spark.conf.get("spark.sql.adaptive.enabled")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        assert rows() == baseline
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_zone)
        spark.conf.set("spark.sql.adaptive.enabled", old_aqe)
