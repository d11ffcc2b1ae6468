"""Reference SQL for the clickstream queries, written for DuckDB.

The statements run over the landed feed tables registered as views under
their own names (``login_events``, ``page_views``, ``checkout_events``).
They are deliberately brute force (range joins, full windows) so that they
state the result independently of the Spark plans, which avoid pair
enumeration and per-user sorts.
"""

_LOGIN = ("user_id", "login_time", "device", "browser", "referrer", "session_duration",
          "geo_location", "is_new_user")


def _current(table: str, alias: str) -> str:
    return f"""{alias} AS (
  SELECT DISTINCT t.* FROM {table} t
  JOIN (SELECT ds, max(fetched_at) AS latest FROM {table} GROUP BY ds) x
    ON t.ds = x.ds AND t.fetched_at = x.latest)"""


CURRENT_CTES = ",\n".join([
    _current("login_events", "login_cur"),
    _current("page_views", "product_cur"),
    _current("checkout_events", "checkout_cur"),
]) + """,
days AS (
  SELECT ds FROM login_events UNION SELECT ds FROM page_views UNION SELECT ds FROM checkout_events)"""

_WITH = "WITH " + CURRENT_CTES + "\n"

_LOGIN_KEY = "l.ds, " + ", ".join(f"l.{c}" for c in _LOGIN)

FUNNEL_CTES = CURRENT_CTES + f""",
view_pick AS (
  SELECT l.ds, {", ".join(f"l.{c}" for c in _LOGIN)}, v.view_time, v.product_id, v.added_to_cart,
    row_number() OVER (PARTITION BY {_LOGIN_KEY}
      ORDER BY v.view_time NULLS LAST, v.product_id NULLS LAST, v.added_to_cart DESC NULLS LAST) AS rn
  FROM login_cur l LEFT JOIN product_cur v ON v.user_id = l.user_id
    AND v.view_time BETWEEN l.login_time + INTERVAL 1 MINUTE AND l.login_time + INTERVAL 10 MINUTE),
linked_view AS (SELECT * EXCLUDE (rn) FROM view_pick WHERE rn = 1),
checkout_pick AS (
  SELECT l.*, c.checkout_time, c.total_value,
    row_number() OVER (PARTITION BY {_LOGIN_KEY}
      ORDER BY c.checkout_time NULLS LAST, c.total_value NULLS LAST) AS rn
  FROM linked_view l LEFT JOIN checkout_cur c ON c.user_id = l.user_id AND l.added_to_cart
    AND c.checkout_time BETWEEN l.view_time + INTERVAL 5 MINUTE AND l.view_time + INTERVAL 15 MINUTE),
funnel AS (SELECT * EXCLUDE (rn) FROM checkout_pick WHERE rn = 1)"""

_FWITH = "WITH " + FUNNEL_CTES + "\n"

LAND_FEED_DAYS_SQL = _WITH + """
SELECT 'login' AS feed, ds, max(fetched_at) AS fetched_at, count(*)::BIGINT AS row_count
FROM login_cur GROUP BY ds
UNION ALL SELECT 'product', ds, max(fetched_at), count(*)::BIGINT FROM product_cur GROUP BY ds
UNION ALL SELECT 'checkout', ds, max(fetched_at), count(*)::BIGINT FROM checkout_cur GROUP BY ds"""

CHECKOUT_TOTAL_SQL = _WITH + """
SELECT d.ds, coalesce(sum(coalesce(c.total_value, 0)), 0)::DOUBLE AS total
FROM days d LEFT JOIN checkout_cur c ON c.ds = d.ds GROUP BY d.ds"""

CHECKOUT_GATE_SQL = _WITH + """
SELECT ds, total, CASE WHEN total <= 0 THEN 'alarming_situation' ELSE 'merge_data' END AS route
FROM (SELECT d.ds, coalesce(sum(coalesce(c.total_value, 0)), 0)::DOUBLE AS total
      FROM days d LEFT JOIN checkout_cur c ON c.ds = d.ds GROUP BY d.ds)"""

FEED_DAILY_RUN_SQL = _WITH + """, totals AS (
  SELECT d.ds, coalesce(sum(coalesce(c.total_value, 0)), 0)::DOUBLE AS total
  FROM days d LEFT JOIN checkout_cur c ON c.ds = d.ds GROUP BY d.ds),
counts AS (
  SELECT d.ds,
    (SELECT count(*) FROM login_cur x WHERE x.ds = d.ds) AS lc,
    (SELECT count(*) FROM product_cur x WHERE x.ds = d.ds) AS pc,
    (SELECT count(*) FROM checkout_cur x WHERE x.ds = d.ds) AS cc
  FROM days d)
SELECT t.ds, t.total AS checkout_total,
  CASE WHEN t.total <= 0 THEN 'alarming_situation' ELSE 'merge_data' END AS route,
  CASE WHEN t.total > 0 THEN lc END::BIGINT AS login_count,
  CASE WHEN t.total > 0 THEN pc END::BIGINT AS product_count,
  CASE WHEN t.total > 0 THEN cc END::BIGINT AS checkout_count
FROM totals t JOIN counts USING (ds)"""

FEED_WINDOW_SQL = _WITH + """
SELECT ds, user_id, login_time, device, browser, referrer, session_duration, geo_location, is_new_user
FROM login_cur
WHERE login_time >= TIMESTAMP '2026-07-10 00:00:00' AND login_time < TIMESTAMP '2026-07-13 00:00:00'
ORDER BY login_time, user_id NULLS LAST, device NULLS LAST, browser NULLS LAST, referrer NULLS LAST,
  geo_location NULLS LAST, session_duration NULLS LAST, is_new_user NULLS LAST, ds
LIMIT 50"""

LINK_FUNNEL_SQL = _FWITH + "SELECT * FROM funnel"

FUNNEL_CONVERSION_DAILY_SQL = _FWITH + """
SELECT ds, count(*)::BIGINT AS logins, count(view_time)::BIGINT AS with_view,
  count(CASE WHEN view_time IS NOT NULL AND added_to_cart THEN 1 END)::BIGINT AS with_cart,
  count(checkout_time)::BIGINT AS with_checkout,
  coalesce(sum(CASE WHEN checkout_time IS NOT NULL THEN coalesce(total_value, 0) ELSE 0 END), 0)::DOUBLE
    AS checkout_value,
  count(checkout_time) / count(*) AS conversion_rate
FROM funnel GROUP BY ds"""

REFERRER_REVENUE_SQL = _FWITH + """
SELECT referrer, count(*)::BIGINT AS logins, count(checkout_time)::BIGINT AS checkouts,
  coalesce(sum(CASE WHEN checkout_time IS NOT NULL THEN coalesce(total_value, 0) ELSE 0 END), 0)::DOUBLE
    AS checkout_value,
  coalesce(sum(CASE WHEN checkout_time IS NOT NULL THEN coalesce(total_value, 0) ELSE 0 END), 0)
    / count(*) AS value_per_login
FROM funnel GROUP BY referrer"""

NEW_USER_CONVERSION_SQL = _FWITH + """
SELECT ds, is_new_user, count(*)::BIGINT AS logins, count(checkout_time)::BIGINT AS with_checkout,
  count(checkout_time) / count(*) AS conversion_rate,
  coalesce(sum(CASE WHEN checkout_time IS NOT NULL THEN coalesce(total_value, 0) ELSE 0 END), 0)::DOUBLE
    AS checkout_value
FROM funnel GROUP BY ds, is_new_user"""

ABANDONED_CARTS_DAILY_SQL = _WITH + """, carted AS (
  SELECT v.ds, EXISTS (SELECT 1 FROM checkout_cur c WHERE c.user_id = v.user_id
      AND c.checkout_time BETWEEN v.view_time + INTERVAL 5 MINUTE AND v.view_time + INTERVAL 15 MINUTE)
    AS followed
  FROM product_cur v WHERE v.added_to_cart)
SELECT d.ds, count(c.ds)::BIGINT AS carted_views,
  count(CASE WHEN NOT c.followed THEN 1 END)::BIGINT AS abandoned_views,
  CASE WHEN count(c.ds) > 0 THEN count(CASE WHEN NOT c.followed THEN 1 END) / count(c.ds) END
    AS abandon_rate
FROM (SELECT DISTINCT ds FROM product_cur) d LEFT JOIN carted c ON c.ds = d.ds GROUP BY d.ds"""

DEVICE_BROWSER_MIX_SQL = _WITH + """
SELECT ds, device, browser, count(*)::BIGINT AS logins, count(DISTINCT user_id)::BIGINT AS users,
  avg(session_duration) AS avg_session_duration
FROM login_cur GROUP BY ds, device, browser"""

USER_ACTIVITY_SUMMARY_SQL = _WITH + """, users AS (
  SELECT user_id FROM login_cur UNION SELECT user_id FROM product_cur
  UNION SELECT user_id FROM checkout_cur)
SELECT u.user_id,
  (SELECT count(*) FROM login_cur x WHERE x.user_id = u.user_id)::BIGINT AS logins,
  (SELECT count(*) FROM product_cur x WHERE x.user_id = u.user_id)::BIGINT AS views,
  (SELECT count(*) FROM product_cur x WHERE x.user_id = u.user_id AND x.added_to_cart)::BIGINT AS carted,
  (SELECT count(*) FROM checkout_cur x WHERE x.user_id = u.user_id)::BIGINT AS checkouts,
  (SELECT coalesce(sum(coalesce(total_value, 0)), 0) FROM checkout_cur x
    WHERE x.user_id = u.user_id)::DOUBLE AS checkout_value,
  (SELECT min(login_time) FROM login_cur x WHERE x.user_id = u.user_id) AS first_login,
  (SELECT max(checkout_time) FROM checkout_cur x WHERE x.user_id = u.user_id) AS last_checkout
FROM users u"""

PRODUCT_VIEW_ENGAGEMENT_SQL = _WITH + """
SELECT product_id, count(*)::BIGINT AS views, count(DISTINCT user_id)::BIGINT AS users,
  avg(time_on_page) AS avg_time_on_page, avg(scroll_depth_percent) AS avg_scroll_depth,
  avg(added_to_cart::INT) AS cart_rate, avg(added_to_wishlist::INT) AS wishlist_rate
FROM product_cur GROUP BY product_id"""

HOURLY_LOGIN_PROFILE_SQL = _WITH + """
SELECT geo_location, hour, logins, logins / sum(logins) OVER (PARTITION BY geo_location) AS share
FROM (SELECT geo_location, hour(login_time)::INT AS hour, count(*)::BIGINT AS logins
      FROM login_cur GROUP BY geo_location, hour(login_time))"""

USER_SESSIONS_SQL = _WITH + """, events AS (
  SELECT user_id, login_time AS t, 1 AS l, 0 AS v, 0 AS c, 0.0 AS val FROM login_cur
  UNION ALL SELECT user_id, view_time, 0, 1, 0, 0.0 FROM product_cur
  UNION ALL SELECT user_id, checkout_time, 0, 0, 1, coalesce(total_value, 0) FROM checkout_cur),
marked AS (
  SELECT *, CASE WHEN lag(t) OVER (PARTITION BY user_id ORDER BY t) IS NULL
    OR t - lag(t) OVER (PARTITION BY user_id ORDER BY t) > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new
  FROM events),
numbered AS (
  SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY t, new DESC
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM marked)
SELECT user_id, min(t) AS session_start, max(t) AS session_end, sum(l)::BIGINT AS logins,
  sum(v)::BIGINT AS views, sum(c)::BIGINT AS checkouts, sum(val)::DOUBLE AS session_value
FROM numbered GROUP BY user_id, sid"""

COVIEWED_PRODUCT_PAIRS_SQL = _WITH + """, v AS (
  SELECT row_number() OVER () AS rid, user_id, product_id, view_time FROM product_cur
  WHERE product_id IS NOT NULL),
pairs AS (
  SELECT a.user_id, least(a.product_id, b.product_id) AS product_a,
    greatest(a.product_id, b.product_id) AS product_b
  FROM v a JOIN v b ON a.user_id = b.user_id AND a.rid < b.rid AND a.product_id <> b.product_id
    AND abs(epoch_us(a.view_time) - epoch_us(b.view_time)) <= 600000000)
SELECT product_a, product_b, count(DISTINCT user_id)::BIGINT AS users, count(*)::BIGINT AS co_views
FROM pairs GROUP BY product_a, product_b HAVING count(DISTINCT user_id) >= 2"""

STREAM_CHECKOUT_TOTALS_SQL = _WITH + """
SELECT ds, count(*)::BIGINT AS checkouts, sum(coalesce(total_value, 0))::DOUBLE AS total
FROM checkout_cur GROUP BY ds"""

STREAM_HOURLY_LOGINS_SQL = _WITH + """
SELECT date_trunc('hour', login_time) AS window_start,
  date_trunc('hour', login_time) + INTERVAL 1 HOUR AS window_end, device,
  count(*)::BIGINT AS logins, count(DISTINCT user_id)::BIGINT AS users
FROM login_cur GROUP BY date_trunc('hour', login_time), device"""

STREAM_VIEW_CHECKOUT_JOIN_SQL = _WITH + """
SELECT v.ds, v.user_id, v.view_time, v.product_id, c.checkout_time, c.items_in_cart, c.total_value
FROM product_cur v JOIN checkout_cur c ON c.user_id = v.user_id
  AND c.checkout_time BETWEEN v.view_time + INTERVAL 5 MINUTE AND v.view_time + INTERVAL 15 MINUTE
WHERE v.added_to_cart"""

FEED_LANDING_LAG_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{feed}' AS feed, ds, max(fetched_at) AS fetched_at,
  (epoch_us(max(fetched_at)) - epoch_us((ds + 1)::TIMESTAMP)) / 3.6e9 AS lag_hours FROM {table} GROUP BY ds"""
    for feed, table in (("login", "login_events"), ("product", "page_views"), ("checkout", "checkout_events")))

ACTIVE_USERS_ROLLING_SQL = _WITH + """, counts AS (
  SELECT d.ds, count(DISTINCT l.user_id) FILTER (l.ds = d.ds)::BIGINT AS daily_users,
    count(DISTINCT l.user_id) FILTER (l.ds >= d.ds - 6)::BIGINT AS weekly_users,
    count(DISTINCT l.user_id)::BIGINT AS monthly_users
  FROM (SELECT DISTINCT ds FROM login_cur) d JOIN login_cur l ON l.ds BETWEEN d.ds - 29 AND d.ds GROUP BY d.ds)
SELECT *, daily_users / nullif(monthly_users, 0) AS stickiness FROM counts"""
