"""Reference SQL for the retail queries, written for DuckDB.

These statements state what each retail query returns, independently of the
Spark code, over the raw tables registered as views under their own names
(``retail_customers``, ``retail_products``, ``retail_orders``,
``retail_payments``).  The test suite runs them in DuckDB and compares the
results with the Spark plans.  Money is summed as plain DOUBLE; comparisons
allow a relative tolerance for summation order.
"""

# Number text: spaces and tabs around are ignored; decimal or exponent
# notation, NaN and Infinity are read; other text is NULL.
_NUM = """CASE WHEN regexp_full_match(regexp_replace({c}, '^[ \\t]+|[ \\t]+$', '', 'g'),
    '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity')
  THEN TRY_CAST(regexp_replace({c}, '^[ \\t]+|[ \\t]+$', '', 'g') AS DOUBLE) END"""

# Date text: yyyy-M-d, optionally followed by a space or 'T' and anything.
_DATE_RE = "'(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([ T].*)?$'"
_DATE = ("CASE WHEN regexp_matches(trim({c}, ' '), " + _DATE_RE + ") THEN TRY_CAST("
         "regexp_extract(trim({c}, ' '), " + _DATE_RE + ", 1) || '-' || "
         "lpad(regexp_extract(trim({c}, ' '), " + _DATE_RE + ", 2), 2, '0') || '-' || "
         "lpad(regexp_extract(trim({c}, ' '), " + _DATE_RE + ", 3), 2, '0') AS DATE) END")


def num(c: str) -> str:
    return _NUM.replace("{c}", c)


def day(c: str) -> str:
    return _DATE.replace("{c}", c)


CLEAN_CTES = f"""
customers_chosen AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY
      customer_name ASC NULLS LAST, email ASC NULLS LAST, city ASC NULLS LAST,
      state ASC NULLS LAST, country ASC NULLS LAST, loyalty_tier ASC NULLS LAST) AS rn
    FROM retail_customers WHERE customer_id IS NOT NULL) WHERE rn = 1),
clean_customers AS (
  SELECT customer_id, trim(customer_name, ' ') AS customer_name,
    lower(trim(email, ' ')) AS email, trim(city, ' ') AS city,
    trim(state, ' ') AS state, trim(country, ' ') AS country, loyalty_tier
  FROM customers_chosen),
products_chosen AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY
      product_name ASC NULLS LAST, category ASC NULLS LAST, subcategory ASC NULLS LAST,
      price ASC NULLS LAST, cost ASC NULLS LAST) AS rn
    FROM retail_products WHERE product_id IS NOT NULL) WHERE rn = 1),
clean_products AS (
  SELECT * FROM (
    SELECT product_id, trim(product_name, ' ') AS product_name,
      trim(category, ' ') AS category, trim(subcategory, ' ') AS subcategory,
      {num('price')} AS price, {num('cost')} AS cost
    FROM products_chosen)
  WHERE price >= 0 AND cost >= 0),
orders_chosen AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY
      customer_id ASC NULLS LAST, product_id ASC NULLS LAST, order_date ASC NULLS LAST,
      quantity ASC NULLS LAST, discount ASC NULLS LAST, order_amount ASC NULLS LAST,
      order_note ASC NULLS LAST) AS rn
    FROM retail_orders
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL)
  WHERE rn = 1),
clean_orders AS (
  SELECT * FROM (
    SELECT order_id, customer_id, product_id, {day('order_date')} AS order_date,
      TRY_CAST(trunc({num('quantity')}) AS INTEGER) AS quantity,
      {num('discount')} AS discount, {num('order_amount')} AS order_amount, order_note
    FROM orders_chosen)
  WHERE quantity > 0 AND order_amount >= 0),
payments_chosen AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY
      order_id ASC NULLS LAST, payment_date ASC NULLS LAST, payment_method ASC NULLS LAST,
      payment_status ASC NULLS LAST, amount ASC NULLS LAST) AS rn
    FROM retail_payments WHERE payment_id IS NOT NULL AND order_id IS NOT NULL)
  WHERE rn = 1),
clean_payments AS (
  SELECT * FROM (
    SELECT payment_id, order_id, {day('payment_date')} AS payment_date,
      payment_method, payment_status, {num('amount')} AS amount
    FROM payments_chosen)
  WHERE amount >= 0)"""

SILVER_CTES = CLEAN_CTES + """,
orders_with_known_customer AS (
  SELECT * FROM clean_orders
  WHERE customer_id IN (SELECT customer_id FROM clean_customers)),
orders_with_product AS (
  SELECT o.*, p.product_name, p.category
  FROM orders_with_known_customer o JOIN clean_products p USING (product_id)),
payments_with_known_order AS (
  SELECT * FROM clean_payments
  WHERE order_id IN (SELECT order_id FROM orders_with_product)),
payment_per_order AS (
  SELECT order_id, payment_id, payment_method, payment_status FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY payment_id) AS rn
    FROM payments_with_known_order) WHERE rn = 1),
silver_orders AS (
  SELECT o.*, p.payment_id, p.payment_method, p.payment_status, o.order_amount AS revenue
  FROM orders_with_product o LEFT JOIN payment_per_order p USING (order_id)),
silver_payments AS (SELECT * FROM payments_with_known_order)"""

_WITH = "WITH " + SILVER_CTES + "\n"

CLEAN_CUSTOMERS_SQL = _WITH + "SELECT * FROM clean_customers"
CLEAN_PRODUCTS_SQL = _WITH + "SELECT * FROM clean_products"
CLEAN_ORDERS_SQL = _WITH + "SELECT * FROM clean_orders"
CLEAN_PAYMENTS_SQL = _WITH + "SELECT * FROM clean_payments"
ORDERS_WITH_KNOWN_CUSTOMER_SQL = _WITH + "SELECT * FROM orders_with_known_customer"
ORDERS_WITH_PRODUCT_SQL = _WITH + "SELECT * FROM orders_with_product"
PAYMENTS_WITH_KNOWN_ORDER_SQL = _WITH + "SELECT * FROM payments_with_known_order"
PAYMENT_PER_ORDER_SQL = _WITH + "SELECT * FROM payment_per_order"
SILVER_ORDERS_SQL = _WITH + "SELECT *, NULL::TIMESTAMP AS silver_processed_at FROM silver_orders"
SILVER_PAYMENTS_SQL = _WITH + "SELECT *, NULL::TIMESTAMP AS silver_processed_at FROM silver_payments"
INVALID_PAYMENTS_SQL = _WITH + """SELECT count(*)::BIGINT AS invalid_payments FROM clean_payments
WHERE order_id NOT IN (SELECT order_id FROM orders_with_product)"""

DAILY_SALES_SQL = _WITH + """SELECT order_date AS order_day, count(DISTINCT order_id)::BIGINT AS total_orders,
  sum(quantity)::BIGINT AS total_items, sum(order_amount) AS total_revenue,
  avg(order_amount) AS average_order_value
FROM silver_orders GROUP BY order_date ORDER BY order_day ASC NULLS FIRST"""

PRODUCT_PERFORMANCE_SQL = _WITH + """SELECT product_id, product_name, category,
  count(DISTINCT order_id)::BIGINT AS total_orders, sum(quantity)::BIGINT AS total_quantity,
  sum(order_amount) AS total_revenue, avg(order_amount) AS average_order_value
FROM silver_orders GROUP BY product_id, product_name, category
ORDER BY total_revenue DESC, product_id"""

CUSTOMER_ANALYTICS_SQL = _WITH + """SELECT customer_id, count(DISTINCT order_id)::BIGINT AS total_orders,
  sum(quantity)::BIGINT AS total_items, sum(order_amount) AS total_spend,
  avg(order_amount) AS average_order_value
FROM silver_orders GROUP BY customer_id ORDER BY total_spend DESC, customer_id"""

CATEGORY_SALES_SQL = _WITH + """SELECT category, count(DISTINCT order_id)::BIGINT AS total_orders,
  sum(quantity)::BIGINT AS total_quantity, sum(order_amount) AS total_revenue,
  avg(order_amount) AS average_order_value
FROM silver_orders GROUP BY category ORDER BY total_revenue DESC, category"""

PAYMENT_ANALYTICS_SQL = _WITH + """SELECT payment_method, payment_status,
  count(DISTINCT order_id)::BIGINT AS total_orders, sum(amount) AS total_payment_amount
FROM silver_payments GROUP BY payment_method, payment_status
ORDER BY total_payment_amount DESC, payment_method NULLS FIRST, payment_status NULLS FIRST"""

OVERALL_KPI_SQL = _WITH + """SELECT count(DISTINCT order_id)::BIGINT AS total_orders,
  count(DISTINCT customer_id)::BIGINT AS total_customers,
  count(DISTINCT product_id)::BIGINT AS total_products, sum(quantity)::BIGINT AS total_items,
  sum(order_amount) AS total_revenue, avg(order_amount) AS aov
FROM silver_orders"""

TOP_DAYS_SQL = _WITH + """SELECT order_date AS order_day, count(DISTINCT order_id)::BIGINT AS total_orders,
  sum(quantity)::BIGINT AS total_items, sum(order_amount) AS total_revenue,
  avg(order_amount) AS average_order_value
FROM silver_orders GROUP BY order_date ORDER BY order_day ASC NULLS FIRST LIMIT 10"""

TOP_PRODUCTS_SQL = _WITH + """SELECT product_id, product_name, category,
  count(DISTINCT order_id)::BIGINT AS total_orders, sum(quantity)::BIGINT AS total_quantity,
  sum(order_amount) AS total_revenue, avg(order_amount) AS average_order_value
FROM silver_orders GROUP BY product_id, product_name, category
ORDER BY total_revenue DESC, product_id LIMIT 10"""

TOP_CUSTOMERS_SQL = _WITH + """SELECT customer_id, count(DISTINCT order_id)::BIGINT AS total_orders,
  sum(quantity)::BIGINT AS total_items, sum(order_amount) AS total_spend,
  avg(order_amount) AS average_order_value
FROM silver_orders GROUP BY customer_id ORDER BY total_spend DESC, customer_id LIMIT 10"""

REVENUE_RECONCILIATION_SQL = _WITH + """, kpi AS (
  SELECT count(DISTINCT order_id)::BIGINT AS kpi_orders, sum(order_amount) AS kpi_revenue
  FROM silver_orders),
marts AS (
  SELECT 'daily_sales' AS mart, sum(n)::BIGINT AS mart_orders, sum(r) AS mart_revenue FROM (
    SELECT count(DISTINCT order_id) AS n, sum(order_amount) AS r FROM silver_orders GROUP BY order_date)
  UNION ALL
  SELECT 'product_performance', sum(n)::BIGINT, sum(r) FROM (
    SELECT count(DISTINCT order_id) AS n, sum(order_amount) AS r FROM silver_orders
    GROUP BY product_id, product_name, category)
  UNION ALL
  SELECT 'customer_analytics', sum(n)::BIGINT, sum(r) FROM (
    SELECT count(DISTINCT order_id) AS n, sum(order_amount) AS r FROM silver_orders GROUP BY customer_id)
  UNION ALL
  SELECT 'category_sales', sum(n)::BIGINT, sum(r) FROM (
    SELECT count(DISTINCT order_id) AS n, sum(order_amount) AS r FROM silver_orders GROUP BY category))
SELECT mart, mart_orders, mart_revenue, kpi_orders, kpi_revenue,
  mart_orders = kpi_orders AND (
    (mart_revenue IS NULL AND kpi_revenue IS NULL)
    OR (isnan(mart_revenue) AND isnan(kpi_revenue))
    OR abs(mart_revenue - kpi_revenue) <= 1e-9 * greatest(abs(mart_revenue), abs(kpi_revenue))
  ) AS consistent
FROM marts, kpi"""

# -- audits over raw rows ------------------------------------------------------

_RAW_COLUMNS = {
    "retail_customers": ["customer_id", "customer_name", "email", "city", "state", "country",
                         "loyalty_tier"],
    "retail_products": ["product_id", "product_name", "category", "subcategory", "price", "cost"],
    "retail_orders": ["order_id", "customer_id", "product_id", "order_date", "quantity",
                      "discount", "order_amount", "order_note"],
    "retail_payments": ["payment_id", "order_id", "payment_date", "payment_method",
                        "payment_status", "amount"],
}

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*)::BIGINT AS row_count, "
    f"(count(*) - count({c}))::BIGINT AS null_count, "
    f"count(DISTINCT CAST({c} AS VARCHAR))::BIGINT AS distinct_values FROM {t}"
    for t, cols in _RAW_COLUMNS.items() for c in cols)

_PARSED = [("retail_products", "price", "n"), ("retail_products", "cost", "n"),
           ("retail_orders", "order_date", "d"), ("retail_orders", "quantity", "n"),
           ("retail_orders", "discount", "n"), ("retail_orders", "order_amount", "n"),
           ("retail_payments", "payment_date", "d"), ("retail_payments", "amount", "n")]

UNPARSEABLE_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count({c})::BIGINT AS non_null, "
    f"count(CASE WHEN {c} IS NOT NULL AND ({day(c) if k == 'd' else num(c)}) IS NULL "
    f"THEN 1 END)::BIGINT AS unparseable, "
    + ("0::BIGINT AS negative" if k == "d" else f"count(CASE WHEN ({num(c)}) < 0 THEN 1 END)::BIGINT AS negative")
    + f" FROM {t}"
    for t, c, k in _PARSED)

_KEYS = {"customers": ("retail_customers", "customer_id"),
         "products": ("retail_products", "product_id"),
         "orders": ("retail_orders", "order_id"),
         "payments": ("retail_payments", "payment_id")}

DUPLICATE_KEY_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, count(*)::BIGINT AS distinct_keys,
  count(CASE WHEN n > 1 THEN 1 END)::BIGINT AS repeated_keys,
  coalesce(sum(n - 1), 0)::BIGINT AS surplus_rows,
  count(CASE WHEN variants > 1 THEN 1 END)::BIGINT AS conflicting_keys
FROM (SELECT {key}, sum(copies) AS n, count(*) AS variants
      FROM (SELECT *, count(*) AS copies FROM {table} WHERE {key} IS NOT NULL GROUP BY ALL)
      GROUP BY {key})"""
    for name, (table, key) in _KEYS.items())

STAGE_COUNTS_SQL = _WITH + """
SELECT 'customers' AS table_name, 'raw' AS stage, (SELECT count(*) FROM retail_customers)::BIGINT AS row_count
UNION ALL SELECT 'customers', 'clean', (SELECT count(*) FROM clean_customers)
UNION ALL SELECT 'products', 'raw', (SELECT count(*) FROM retail_products)
UNION ALL SELECT 'products', 'clean', (SELECT count(*) FROM clean_products)
UNION ALL SELECT 'orders', 'raw', (SELECT count(*) FROM retail_orders)
UNION ALL SELECT 'orders', 'clean', (SELECT count(*) FROM clean_orders)
UNION ALL SELECT 'orders', 'known_customer', (SELECT count(*) FROM orders_with_known_customer)
UNION ALL SELECT 'orders', 'known_product', (SELECT count(*) FROM orders_with_product)
UNION ALL SELECT 'payments', 'raw', (SELECT count(*) FROM retail_payments)
UNION ALL SELECT 'payments', 'clean', (SELECT count(*) FROM clean_payments)
UNION ALL SELECT 'payments', 'known_order', (SELECT count(*) FROM payments_with_known_order)"""

TABLE_COUNTS_SQL = _WITH + """
SELECT l.layer, t.table_name, t.row_count::BIGINT AS row_count FROM (
  SELECT 'customers' AS table_name, (SELECT count(*) FROM retail_customers) AS row_count
  UNION ALL SELECT 'products', (SELECT count(*) FROM retail_products)
  UNION ALL SELECT 'orders', (SELECT count(*) FROM retail_orders)
  UNION ALL SELECT 'payments', (SELECT count(*) FROM retail_payments)) t,
  (SELECT 'raw' AS layer UNION ALL SELECT 'bronze') l
UNION ALL SELECT 'silver', 'customers', (SELECT count(*) FROM clean_customers)
UNION ALL SELECT 'silver', 'products', (SELECT count(*) FROM clean_products)
UNION ALL SELECT 'silver', 'orders', (SELECT count(*) FROM silver_orders)
UNION ALL SELECT 'silver', 'payments', (SELECT count(*) FROM silver_payments)
UNION ALL SELECT 'gold', 'daily_sales', (SELECT count(DISTINCT coalesce(CAST(order_date AS VARCHAR), '~')) FROM silver_orders)
UNION ALL SELECT 'gold', 'product_performance', (SELECT count(*) FROM (SELECT DISTINCT product_id, product_name, category FROM silver_orders))
UNION ALL SELECT 'gold', 'customer_analytics', (SELECT count(DISTINCT customer_id) FROM silver_orders)
UNION ALL SELECT 'gold', 'category_sales', (SELECT count(*) FROM (SELECT DISTINCT category FROM silver_orders))
UNION ALL SELECT 'gold', 'payment_analytics', (SELECT count(*) FROM (SELECT DISTINCT payment_method, payment_status FROM silver_payments))
UNION ALL SELECT 'gold', 'overall_kpi', 1"""

# -- further sales reports -----------------------------------------------------

CUSTOMER_GEO_SALES_SQL = _WITH + """
SELECT c.country, c.state, count(DISTINCT o.customer_id)::BIGINT AS customers,
  count(DISTINCT o.order_id)::BIGINT AS total_orders, sum(o.order_amount) AS total_revenue,
  avg(o.order_amount) AS average_order_value
FROM silver_orders o JOIN clean_customers c USING (customer_id) GROUP BY c.country, c.state"""

MONTHLY_CATEGORY_ROLLUP_SQL = _WITH + """
SELECT 'month_category' AS level, date_trunc('month', order_date)::DATE AS order_month, category,
  count(DISTINCT order_id)::BIGINT AS total_orders, sum(order_amount) AS total_revenue
FROM silver_orders GROUP BY 2, 3
UNION ALL
SELECT 'month', date_trunc('month', order_date)::DATE, NULL, count(DISTINCT order_id)::BIGINT,
  sum(order_amount) FROM silver_orders GROUP BY 2
UNION ALL
SELECT 'all', NULL, NULL, count(DISTINCT order_id)::BIGINT, sum(order_amount) FROM silver_orders"""

PAYMENT_METHOD_PIVOT_SQL = _WITH + """
SELECT payment_date,
  coalesce(sum(CASE WHEN payment_method = 'card' THEN amount END), 0)::DOUBLE AS card,
  coalesce(sum(CASE WHEN payment_method = 'upi' THEN amount END), 0)::DOUBLE AS upi,
  coalesce(sum(CASE WHEN payment_method = 'netbanking' THEN amount END), 0)::DOUBLE AS netbanking,
  coalesce(sum(CASE WHEN payment_method = 'cod' THEN amount END), 0)::DOUBLE AS cod,
  coalesce(sum(CASE WHEN payment_method IS NULL
    OR payment_method NOT IN ('card', 'upi', 'netbanking', 'cod') THEN amount END), 0)::DOUBLE AS other
FROM silver_payments GROUP BY payment_date"""

ORDER_PAYMENT_OUTCOME_SQL = _WITH + """
SELECT outcome, count(*)::BIGINT AS orders, sum(order_amount) AS revenue FROM (
  SELECT o.order_amount, CASE
    WHEN EXISTS (SELECT 1 FROM silver_payments p WHERE p.order_id = o.order_id
                 AND p.payment_status = 'SUCCESS') THEN 'paid'
    WHEN EXISTS (SELECT 1 FROM silver_payments p WHERE p.order_id = o.order_id) THEN 'attempted'
    ELSE 'unpaid' END AS outcome
  FROM silver_orders o)
GROUP BY outcome"""

TOP_CUSTOMERS_PER_COUNTRY_SQL = _WITH + """
SELECT country, rank, customer_id, total_spend FROM (
  SELECT c.country, a.customer_id, a.total_spend,
    row_number() OVER (PARTITION BY c.country ORDER BY a.total_spend DESC, a.customer_id)::INT AS rank
  FROM (SELECT customer_id, sum(order_amount) AS total_spend FROM silver_orders GROUP BY customer_id) a
  JOIN clean_customers c USING (customer_id))
WHERE rank <= 3"""

PRODUCT_RANK_IN_CATEGORY_SQL = _WITH + """
SELECT category, product_id, total_revenue,
  row_number() OVER (PARTITION BY category ORDER BY total_revenue DESC, product_id)::INT
    AS rank_in_category,
  CASE WHEN sum(total_revenue) OVER (PARTITION BY category) <> 0
    THEN total_revenue / sum(total_revenue) OVER (PARTITION BY category) END AS category_share
FROM (SELECT product_id, product_name, category, sum(order_amount) AS total_revenue
      FROM silver_orders GROUP BY product_id, product_name, category)"""

RUNNING_DAILY_REVENUE_SQL = _WITH + """
SELECT order_day, total_revenue,
  sum(total_revenue) OVER (ORDER BY order_day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
    AS cumulative_revenue,
  sum(total_revenue) OVER (ORDER BY order_day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
    AS trailing_7d_revenue
FROM (SELECT order_date AS order_day, sum(order_amount) AS total_revenue FROM silver_orders
      WHERE order_date IS NOT NULL GROUP BY order_date)"""

REPEAT_PURCHASE_GAPS_SQL = _WITH + """
SELECT customer_id, count(DISTINCT order_date)::BIGINT AS order_days,
  min(order_date) AS first_order_day, max(order_date) AS last_order_day,
  (max(order_date) - min(order_date)) / (count(DISTINCT order_date) - 1) AS avg_gap_days
FROM silver_orders WHERE order_date IS NOT NULL GROUP BY customer_id
HAVING count(DISTINCT order_date) >= 2"""

CUSTOMER_COHORT_RETENTION_SQL = _WITH + """, active AS (
  SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS order_month
  FROM silver_orders WHERE order_date IS NOT NULL),
cohorts AS (SELECT customer_id, min(order_month) AS cohort_month FROM active GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT c.cohort_month,
  ((year(a.order_month) - year(c.cohort_month)) * 12 + month(a.order_month) - month(c.cohort_month))::INT
    AS months_since,
  count(*)::BIGINT AS active_customers, s.cohort_size::BIGINT AS cohort_size,
  count(*) / s.cohort_size AS retention
FROM active a JOIN cohorts c USING (customer_id) JOIN sizes s USING (cohort_month)
GROUP BY c.cohort_month, months_since, s.cohort_size"""

PAYMENT_DELAY_PROFILE_SQL = _WITH + """
SELECT (p.payment_date - o.order_date)::INT AS delay_days, count(*)::BIGINT AS payments,
  sum(p.amount) AS amount
FROM silver_payments p JOIN silver_orders o USING (order_id) GROUP BY 1"""

SAMPLE_CATEGORY_COUNTS_SQL = _WITH + """
SELECT category, count(*)::BIGINT AS n FROM silver_orders GROUP BY category"""

# -- quarantine ------------------------------------------------------------------

QUARANTINE_REJECTS_SQL = _WITH + """,
customer_ranks AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY
    customer_name NULLS LAST, email NULLS LAST, city NULLS LAST, state NULLS LAST,
    country NULLS LAST, loyalty_tier NULLS LAST) AS rn
  FROM retail_customers WHERE customer_id IS NOT NULL),
product_ranks AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY product_name NULLS LAST,
    category NULLS LAST, subcategory NULLS LAST, price NULLS LAST, cost NULLS LAST) AS rn
  FROM retail_products WHERE product_id IS NOT NULL),
order_ranks AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY customer_id NULLS LAST,
    product_id NULLS LAST, order_date NULLS LAST, quantity NULLS LAST, discount NULLS LAST,
    order_amount NULLS LAST, order_note NULLS LAST) AS rn
  FROM retail_orders
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL),
payment_ranks AS (
  SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY order_id NULLS LAST,
    payment_date NULLS LAST, payment_method NULLS LAST, payment_status NULLS LAST,
    amount NULLS LAST) AS rn
  FROM retail_payments WHERE payment_id IS NOT NULL AND order_id IS NOT NULL),
reasons AS (
  SELECT 'customers' AS table_name, 'null_key' AS reason, count(*) AS n
    FROM retail_customers WHERE customer_id IS NULL
  UNION ALL SELECT 'customers', 'duplicate_key', count(*) FROM customer_ranks WHERE rn > 1
  UNION ALL SELECT 'products', 'null_key', count(*) FROM retail_products WHERE product_id IS NULL
  UNION ALL SELECT 'products', 'duplicate_key', count(*) FROM product_ranks WHERE rn > 1
  UNION ALL SELECT 'products', 'invalid_value',
    (SELECT count(*) FROM product_ranks WHERE rn = 1) - (SELECT count(*) FROM clean_products)
  UNION ALL SELECT 'orders', 'null_key', count(*) FROM retail_orders
    WHERE order_id IS NULL OR customer_id IS NULL OR product_id IS NULL
  UNION ALL SELECT 'orders', 'duplicate_key', count(*) FROM order_ranks WHERE rn > 1
  UNION ALL SELECT 'orders', 'invalid_value',
    (SELECT count(*) FROM order_ranks WHERE rn = 1) - (SELECT count(*) FROM clean_orders)
  UNION ALL SELECT 'orders', 'unknown_customer',
    (SELECT count(*) FROM clean_orders) - (SELECT count(*) FROM orders_with_known_customer)
  UNION ALL SELECT 'orders', 'unknown_product',
    (SELECT count(*) FROM orders_with_known_customer) - (SELECT count(*) FROM orders_with_product)
  UNION ALL SELECT 'payments', 'null_key', count(*) FROM retail_payments
    WHERE payment_id IS NULL OR order_id IS NULL
  UNION ALL SELECT 'payments', 'duplicate_key', count(*) FROM payment_ranks WHERE rn > 1
  UNION ALL SELECT 'payments', 'invalid_value',
    (SELECT count(*) FROM payment_ranks WHERE rn = 1) - (SELECT count(*) FROM clean_payments)
  UNION ALL SELECT 'payments', 'unknown_order',
    (SELECT count(*) FROM clean_payments) - (SELECT count(*) FROM payments_with_known_order))
SELECT table_name, reason, n::BIGINT AS row_count FROM reasons WHERE n > 0"""

CUSTOMER_LIFETIME_VALUE_SQL = _WITH + """
SELECT customer_id, count(*)::BIGINT AS total_orders, sum(revenue) AS revenue_to_date,
  count(DISTINCT date_trunc('month', order_date))::BIGINT AS active_months,
  count(order_date) / nullif(count(DISTINCT date_trunc('month', order_date)), 0) AS orders_per_active_month
FROM silver_orders GROUP BY customer_id"""

CATEGORY_PRICE_BANDS_SQL = _WITH + """
SELECT o.category, (SELECT max(e) FROM (VALUES (0), (10), (25), (50), (100), (250)) b(e) WHERE e <= p.price)::INT
    AS price_from, count(*)::BIGINT AS total_orders, sum(o.order_amount) AS total_revenue
FROM silver_orders o JOIN clean_products p USING (product_id) GROUP BY 1, 2"""

ORDER_PAYMENT_BALANCE_SQL = _WITH + """, paid AS (
  SELECT o.order_id, o.order_amount, coalesce((SELECT sum(p.amount) FROM silver_payments p
    WHERE p.order_id = o.order_id AND p.payment_status = 'SUCCESS'), 0)::DOUBLE AS paid_amount
  FROM silver_orders o),
balanced AS (SELECT *, CASE WHEN abs(order_amount - paid_amount) < 0.005 THEN 0
    ELSE order_amount - paid_amount END AS balance FROM paid)
SELECT *, CASE WHEN isnan(balance) THEN 'unclear' WHEN balance = 0 THEN 'settled'
  WHEN balance > 0 THEN 'open' ELSE 'overpaid' END AS state FROM balanced"""

PRODUCT_GROSS_PROFIT_SQL = _WITH + """
SELECT o.product_id, o.product_name, o.category, sum(o.order_amount) AS total_revenue,
  sum(o.quantity * p.cost) AS total_cost, sum(o.order_amount) - sum(o.quantity * p.cost) AS gross_profit
FROM silver_orders o JOIN clean_products p USING (product_id) GROUP BY 1, 2, 3"""
