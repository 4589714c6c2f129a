"""Sales, customer and order lifecycle reports."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.jobs import identities
from orderloom.plans import shared_sql as sql
from orderloom.reports import customers, lifecycle, sales
from orderloom.sources.parquet import load_table


def revenue_by_area_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up orders, customers, payments and discounts by ward, district, city and grand total.

    ``area_level`` distinguishes subtotal rows from groups whose area is null in the data.
    """
    return sales.revenue_by_area_levels(load_table(spark, data_dir, "purchase_orders"))


REVENUE_BY_AREA_LEVELS_SQL = f"""
    SELECT CASE grouping(city, district, ward) WHEN 0 THEN 'ward' WHEN 1 THEN 'district'
                WHEN 3 THEN 'city' ELSE 'all' END AS area_level,
           city, district, ward, count(*) AS n_orders,
           count(DISTINCT customer_unified_key) AS n_customers,
           {sql.total("total_payment")} AS total, {sql.total("total_discount")} AS discount
    FROM purchase_orders GROUP BY ROLLUP (city, district, ward)"""


def monthly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled monthly revenue per city, with year-to-date and year-over-year metrics."""
    return sales.monthly_revenue_growth(load_table(spark, data_dir, "purchase_orders"))


MONTHLY_REVENUE_GROWTH_SQL = f"""
    WITH dated AS (
        SELECT city, date_trunc('month', date_key)::DATE AS start, total_payment
        FROM purchase_orders WHERE date_key IS NOT NULL),
    calendar AS (
        SELECT city, unnest(generate_series(min(start), max(start), INTERVAL 1 MONTH))::DATE
               AS month_start FROM dated GROUP BY city),
    months AS (
        SELECT c.city, month_start, count(start) AS n_orders, {sql.total("total_payment")} AS total
        FROM calendar c LEFT JOIN dated d ON c.city IS NOT DISTINCT FROM d.city
                                         AND month_start = start GROUP BY ALL)
    SELECT m.*, sum(m.total) OVER (PARTITION BY m.city, year(m.month_start)
                                   ORDER BY m.month_start)::BIGINT AS year_to_date,
           m.total / nullif(earlier.total, 0) AS year_ratio
    FROM months m LEFT JOIN months earlier ON m.city IS NOT DISTINCT FROM earlier.city
     AND m.month_start = earlier.month_start + INTERVAL 1 YEAR"""


def cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cancellation rate, lost revenue and top reason per month and payment method."""
    return sales.cancellation_rates(load_table(spark, data_dir, "purchase_orders"))


CANCELLATION_RATES_SQL = f"""
    WITH marked AS (
        SELECT strftime(created_at, '%Y-%m') AS order_month, payment_method, total_payment,
               status = 'canceled' AS canceled,
               if(canceled, nullif(cancellation_reason, ''), NULL) AS reason
        FROM purchase_orders),
    weighed AS (
        SELECT *, count(reason) OVER (PARTITION BY order_month, payment_method, reason) AS votes
        FROM marked)
    SELECT order_month, payment_method, count(*) AS n_orders,
           count(*) FILTER (canceled) AS n_canceled, n_canceled / n_orders AS rate,
           {sql.total("if(canceled, total_payment, 0)")} AS lost_payment,
           first(reason ORDER BY votes DESC, reason) AS top_reason
    FROM weighed GROUP BY order_month, payment_method"""


def delivery_time_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize delivery times of delivered orders, in minutes, per city and shipping method.

    Excludes orders whose delivery date is the placeholder value or precedes their creation time.
    """
    return sales.delivery_time_by_city(load_table(spark, data_dir, "purchase_orders"))


DELIVERY_TIME_BY_CITY_SQL = """
    WITH durations AS (
        SELECT city, shipping_method,
               (epoch_us(delivered_date) - epoch_us(created_at)) // 60000000 AS minutes
        FROM purchase_orders
        WHERE status = 'delivered' AND delivered_date >= created_at
          AND delivered_date <> TIMESTAMP '2000-01-01')
    SELECT city, shipping_method, count(*) AS n_orders, avg(minutes) AS mean_minutes,
           list(minutes ORDER BY minutes)[(count(*) + 1) // 2] AS p50_minutes,
           list(minutes ORDER BY minutes)[(count(*) * 9 + 9) // 10] AS p90_minutes
    FROM durations GROUP BY city, shipping_method"""


def payment_discount_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders in bins of 50,000 (payment) by 10,000 (discount) for a heat map.

    Unlike the scatter plot, the result can be plotted regardless of order volume.
    """
    return sales.payment_discount_grid(load_table(spark, data_dir, "purchase_orders"))


PAYMENT_DISCOUNT_GRID_SQL = """
    SELECT floor(total_payment / 50000)::BIGINT * 50000 AS payment_from,
           floor(total_discount / 10000)::BIGINT * 10000 AS discount_from, count(*) AS n_orders
    FROM purchase_orders WHERE total_payment IS NOT NULL AND total_discount IS NOT NULL
    GROUP BY ALL"""


def payment_discount_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress discount on payment for each year, returning slope, intercept and correlation."""
    return sales.payment_discount_fit(load_table(spark, data_dir, "purchase_orders"))


PAYMENT_DISCOUNT_FIT_SQL = """
    SELECT order_year, count(*) AS n_orders,
           CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS slope,
           CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS intercept,
           CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(y, x) END
               AS correlation
    FROM (SELECT year(date_key)::INT AS order_year, total_payment AS x, total_discount AS y
          FROM purchase_orders)
    WHERE order_year IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL GROUP BY order_year"""


def top_customers_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's top 20 customers by order count, identified by phone rather than name."""
    return customers.top_customers_by_city(
        load_table(spark, data_dir, "purchase_orders")
    )


TOP_CUSTOMERS_BY_CITY_SQL = f"""
    SELECT city, row_number() OVER (PARTITION BY city ORDER BY n_orders DESC, total DESC,
                                    customer_unified_key)::INT AS place,
           customer_unified_key, n_orders, total
    FROM (SELECT city, customer_unified_key, count(*) AS n_orders,
                 {sql.total("total_payment")} AS total
          FROM purchase_orders WHERE customer_unified_key IS NOT NULL GROUP BY ALL)
    QUALIFY place <= 20"""


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention for cohorts defined by month of first order."""
    return customers.cohort_retention(load_table(spark, data_dir, "purchase_orders"))


CUSTOMER_COHORT_RETENTION_SQL = f"""
    SELECT strftime(joined_at, '%Y-%m') AS cohort_month,
           date_diff('month', joined_at, created_at)::INT AS months_since,
           count(DISTINCT customer_unified_key) AS n_customers,
           {sql.total("total_payment")} AS total,
           n_customers / max(n_customers) OVER (PARTITION BY cohort_month) AS retention
    FROM (SELECT *, min(created_at) OVER (PARTITION BY customer_unified_key) AS joined_at
          FROM purchase_orders WHERE customer_unified_key IS NOT NULL AND created_at IS NOT NULL)
    GROUP BY cohort_month, months_since"""


def unify_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each order to a customer identity across phone number and email changes.

    Orders linked by a shared phone or email, directly or transitively, belong to the same customer.
    """
    return identities.unify_customers(load_table(spark, data_dir, "purchase_orders"))


UNIFY_CUSTOMERS_SQL = """
    WITH RECURSIVE contacts AS (
        SELECT purchase_order_id, customer_unified_key,
               'phone ' || customer_unified_key AS by_phone,
               CASE WHEN contains(email, '@') THEN 'email ' || translate(trim(email, ' '),
                    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') END AS by_email,
               coalesce(by_phone, by_email, 'order ' || purchase_order_id) AS node
        FROM purchase_orders),
    links AS (
        SELECT DISTINCT unnest([by_phone, by_email]) AS here, unnest([by_email, by_phone]) AS there
        FROM contacts WHERE by_phone IS NOT NULL AND by_email IS NOT NULL),
    reach(node, here) AS (
        SELECT node, node FROM contacts
        UNION SELECT node, there FROM reach JOIN links USING (here))
    SELECT purchase_order_id, min(purchase_order_id) OVER w AS group_id,
           count(*) OVER w AS group_orders,
           count(DISTINCT customer_unified_key) OVER w AS group_phones
    FROM contacts JOIN (SELECT node, min(here) AS root FROM reach GROUP BY node) USING (node)
    WINDOW w AS (PARTITION BY root)"""


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the count and elapsed hours of each status transition in the change feed."""
    return lifecycle.status_transitions(load_table(spark, data_dir, "order_changes"))


STATUS_TRANSITIONS_SQL = f"""
    SELECT from_status, to_status, count(*) AS n_transitions,
           count(DISTINCT purchase_order_id) AS n_orders, avg(hours) AS mean_hours,
           max(hours) AS max_hours
    FROM (SELECT purchase_order_id, status AS from_status, lead(status) OVER runs AS to_status,
                 (epoch_us(lead(changed_at) OVER runs) - epoch_us(changed_at)) / 3600e6 AS hours
          FROM {sql.STATUS_RUNS}
          WINDOW runs AS (PARTITION BY purchase_order_id ORDER BY changed_at))
    WHERE hours IS NOT NULL GROUP BY ALL"""


def daily_status_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct order counts and value per status as of each midnight from the order history."""
    return lifecycle.daily_status_backlog(load_table(spark, data_dir, "order_history"))


DAILY_STATUS_BACKLOG_SQL = f"""
    WITH days AS (
        SELECT unnest(generate_series(min(effective_ts)::DATE, max(effective_ts)::DATE,
                                      INTERVAL 1 DAY)) AS midnight FROM order_history)
    SELECT midnight::DATE AS backlog_date, status, count(*) AS n_orders,
           {sql.total("total_payment")} AS total
    FROM days JOIN order_history ON effective_ts <= midnight AND midnight < expiry_ts
    GROUP BY ALL"""
