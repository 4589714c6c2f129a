"""Slowly changing dimensions (SCDs) for orders and customers, and queries on their history."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.jobs import dimensions
from orderloom.jobs.feed import apply_changes
from orderloom.jobs.maintenance import note_deliveries
from orderloom.jobs.star import publish_star_schema
from orderloom.operators import periods, scd
from orderloom.operators.joins import lookup_join
from orderloom.operators.scd import PERIOD_COLUMNS, format_period_bounds
from orderloom.plans import shared_sql as sql
from orderloom.plans.tables import adopt_versioned_table, create_versioned_table
from orderloom.rules import (
    CHANGED_COLUMNS,
    CUSTOMER_KEY,
    ORDER_AMOUNT_COLUMNS,
    ORDER_KEY,
    ORDER_YEAR,
    TRACKED_COLUMNS,
)
from orderloom.sources.parquet import load_table, store
from orderloom.sources.workspace import materialize, new_scratch_path

EXTRACT_TAKEN_AT = "2023-10-01"


def order_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load an initial SCD Type 2 dimension with every order current and effective from 2022-01-01.

    Reads version 0 of the order table so that later maintenance does not affect the initial state.
    The dimension is published as a current table and a history table.
    """
    orders = create_versioned_table(spark, data_dir)
    orders.apply(note_deliveries)
    dimension = dimensions.load_dimension(
        orders, new_scratch_path(spark, "order-dimension"), version=0
    )
    return format_period_bounds(dimension.read())


ORDER_DIMENSION_LOAD_SQL = """
    SELECT *, 1 AS is_current, '2022-01-01 00:00:00.000000' AS effective_ts,
           '9999-12-31 23:59:59.999000' AS expiry_ts
    FROM purchase_orders"""


def scd1_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed as SCD Type 1, keeping only the latest state of each order.

    Changes older than the stored row are ignored, and orders found only in the feed are inserted.
    """
    orders = load_table(spark, data_dir, "purchase_orders")
    change = apply_changes(orders, load_table(spark, data_dir, "order_changes"))
    stored = store(change.result(), new_scratch_path(spark, "type1-dimension"))
    return stored.select(ORDER_KEY, "source_order_id", *CHANGED_COLUMNS, "updated_at")


SCD1_APPLY_SQL = sql.ORDERS_AFTER_CHANGES


def scd2_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD Type 2 history of status, refund status and city, one row per order and period.

    The full feed is sorted by event time, so late-arriving changes fall in the correct period.
    """
    orders = load_table(spark, data_dir, "purchase_orders").select(
        ORDER_KEY, *TRACKED_COLUMNS
    )
    changes = load_table(spark, data_dir, "order_changes")
    history = dimensions.extend_history(
        dimensions.build_initial_history(orders), changes
    ).result()
    return format_period_bounds(
        store(history, new_scratch_path(spark, "type2-dimension"))
    )


SCD2_APPLY_SQL = f"""
    WITH states AS (
        SELECT purchase_order_id, status, refund_status, city, TIMESTAMP '2022-01-01' AS start
        FROM purchase_orders
        UNION ALL
        SELECT purchase_order_id, status, refund_status, city, changed_at FROM {sql.DEDUPLICATED_CHANGES}
        WHERE changed_at > TIMESTAMP '2022-01-01'
           OR purchase_order_id NOT IN (SELECT purchase_order_id FROM purchase_orders)),
    starts AS (
        SELECT * FROM states
        QUALIFY [status, refund_status, city] IS DISTINCT FROM
                lag([status, refund_status, city]) OVER (PARTITION BY purchase_order_id
                                                         ORDER BY start))
    SELECT * EXCLUDE (start), {sql.build_period_columns("start", "purchase_order_id")} FROM starts"""


def scd2_apply_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD Type 2 history incrementally, committing one version per weekly feed batch.

    Unlike ``scd2_apply``, this never rewrites history: closed periods are immutable, and changes
    that predate the current period are rejected.
    """
    orders = load_table(spark, data_dir, "purchase_orders").select(
        ORDER_KEY, *TRACKED_COLUMNS
    )
    history = dimensions.BatchedHistory(
        spark, new_scratch_path(spark, "batched-dimension")
    )
    history.start(orders)
    history.catch_up(load_table(spark, data_dir, "order_changes"))
    return format_period_bounds(history.dimension.read())


SCD2_APPLY_BATCHES_SQL = f"""
    WITH RECURSIVE arrivals AS (
        SELECT purchase_order_id, [status, refund_status, city] AS state,
               TIMESTAMP '2022-01-01' AS start, NULL::INT AS batch_no FROM purchase_orders
        UNION ALL
        SELECT purchase_order_id, max_by([status, refund_status, city], change_id), changed_at,
               batch_no
        FROM order_changes WHERE purchase_order_id IS NOT NULL AND changed_at IS NOT NULL
        GROUP BY ALL),
    queue AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY purchase_order_id
                                     ORDER BY batch_no NULLS FIRST, start) AS turn FROM arrivals),
    walk AS (
        SELECT purchase_order_id, turn, state, start FROM queue WHERE turn = 1
        UNION ALL
        SELECT w.purchase_order_id, q.turn, if(q.start > w.start, q.state, w.state),
               if(q.start > w.start AND q.state IS DISTINCT FROM w.state, q.start, w.start)
        FROM walk w JOIN queue q ON q.purchase_order_id = w.purchase_order_id
                                AND q.turn = w.turn + 1)
    SELECT purchase_order_id, state[1] AS status, state[2] AS refund_status, state[3] AS city,
           {sql.build_period_columns("start", "purchase_order_id")}
    FROM (SELECT DISTINCT purchase_order_id, state, start FROM walk)"""


def scd2_apply_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored SCD Type 2 history from a full snapshot instead of a change feed.

    Only orders whose status, refund status or city changed get a new period, effective from the
    snapshot time.
    """
    history = adopt_versioned_table(
        spark, data_dir, "order_history", partition_by=scd.IS_CURRENT
    )
    history.apply(
        partial(
            scd.scd2_apply_snapshot,
            snapshot=load_table(spark, data_dir, "order_extract"),
            keys=[ORDER_KEY],
            tracked=TRACKED_COLUMNS,
            at=EXTRACT_TAKEN_AT,
        )
    )
    return format_period_bounds(
        history.read().select(
            ORDER_KEY, *TRACKED_COLUMNS, "total_payment", *PERIOD_COLUMNS
        )
    )


SCD2_APPLY_SNAPSHOT_SQL = f"""
    WITH checked AS (
        SELECT h.*, is_current = 1 AND effective_ts < TIMESTAMP '2023-10-01'
               AND e.purchase_order_id IS NOT NULL AND [h.status, h.refund_status, h.city]
                   IS DISTINCT FROM [e.status, e.refund_status, e.city] AS closes
        FROM order_history h LEFT JOIN {sql.DEDUPLICATED_EXTRACT} e USING (purchase_order_id))
    SELECT purchase_order_id, status, refund_status, city, total_payment,
           if(closes, 0, is_current) AS is_current, {sql.format_timestamp("effective_ts")} AS effective_ts,
           {sql.format_timestamp("if(closes, TIMESTAMP '2023-10-01', expiry_ts)")} AS expiry_ts
    FROM checked
    UNION ALL
    SELECT purchase_order_id, status, refund_status, city, total_payment, 1,
           '2023-10-01 00:00:00.000000', '9999-12-31 23:59:59.999000'
    FROM {sql.DEDUPLICATED_EXTRACT} WHERE purchase_order_id NOT IN (
        SELECT purchase_order_id FROM checked WHERE is_current = 1 AND NOT closes)"""


def scd2_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a dimension as ``current`` and full ``history`` tables and return their union."""
    dimension = adopt_versioned_table(spark, data_dir, "order_history")
    current, history = dimensions.publish_dimension(
        dimension, new_scratch_path(spark, "published")
    )
    columns = [
        ORDER_KEY,
        "source_order_id",
        "status",
        "city",
        "total_payment",
        *PERIOD_COLUMNS,
    ]
    return format_period_bounds(
        current.select(F.lit("current").alias("table_name"), *columns).union(
            history.select(F.lit("history"), *columns)
        )
    )


SCD2_SPLIT_SQL = f"""
    SELECT unnest(if(is_current = 1, ['current', 'history'], ['history'])) AS table_name,
           purchase_order_id, source_order_id, status, city, total_payment, is_current,
           {sql.format_timestamp("effective_ts")} AS effective_ts,
           {sql.format_timestamp("expiry_ts")} AS expiry_ts
    FROM order_history"""


def scd3_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 3 dimension with each order's status, previous status and change time."""
    orders = load_table(spark, data_dir, "purchase_orders")
    dimension = dimensions.build_status_dimension(
        orders, load_table(spark, data_dir, "order_changes")
    )
    stored = store(dimension, new_scratch_path(spark, "type3-dimension"))
    return stored.select(ORDER_KEY, "status", "previous_status", "status_changed_ts")


SCD3_APPLY_SQL = f"""
    WITH states AS (
        SELECT purchase_order_id, status, '-infinity'::TIMESTAMP AS start FROM purchase_orders
        UNION ALL
        SELECT purchase_order_id, c.status, changed_at
        FROM {sql.DEDUPLICATED_CHANGES} c LEFT JOIN purchase_orders USING (purchase_order_id)
        WHERE updated_at IS NULL OR changed_at > updated_at),
    starts AS (
        SELECT *, lag(status) OVER w AS previous_status, row_number() OVER w AS turn FROM states
        WINDOW w AS (PARTITION BY purchase_order_id ORDER BY start)
        QUALIFY turn = 1 OR status IS DISTINCT FROM previous_status)
    SELECT purchase_order_id, status, previous_status,
           if(turn > 1, start, NULL) AS status_changed_ts
    FROM starts QUALIFY turn = max(turn) OVER (PARTITION BY purchase_order_id)"""


def scd2_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up an order's state as of a requested timestamp, returning one row per request.

    ``matches`` is 0 for an unknown order or a gap, and greater than 1 where periods overlap.
    """
    return periods.point_in_time_lookup(
        load_table(spark, data_dir, "order_lookups"),
        load_table(spark, data_dir, "order_history"),
        keys=[ORDER_KEY],
        request_id="lookup_id",
        time="as_of_ts",
        values=["status", "total_payment"],
    )


SCD2_POINT_IN_TIME_SQL = """
    SELECT lookup_id, count(effective_ts) OVER (PARTITION BY lookup_id) AS matches, effective_ts,
           status, total_payment
    FROM order_lookups l LEFT JOIN order_history h ON l.purchase_order_id = h.purchase_order_id
     AND effective_ts <= as_of_ts AND as_of_ts < expiry_ts
    QUALIFY row_number() OVER (PARTITION BY lookup_id ORDER BY effective_ts DESC,
                               status DESC NULLS LAST, total_payment DESC NULLS LAST) = 1"""


def scd2_interval_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with invalid SCD Type 2 history, with a count of each violation type."""
    return periods.audit_periods(
        load_table(spark, data_dir, "order_history"), [ORDER_KEY]
    )


SCD2_INTERVAL_AUDIT_SQL = f"""
    SELECT purchase_order_id, count(*) AS n_rows, count(*) FILTER (is_current = 1) AS n_current,
           count(*) FILTER (NOT lasts) AS n_empty,
           count(*) FILTER ((is_current = 1) <> (expiry_ts = {sql.OPEN_END})) AS n_bad_flags,
           count(*) FILTER (lasts AND effective_ts > covered_to) AS n_gaps,
           count(*) FILTER (lasts AND effective_ts < covered_to) AS n_overlaps
    FROM (SELECT *, expiry_ts > effective_ts AS lasts, max(expiry_ts) OVER (
                     PARTITION BY purchase_order_id, lasts ORDER BY effective_ts, expiry_ts
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_to
          FROM order_history)
    GROUP BY purchase_order_id
    HAVING n_current <> 1 OR n_empty + n_bad_flags + n_gaps + n_overlaps > 0"""


def scd2_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair all violations found by ``scd2_interval_audit`` and return the SCD Type 2 history.

    The repair is committed as a new version, so the invalid rows remain available for inspection.
    """
    history = adopt_versioned_table(
        spark, data_dir, "order_history", partition_by=ORDER_YEAR
    )
    violations = materialize(
        periods.audit_periods(history.read(), [ORDER_KEY]), "faulty-keys"
    )
    history.apply(partial(periods.repair_history, keys=[ORDER_KEY], faults=violations))
    return format_period_bounds(history.read())


SCD2_REPAIR_SQL = f"""
    WITH starts AS (
        SELECT DISTINCT ON (purchase_order_id, effective_ts) *, effective_ts AS start
        FROM order_history
        WINDOW own AS (PARTITION BY purchase_order_id)
        QUALIFY if(bool_or(expiry_ts > effective_ts) OVER own, expiry_ts > effective_ts,
                   effective_ts = max(effective_ts) OVER own)
        ORDER BY expiry_ts DESC, COLUMNS(* EXCLUDE (is_current)) DESC NULLS LAST)
    SELECT * EXCLUDE (is_current, effective_ts, expiry_ts, start),
           {sql.build_period_columns("start", "purchase_order_id")}
    FROM starts"""


def customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one row per customer with current contact details, previous city and order totals."""
    customers = dimensions.build_customer_dimension(
        load_table(spark, data_dir, "purchase_orders")
    )
    return store(customers, new_scratch_path(spark, "customer-dimension"))


CUSTOMER_DIMENSION_SQL = f"""
    SELECT customer_unified_key, customer_name, email, cities[-1] AS city,
           [other FOR other IN cities IF other <> cities[-1]][-1] AS previous_city,
           first_order_at, last_order_at, n_orders, total
    FROM (SELECT customer_unified_key,
                 last(customer_name ORDER BY created_at, purchase_order_id)
                     FILTER (customer_name <> '') AS customer_name,
                 last(email ORDER BY created_at, purchase_order_id) FILTER (email <> '') AS email,
                 list(city ORDER BY created_at, purchase_order_id) FILTER (city <> '') AS cities,
                 min(created_at) AS first_order_at, max(created_at) AS last_order_at,
                 count(*) AS n_orders, {sql.total("total_payment")} AS total
          FROM purchase_orders WHERE customer_unified_key IS NOT NULL AND created_at IS NOT NULL
          GROUP BY customer_unified_key)"""


def customer_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD Type 2 history of each customer's shipping address, with a period per change."""
    history = dimensions.build_address_history(
        load_table(spark, data_dir, "purchase_orders")
    )
    return format_period_bounds(
        store(history, new_scratch_path(spark, "address-history"))
    )


CUSTOMER_ADDRESS_HISTORY_SQL = f"""
    WITH counted AS (
        SELECT * FROM purchase_orders
        WHERE customer_unified_key IS NOT NULL AND created_at IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY customer_unified_key, created_at
                                   ORDER BY purchase_order_id DESC) = 1),
    islands AS (
        SELECT *, row_number() OVER (PARTITION BY customer_unified_key ORDER BY created_at)
                - row_number() OVER (PARTITION BY customer_unified_key, street, ward, district, city
                                     ORDER BY created_at) AS island FROM counted),
    runs AS (
        SELECT customer_unified_key, street, ward, district, city, count(*) AS n_orders,
               min(created_at) AS start
        FROM islands GROUP BY customer_unified_key, street, ward, district, city, island)
    SELECT * EXCLUDE (start), {sql.build_period_columns("start", "customer_unified_key")} FROM runs"""


def publish_order_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the order star schema and return its fact table joined to all three dimensions.

    ``current_city`` is the customer's latest city, and ``address_city`` their city at order time.
    """
    star = publish_star_schema(
        adopt_versioned_table(spark, data_dir), new_scratch_path(spark, "order-star")
    )
    current_city = F.col("city").alias("current_city")
    customers = star.customers.select("customer_id", CUSTOMER_KEY, current_city)
    addresses = star.addresses.select("address_id", "city", scd.EFFECTIVE_TS)
    addresses = addresses.toDF("address_id", "address_city", "address_since")
    facts = star.facts
    for dimension in (star.calendar, customers, addresses):
        facts = lookup_join(facts, dimension, dimension.columns[:1])
    return facts.select(
        *facts.drop(*ORDER_AMOUNT_COLUMNS).columns, *ORDER_AMOUNT_COLUMNS
    )


PUBLISH_ORDER_STAR_SQL = f"""
    SELECT purchase_order_id, coalesce(date_key::VARCHAR, 'unknown') AS day_id,
           coalesce(c.customer_unified_key::VARCHAR, 'unknown') AS customer_id,
           coalesce(a.customer_unified_key || ' ' || effective_ts, 'unknown') AS address_id,
           date_key AS calendar_date, quarter(date_key)::INT AS quarter,
           isodow(date_key)::INT AS weekday, c.customer_unified_key, c.city AS current_city,
           a.city AS address_city, effective_ts::TIMESTAMP AS address_since,
           total_unit_price, shipping_fee, total_payment, total_discount
    FROM purchase_orders o
    LEFT JOIN ({CUSTOMER_DIMENSION_SQL}) c ON c.customer_unified_key = o.customer_unified_key
    LEFT JOIN ({CUSTOMER_ADDRESS_HISTORY_SQL}) a ON a.customer_unified_key = o.customer_unified_key
     AND effective_ts::TIMESTAMP <= created_at AND created_at < expiry_ts::TIMESTAMP"""
