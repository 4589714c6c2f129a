"""Test sampling, approximate aggregates and models against exact results and held-out data."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom.models.cancellation import CancellationModel
from orderloom.models.forecast import backtest
from orderloom.models.prices import PriceModel
from orderloom.operators.ranking import sample_rows
from orderloom.operators.statistics import find_frequent_values, summary_stats
from orderloom.plans import estimates, steps
from orderloom.plans import shared_sql as sql
from orderloom.reports.customers import distinct_customers
from orderloom.schemas import PURCHASE_ORDERS
from orderloom.sources.parquet import load_table
from tests.awkward import generate_edge_case_tables, write_tables
from tests.support import assert_matches_sql, collect_sorted_rows, run_sql, table


@pytest.fixture
def sample_dir(data_root):
    return str(data_root / "sf0.01")


def test_sample_returns_source_rows_regardless_of_partitioning(spark, awkward_dir):
    orders = load_table(spark, awkward_dir, "purchase_orders")
    sampled = collect_sorted_rows(estimates.sample_orders(spark, awkward_dir, seed=7))
    assert len(set(sampled)) == 2 and set(sampled) <= set(collect_sorted_rows(orders))
    assert (
        collect_sorted_rows(
            sample_rows(orders.repartition(5), 2, "purchase_order_id", 7)
        )
        == sampled
    )
    assert (
        collect_sorted_rows(estimates.sample_orders(spark, awkward_dir, seed=8))
        != sampled
    )
    assert sample_rows(orders.limit(1)).count() == 1
    assert steps.sample_rows(spark, awkward_dir).count() == 2


def test_sample_is_uniformly_distributed(spark):
    sampled = sample_rows(spark.range(100_000), 2000, "id", seed=1).collect()
    decile_counts = Counter(row.id // 10_000 for row in sampled)
    assert all(150 < decile_counts[decile] < 250 for decile in range(10))


def test_approximate_quartiles_are_within_rank_tolerance(spark):
    df = spark.range(100_000).select(
        (F.xxhash64("id") % 1000 * F.col("id")).alias("value")
    )
    values = sorted(row.value for row in df.collect())
    summary = summary_stats(df).first()
    for percentile in (25, 50, 75):
        estimate = summary[f"p{percentile}"]
        rank = percentile * 1000
        assert bisect_left(values, estimate) < bisect_right(values, estimate)
        assert (
            bisect_left(values, estimate) - 100
            <= rank
            <= bisect_right(values, estimate) + 100
        )


def test_exact_summary_handles_high_cardinality(spark, slicing):
    rng = random.Random(0)
    values = [10**12 + int(rng.gauss(0, 1000)) for _ in range(2001)]
    summary = summary_stats(
        table(spark, "value long", [(v,) for v in values]), exact=True
    ).first()
    assert summary[1:4] == pytest.approx(
        (2001, np.mean(values), np.std(values, ddof=1)), rel=1e-9
    )
    assert summary[4:] == tuple(sorted(values)[::500])


def test_approximate_summary_is_exact_except_for_quartiles(
    spark, awkward_dir, empty_dir
):
    expected_sql = f"SELECT * EXCLUDE (p25, p50, p75) FROM ({steps.SUMMARY_STATS_SQL})"
    for data_dir in (awkward_dir, empty_dir):
        summary = estimates.order_summary_approx(spark, data_dir).drop(
            "p25", "p50", "p75"
        )
        assert_matches_sql(summary, data_dir, expected_sql)


def test_low_cardinality_customer_counts_are_exact_at_every_rollup_level(
    spark, awkward_dir, empty_dir
):
    expected_sql = """
        SELECT CASE grouping(city, order_year) WHEN 0 THEN 'city_year' WHEN 1 THEN 'city'
               ELSE 'all' END AS group_level, city, order_year, count(*) AS n_orders,
               count(DISTINCT customer_unified_key) AS n_customers
        FROM (SELECT *, year(date_key)::INT AS order_year FROM purchase_orders)
        WHERE customer_unified_key IS NOT NULL GROUP BY ROLLUP (city, order_year)"""
    for data_dir in (awkward_dir, empty_dir):
        assert_matches_sql(
            estimates.distinct_customers_approx(spark, data_dir), data_dir, expected_sql
        )


def test_high_cardinality_customer_counts_are_within_five_percent(spark):
    orders = spark.range(600_000).select(
        (F.col("id") % 200_000).alias("customer_unified_key"),
        (F.col("id") % 2).cast("string").alias("city"),
        F.make_date(2020 + F.col("id") % 3, F.lit(1), F.lit(1)).alias("date_key"),
    )
    for row in distinct_customers(orders).collect():
        exact_count = 200_000 if row.group_level == "all" else 100_000
        assert row.n_customers == pytest.approx(exact_count, rel=0.05)


def assert_frequent_items_accurate(approx_counts: dict, exact_counts: Counter):
    total = exact_counts.total()
    assert {
        value for value, n in exact_counts.items() if n > total / 500
    } <= approx_counts.keys()
    for value, count in approx_counts.items():
        assert (
            exact_counts[value] >= total / 1000
            and abs(count - exact_counts[value]) <= total / 1000
        )


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    rng = random.Random(0)
    values = [str(int(rng.paretovariate(0.08))) for _ in range(150_000)]
    df = table(spark, "name string", [(value,) for value in values]).coalesce(2)
    assert_frequent_items_accurate(
        dict(find_frequent_values(df, "name", 1 / 500).collect()), Counter(values)
    )


def test_frequent_customers(spark, sample_dir, awkward_dir, empty_dir):
    names_sql = "SELECT customer_name FROM purchase_orders WHERE customer_name <> ''"
    for data_dir in (sample_dir, awkward_dir, empty_dir):
        exact_counts = Counter(
            name for (name,) in run_sql(data_dir, names_sql).fetchall()
        )
        assert_frequent_items_accurate(
            dict(estimates.frequent_customers_approx(spark, data_dir).collect()),
            exact_counts,
        )


def compute_roc_auc(labels, scores):
    pairwise_diffs = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return (np.sign(pairwise_diffs).mean() + 1) / 2


def test_cancellation_model_outperforms_payment_method_baseline(spark, sample_dir):
    orders = load_table(spark, sample_dir, "purchase_orders").where(
        "created_at IS NOT NULL"
    )
    train_labels = defaultdict(list)
    holdout_orders = {}
    for order in orders.collect():
        if order.created_at < datetime(2023, 1, 1):
            train_labels[order.payment_method].append(order.status == "canceled")
        else:
            holdout_orders[order.purchase_order_id] = order
    base_rate = np.mean([label for labels in train_labels.values() for label in labels])
    rates = {
        method: np.mean(labels)
        for method, labels in train_labels.items()
        if method is not None
    }

    keys, labels, risks = zip(
        *estimates.cancellation_risk_model(spark, sample_dir).collect()
    )
    labels, risks = np.array(labels), np.array(risks)
    baseline_risks = np.array(
        [rates.get(holdout_orders[key].payment_method, base_rate) for key in keys]
    )
    assert sorted(keys) == sorted(holdout_orders)
    assert list(labels) == [holdout_orders[key].status == "canceled" for key in keys]
    assert compute_roc_auc(labels, risks) > compute_roc_auc(labels, baseline_risks)
    assert np.mean((risks - labels) ** 2) < np.mean((base_rate - labels) ** 2)


def test_cancellation_model_distinguishes_rare_payment_methods_with_many_districts(
    spark,
):
    rows = [
        dict(
            district=f"D{n % 80}",
            payment_method="COD",
            status="canceled" if n % 3 else "shipped",
        )
        for n in range(24_000)
    ]
    for method, status in (("doomed", "canceled"), ("safe", "delivered")):
        rows += [row | dict(payment_method=method, status=status) for row in rows[:200]]
    orders = table(spark, PURCHASE_ORDERS, rows)
    scored = CancellationModel.fit(orders).score(orders)
    risks = dict(scored.groupBy("payment_method").avg("risk").collect())
    assert risks["safe"] < 0.15 and risks["doomed"] > 0.85
    assert scored.columns == [*orders.columns, "risk"]


def test_holdout_labels_do_not_leak_into_predictions(spark, awkward_dir, tmp_path):
    tables = generate_edge_case_tables()
    for order in tables["purchase_orders"]:
        if order["created_at"] and order["created_at"] >= datetime(2023, 1, 1):
            order["status"] = "canceled"
    for line in tables["order_lines"]:
        if line.get("create_time") == "07 Mar 2019":
            line["unit_price"] = 1
    altered_dir = write_tables(tmp_path, tables)

    risks, altered_risks = (
        dict(
            collect_sorted_rows(
                estimates.cancellation_risk_model(spark, data_dir),
                "purchase_order_id",
                "risk",
            )
        )
        for data_dir in (awkward_dir, altered_dir)
    )
    assert risks == pytest.approx(altered_risks)
    assert risks and all(0 <= risk <= 1 for risk in risks.values())
    prices, altered_prices = (
        collect_sorted_rows(
            estimates.learned_price_fill(spark, data_dir),
            "predicted_price",
            "seller_sku",
        )
        for data_dir in (awkward_dir, altered_dir)
    )
    assert prices == altered_prices and prices[0][0] >= 1


def test_price_imputation_halves_median_error_of_constant_baseline(spark, sample_dir):
    predictions = estimates.learned_price_fill(spark, sample_dir)
    holdout_sql = f"""
        SELECT order_item_id, order_number, seller_sku, unit_price FROM {sql.VALID_LINES}
        WHERE unit_price IS NULL OR coalesce({sql.parse_timestamp("create_time")} >= '2023-01-01', true)"""
    assert_matches_sql(predictions.drop("predicted_price"), sample_dir, holdout_sql)
    actual, predicted = np.array(
        collect_sorted_rows(predictions.dropna(), "unit_price", "predicted_price")
    ).T
    assert np.median(abs(predicted - actual)) <= np.median(abs(155000 - actual)) / 2


def test_price_model_follows_trend_ignores_outliers_and_falls_back_to_sku_family(spark):
    schema = "seller_sku string, create_time string, unit_price long"
    train_rows = [
        (
            sku,
            f"01 Jun {2020 + year_offset} 12:00",
            int(price * 1.1**year_offset) * factor,
        )
        for sku, price in (("MUG-1", 1000), ("CAP-1", 5000), ("BAG-1", 9000))
        for year_offset in range(3)
        for factor in (0, 1, 1, 1000)
    ]
    holdout_rows = [
        (sku, "01 Jun 2023 12:00", None) for sku in ("MUG-1", "BAG-2", "HAT-1")
    ]
    model = PriceModel.fit(table(spark, schema, train_rows))
    predicted = collect_sorted_rows(
        model.predict(table(spark, schema, holdout_rows)),
        "seller_sku",
        "predicted_price",
    )
    assert dict(predicted) == pytest.approx(
        {"MUG-1": 1331, "BAG-2": 11979, "HAT-1": 6655}, abs=2
    )


def test_forecast_outperforms_seasonal_naive_baseline(spark, sample_dir):
    result = estimates.monthly_order_forecast(spark, sample_dir)
    expected_sql = """
        WITH months AS (
            SELECT city, date_trunc('month', date_key) AS start FROM purchase_orders),
        wanted AS (
            SELECT city, unnest([make_date(2023, m, 1) FOR m IN range(1, 9)]) AS month_start
            FROM (SELECT DISTINCT city FROM months WHERE start < '2023-01-01'))
        SELECT city, month_start, count(*) FILTER (start = month_start) AS actual,
               count(*) FILTER (start = month_start - INTERVAL 1 YEAR) AS last_year
        FROM wanted JOIN months USING (city) GROUP BY ALL"""
    assert_matches_sql(result.drop("forecast"), sample_dir, expected_sql)
    actual, last_year, forecast = np.array(
        collect_sorted_rows(result, "actual", "last_year", "forecast")
    ).T
    assert forecast.min() >= 0
    assert ((forecast - actual) ** 2).sum() < ((last_year - actual) ** 2).sum()


def test_forecast_extrapolates_trend_and_seasonality(spark):
    def monthly_order_count(year, month):
        return int(200 * 1.5 ** (year - 2020 + month / 12) * (2 if month == 3 else 1))

    days = [
        date(year, month, 9) for year in (2020, 2021, 2022) for month in range(1, 13)
    ]
    rows = [
        ("A", day)
        for day in days
        for _ in range(monthly_order_count(day.year, day.month))
    ]
    orders = table(
        spark, "city string, date_key date", [*rows, ("Faded", date(1999, 1, 1))]
    )
    for row in backtest(orders, date(2023, 1, 1), 4).collect():
        expected = (
            monthly_order_count(2023, row.month_start.month) if row.city == "A" else 0
        )
        assert row.forecast == pytest.approx(expected, rel=0.03)


def test_forecast_uses_full_history_and_is_robust_to_outlier_dates(spark, sample_dir):
    orders = load_table(spark, sample_dir, "purchase_orders").select("city", "date_key")
    outliers = table(
        spark, orders.schema, [("Typo", date(1, 1, 1)), ("Typo", date(2012, 1, 1))]
    )
    full_total, recent_total, total_with_outliers = (
        backtest(df, date(2023, 1, 1), 8).agg(F.sum("forecast")).first()[0]
        for df in (
            orders,
            orders.where("year(date_key) > 2019"),
            orders.union(outliers),
        )
    )
    assert recent_total != pytest.approx(full_total, rel=1e-3)
    assert total_with_outliers == pytest.approx(full_total, rel=1e-3)


def test_segments_are_compact_and_ordered_by_mean_spend(spark, sample_dir):
    result = estimates.customer_segments(spark, sample_dir)
    rfm_sql = f"""
        SELECT customer_unified_key,
               (max(max(date_key)) OVER () - max(date_key))::INT AS recency_days,
               count(*) AS n_orders, {sql.total("total_payment")} AS total
        FROM purchase_orders WHERE customer_unified_key IS NOT NULL AND date_key IS NOT NULL
        GROUP BY customer_unified_key"""
    assert_matches_sql(result.drop("segment"), sample_dir, rfm_sql)

    _, recency, frequency, spend, segment = np.array(result.collect()).T
    features = np.column_stack([recency, np.log(frequency), np.log1p(spend.clip(0))])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array([features[segment == s].mean(axis=0) for s in range(5)])
    nearest_centroid = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == segment).mean() >= 0.95
    assert ((features - centroids[segment]) ** 2).sum() <= 0.4 * (features**2).sum()
    assert (np.diff([spend[segment == s].mean() for s in range(5)]) > 0).all()


@pytest.mark.parametrize(
    "query",
    [
        estimates.cancellation_risk_model,
        estimates.learned_price_fill,
        estimates.monthly_order_forecast,
        estimates.customer_segments,
    ],
)
def test_models_handle_minimal_training_data(spark, tmp_path, query):
    order = dict(
        purchase_order_id="a",
        city="A",
        customer_unified_key=1,
        date_key=date(2022, 5, 5),
    )
    line = dict(delivery_type="standard", create_time="unreadable", order_number=1)
    order["created_at"] = datetime(2023, 5, 5)
    tables = {"purchase_orders": [order], "order_lines": [line]}
    rows = query(spark, write_tables(tmp_path, tables)).collect()
    assert rows and all(math.isfinite(row[-1]) and row[-1] >= 0 for row in rows)
