"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.logic import sum_or_zero
from orderloom.rules import CUSTOMER_KEY
from orderloom.sources.workspace import materialize


def compute_rfm_features(orders: DataFrame) -> DataFrame:
    """Compute recency, order count and total payments per customer.

    Recency is the number of days from the customer's last order to the latest order in the table.
    """
    customers = materialize(
        orders.where(F.col(CUSTOMER_KEY).isNotNull() & F.col("date_key").isNotNull())
        .groupBy(CUSTOMER_KEY)
        .agg(
            F.max("date_key").alias("last_day"),
            F.count("*").alias("n_orders"),
            sum_or_zero("total_payment").alias("total"),
        ),
        "customers",
    )
    recency = F.date_diff(customers.agg(F.max("last_day")).scalar(), "last_day")
    return customers.select(
        CUSTOMER_KEY, recency.alias("recency_days"), "n_orders", "total"
    )


def segment_customers(
    orders: DataFrame, n_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Add a k-means ``segment`` to ``compute_rfm_features``, numbered by ascending mean total.

    Order counts and totals are log-transformed so an outlier such as a reseller doesn't form its
    own cluster. All three features are standardised to give them equal weight.
    """
    customers = compute_rfm_features(orders)
    features = [
        F.col("recency_days"),
        F.log("n_orders"),
        F.log1p(F.greatest("total", F.lit(0))),
    ]
    stats = customers.agg(
        *[F.struct(F.avg(col), F.stddev_pop(col)) for col in features]
    ).first()
    scaled_features = [
        (col - mean) / stddev for col, (mean, stddev) in zip(features, stats) if stddev
    ]
    if not scaled_features:
        return customers.withColumn("segment", F.lit(0))

    features_df = customers.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    clustered = (
        KMeans(k=n_segments, seed=seed, maxIter=50, tol=5e-3)
        .fit(features_df)
        .transform(features_df)
    )
    means = clustered.groupBy("prediction").agg(F.avg("total").alias("mean")).collect()
    cluster_order = [
        row.prediction
        for row in sorted(means, key=lambda row: (row.mean, row.prediction))
    ]
    segment = F.array_position(F.lit(cluster_order), F.col("prediction")) - 1
    return clustered.select(*customers.columns, segment.cast("int").alias("segment"))
