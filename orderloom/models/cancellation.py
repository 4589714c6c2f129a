"""Predict the probability that a new order will be canceled."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.logic import sum_or_zero
from orderloom.rules import CANCELED, LINE_DEFAULTS
from orderloom.sources.workspace import materialize

# L2 regularisation strength, as the precision of a Gaussian prior. It shrinks rare payment and
# shipping methods toward the average, and its effect decreases as the number of orders grows.
PRIOR_PRECISION = 4.0

# Number of feature hashing buckets. Unseen feature values are treated as average.
NUM_HASHED_FEATURES = 1 << 16


def is_canceled() -> Column:
    """Return the label: 1 for a canceled order, otherwise 0."""
    return F.col("status").eqNullSafe(CANCELED).cast("int")


def _raw_features() -> Column:
    """Build a struct of the features known at order time: size and categorical features."""
    features = {
        "payment": F.trim("payment_method"),
        "shipping": F.trim("shipping_method"),
        # The first word of a district name distinguishes urban from rural.
        "district": F.substring_index(F.trim("district"), " ", 1),
        "night": F.hour("created_at") < 5,
        "discounted": F.col("total_discount") != 0,
    }
    categorical = {
        name: F.concat_ws("", F.lower(col.cast("string")))
        for name, col in features.items()
    }
    return F.struct(
        _size().alias("size"), *[col.alias(name) for name, col in categorical.items()]
    )


def _with_features(df: DataFrame) -> DataFrame:
    """Hash the ``_traits`` struct column into the sparse vector column ``_features``."""
    feature_cols = {
        f"_{name}": F.col("_traits")[name]
        for name in df.schema["_traits"].dataType.names
    }
    hasher = FeatureHasher(
        numFeatures=NUM_HASHED_FEATURES,
        inputCols=[*feature_cols],
        outputCol="_features",
    )
    return hasher.transform(df.withColumns(feature_cols)).drop("_traits", *feature_cols)


def _size() -> Column:
    """Return log(payment / default unit price), rounded to steps of 0.25 and clipped to [-3, 3]."""
    payment = F.col("total_payment")
    log_ratio = F.coalesce(F.log(payment / LINE_DEFAULTS["unit_price"]), F.lit(0.0))
    return F.greatest(F.lit(-3.0), F.least(F.rint(log_ratio * 4) / 4, F.lit(3.0)))


@dataclass(frozen=True)
class CancellationModel:
    """Logistic regression on hashed order features, with weights in log-odds."""

    intercept: float
    weights: Sequence[float] = (0.0,)

    @classmethod
    def fit(cls, orders: DataFrame) -> "CancellationModel":
        """Fit the model on historical orders.

        Orders are scanned once and counted per combination of features and label. The regression
        then iterates over these weighted rows, whose number barely grows with the table size.
        """
        counts = orders.groupBy(
            _raw_features().alias("_traits"), is_canceled().alias("label")
        ).count()
        counts = materialize(counts, "order-traits")
        n_orders, n_canceled = counts.agg(
            sum_or_zero("count"), sum_or_zero(F.col("count") * F.col("label"))
        ).first()
        if n_canceled in (0, n_orders):
            return cls(math.log((n_canceled + 1) / (n_orders - n_canceled + 1)))

        model = LogisticRegression(
            featuresCol="_features",
            weightCol="count",
            regParam=PRIOR_PRECISION / n_orders,
            standardization=False,
            tol=1e-5,
        ).fit(_with_features(counts))
        return cls(model.intercept, model.coefficients.toArray().tolist())

    def score(self, orders: DataFrame) -> DataFrame:
        """Add a non-null ``risk`` column with each order's cancellation probability."""
        weights = orders.sparkSession.createDataFrame(
            pa.table({"all": [self.weights]})
        ).scalar()
        with_raw_features = orders.withColumn("_traits", _raw_features())
        features = F.unwrap_udt("_features")
        log_odds = self.intercept + sum(
            F.zeroifnull(
                F.get(weights, F.get(features.indices, i)) * F.get(features.values, i)
            )
            for i in range(len(with_raw_features.schema["_traits"].dataType))
        )
        scored = _with_features(with_raw_features).withColumn(
            "risk", 1 / (1 + F.exp(-log_odds))
        )
        return scored.drop("_features")
