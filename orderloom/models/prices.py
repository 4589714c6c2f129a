"""Predict order line prices to impute missing values more accurately than a constant default."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.times import parse_time
from orderloom.operators.joins import lookup_join
from orderloom.rules import LINE_DEFAULTS
from orderloom.sources.workspace import materialize

_MEDIAN_ACCURACY = 1000


def parse_order_time() -> Column:
    """Parse a line's order timestamp, returning null if it is invalid."""
    return parse_time(F.col("create_time"))


def _product_family() -> Column:
    """Extract the product family: the SKU prefix before the first dash."""
    return F.substring_index("seller_sku", "-", 1).alias("_family")


def _median(col: Column | str) -> Column:
    return F.percentile_approx(col, 0.5, _MEDIAN_ACCURACY)


@dataclass(frozen=True)
class PriceModel:
    """Models log price as a per-product level in ``base_year`` plus a shared yearly drift.

    Unknown products fall back to their family's level, then to the global level. Levels use
    medians, so they are robust to outliers such as prices of 0 or 1000x the true value.
    """

    products: DataFrame
    base_year: int
    drift: float

    @classmethod
    def fit(cls, lines: DataFrame) -> "PriceModel":
        """Fit on priced lines, scanning them once to compute the median per product and year."""
        yearly_prices = materialize(
            lines.where(F.col("unit_price") > 0)
            .groupBy("seller_sku", F.year(parse_order_time()).alias("year"))
            .agg(F.log(_median("unit_price")).alias("level")),
            "yearly-prices",
        )
        slopes = yearly_prices.groupBy("seller_sku").agg(
            F.regr_slope("level", "year").alias("slope"), F.max("year").alias("year")
        )
        drift, base_year = slopes.agg(_median("slope"), F.max("year")).fillna(0).first()
        base_year_level = F.col("level") + drift * (base_year - F.col("year"))
        products = yearly_prices.groupBy("seller_sku").agg(
            _median(base_year_level).alias("_level")
        )
        return cls(products, base_year, drift)

    def predict(self, lines: DataFrame) -> DataFrame:
        """Add a positive integer ``predicted_price`` to each line."""
        families = self.products.groupBy(_product_family()).agg(
            _median("_level").alias("_family_level")
        )
        global_level = self.products.agg(_median("_level")).scalar()
        joined = lookup_join(
            lines.select("*", _product_family()), self.products, ["seller_sku"]
        )
        joined = lookup_join(joined, families, ["_family"])

        # Clamp the offset so a mistyped year can't extrapolate the drift too far.
        year_offset = F.coalesce(F.year(parse_order_time()) - self.base_year, F.lit(0))
        year_offset = F.greatest(F.lit(-10), F.least(year_offset, F.lit(10)))
        price = F.exp(
            F.coalesce("_level", "_family_level", global_level)
            + self.drift * year_offset
        )
        rounded_price = F.coalesce(
            F.rint(price).try_cast("long"), F.lit(LINE_DEFAULTS["unit_price"])
        )
        return joined.select(
            *lines.columns, F.greatest(rounded_price, F.lit(1)).alias("predicted_price")
        )
