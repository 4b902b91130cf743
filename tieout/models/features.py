"""Features shared by multiple models."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieout.plans.joins import lookup_join
from tieout.plans.quantiles import compute_weighted_quantiles
from tieout.schemas import REPORT_KEY

# Days with at least this many trades use their own median price. Others use a rolling median of nearby trading days.
MIN_TRADES_PER_DAY = 3
PRICE_WINDOW_DAYS = 3


def with_price_premium(fills: DataFrame) -> DataFrame:
    """Add the product's daily reference price (``usual_price``) and the ``premium`` over it (-1 to 1) to bank entries.

    The premium is the price difference divided by the sum of the absolute prices. This treats 10x and 0.1x errors
    symmetrically and handles zero and negative prices.
    """
    keys = ("product", "trade_date")
    # Weight trades equally so that a mistyped trade with many fills cannot dominate the daily median.
    trade_prices = fills.groupBy(*keys, "source_id").agg(
        F.expr("DOUBLE(avg(price)) AS price")
    )
    daily_prices = (
        fills.select(*keys)
        .distinct()
        .join(
            compute_weighted_quantiles(trade_prices, keys, "price", price=0.5),
            list(keys),
            "left",
        )
    )
    rolling_window = (
        Window.partitionBy("product")
        .orderBy("trade_date")
        .rowsBetween(-PRICE_WINDOW_DAYS, PRICE_WINDOW_DAYS)
    )
    daily_median = F.when(F.col("total_weight") >= MIN_TRADES_PER_DAY, F.col("price"))
    reference_price = F.round(
        F.coalesce(daily_median, F.percentile("price", 0.5).over(rolling_window)), 6
    )
    premium = "IF(price = usual_price, 0, try_divide(price - usual_price, abs(price) + abs(usual_price)))"
    return lookup_join(
        fills, daily_prices.select(*keys, reference_price.alias("usual_price")), keys
    ).withColumn("premium", F.expr(premium))


def repeated_quantity(fills: DataFrame) -> DataFrame:
    """Sum the excess quantity of duplicate bank entries (ignoring trade number) per report key as ``repeated_quantity``."""
    duplicates = (
        fills.groupBy(*REPORT_KEY, "fill_sequence", "quantity", "price")
        .count()
        .filter("count > 1")
    )
    return duplicates.groupBy(*REPORT_KEY).agg(
        F.expr("sum((count - 1) * quantity) AS repeated_quantity")
    )
