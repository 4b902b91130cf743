"""Compare bank prices with market prices. Exchange data is aggregated per product and day before any join."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieout.plans.joins import lookup_join
from tieout.schemas import FILL_KEY

PRODUCT_DAY = ("product", "trade_date_aest")


def value_unpriced_fills(ledger: DataFrame, transactions: DataFrame) -> DataFrame:
    """Value each unpriced fill at its product's latest exchange price on or before the trade date."""
    unpriced_df = ledger.filter("price IS NULL").select(
        *FILL_KEY, *PRODUCT_DAY, "quantity"
    )
    quotes_df = transactions.selectExpr(
        "product",
        "DATE(trade_date_utc) AS trade_date_aest",
        "struct(trade_date_utc, unique_id, trade_price) AS mark",
    )
    # As-of join: union the unpriced dates with the quoted dates, then forward-fill the latest mark.
    combined_df = quotes_df.unionByName(
        unpriced_df.select(*PRODUCT_DAY), allowMissingColumns=True
    )
    daily_close_df = combined_df.groupBy(*PRODUCT_DAY).agg(F.max("mark").alias("mark"))
    marks_df = daily_close_df.withColumn(
        "mark",
        F.max("mark").over(Window.partitionBy("product").orderBy("trade_date_aest")),
    )
    return lookup_join(unpriced_df, marks_df, PRODUCT_DAY).selectExpr(
        *unpriced_df.columns,
        "mark.unique_id AS mark_id",
        "mark.trade_date_utc AS mark_time",
        "mark.trade_price AS mark_price",
        "quantity * mark.trade_price AS estimated_value",
    )


def off_market_fills(ledger: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return fills priced outside the exchange's price range for the two UTC days that overlap their trade date."""
    bank_dates_sql = "explode(array(DATE(trade_date_utc), date_add(DATE(trade_date_utc), 1))) AS trade_date_aest"
    price_ranges_df = (
        transactions.selectExpr("product", "trade_price", bank_dates_sql)
        .groupBy(*PRODUCT_DAY)
        .agg(
            F.min("trade_price").alias("low_price"),
            F.max("trade_price").alias("high_price"),
            F.count("*").alias("transactions"),
        )
    )
    priced_df = ledger.filter("price IS NOT NULL").select(
        *FILL_KEY, *PRODUCT_DAY, "price"
    )
    return (
        lookup_join(priced_df, price_ranges_df, PRODUCT_DAY)
        .filter("price < low_price OR price > high_price")
        .withColumn(
            "distance", F.expr("price - IF(price < low_price, low_price, high_price)")
        )
    )
