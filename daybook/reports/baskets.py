"""Market basket analysis of products bought by the same customer on the same day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct

from daybook.functions.money import safe_divide
from daybook.operators.cooccurrence import top_partners
from daybook.operators.skew import salted_join
from daybook.runtime import materialize
from daybook.sources.tables import read_history

_BASKET_KEY = ("customer_id", "txn_date")


def basket_partners(fact_df: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each product's ``top_n`` most frequently co-purchased products, with confidence and lift.

    All baskets are included, even those of the shared walk-in account, which can span most of the catalog.
    """
    purchases_df = fact_df.select(*_BASKET_KEY, col("product_name").alias("item"))
    items_df = materialize(purchases_df.dropna().distinct(), "basket_items")
    item_counts_df = items_df.groupBy("item").count()
    total_baskets = items_df.agg(count_distinct(*_BASKET_KEY)).scalar()
    confidence = safe_divide("shared", "with_item")
    return (
        top_partners(items_df, _BASKET_KEY, top_n)
        .join(item_counts_df.toDF("item", "with_item"), "item")
        .transform(
            salted_join, item_counts_df.toDF("partner", "with_partner"), ["partner"]
        )
        .select(
            col("item").alias("product_name"),
            "partner",
            col("shared").alias("baskets"),
            col("place").alias("partner_rank"),
            confidence.alias("confidence"),
            (confidence / safe_divide("with_partner", total_baskets)).alias("lift"),
        )
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top five co-purchased products for each product in the sales history."""
    return basket_partners(read_history(spark, data_dir))
