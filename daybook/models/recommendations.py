"""Recommend new products to each customer based on purchases by similar customers."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    array_position,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    isnotnull,
    lit,
    log,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    when,
    zip_with,
)

from daybook.days import latest_run_date
from daybook.models.evaluation import ConvergenceError, report
from daybook.operators.ranking import number_rows, top_rows
from daybook.operators.skew import salted_join
from daybook.runtime import run_concurrently, materialize, scratch_folder, write_table
from daybook.sources.tables import read_history
from daybook.storage.buckets import compute_num_buckets, materialize_bucketed

TEST_DAYS = 28
MAX_STEPS = 100
# Fitting stops when an iteration improves the mean log-likelihood per purchase by less than this.
TOLERANCE = 0.002
# Broadcast statistics for up to this many products (about 200 bytes each). Larger catalogues use a shuffle join.
MAX_BROADCAST_PRODUCTS = 500_000
# Number of top ranks to broadcast per group. Customers who may need more are joined to the full ranking.
BROADCAST_PLACES = 1000
# Smoothing weight: the fraction of each group's purchases attributed to overall product popularity.
_COMMON_SHARE = 0.3
# Fixed-point scale for weights and logarithms, so that sums do not depend on row order.
_UNIT = 1000
_PURCHASE_KEY = ["customer_id", "product_name"]


def count_purchases(fact: DataFrame) -> DataFrame:
    """Return the purchase ``count`` per customer and product."""
    return fact.filter(isnotnull("customer_id")).groupBy(*_PURCHASE_KEY).count()


def bucket_by_customer(purchases: DataFrame) -> DataFrame:
    """Materialize ``purchases`` bucketed by customer, adding ``weight`` and the product count ``owned``.

    Purchases by high-volume customers are down-weighted so that a shared account cannot dominate a group. Even
    such an account has only one row per product. Input already processed by this function is returned unchanged.
    """
    if {"weight", "owned"} <= set(purchases.columns):
        return purchases
    num_buckets = compute_num_buckets(purchases)
    customer_window = Window.partitionBy("customer_id")
    weight = ceil(_UNIT * col("count") / sqrt(F.sum("count").over(customer_window)))
    weighted = (
        purchases.filter(isnotnull("customer_id"))
        .repartition(num_buckets, "customer_id")
        .select(
            *_PURCHASE_KEY,
            "count",
            weight.alias("weight"),
            F.count("*").over(customer_window).alias("owned"),
        )
    )
    return materialize_bucketed(
        weighted, "weighted_purchases", ["customer_id"], num_buckets
    )


class Recommender:
    """A persisted mixture model of ``groups`` customer groups, each with its own ranking of all products.

    Fitting alternates between estimating each group's product preferences from its members' purchases and
    reassigning each customer to their most likely group. Each iteration is linear in the number of purchases,
    with no pairwise product or customer comparisons. Purchases stay bucketed by customer, and preferences are
    joined onto them. Call ``bucket_by_customer`` first to reuse the buckets across calls.
    """

    def __init__(self, spark: SparkSession, path: str, groups: int = 16):
        self.spark = spark
        self.path = path
        self._groups = range(groups)

    def fit(self, purchases: DataFrame) -> None:
        """Fit the model on ``purchases``. Raises ``ConvergenceError`` if the groups do not converge."""
        weighted = bucket_by_customer(purchases)
        buyer_counts = purchases.groupBy("product_name").agg(
            F.count("*").alias("buyers")
        )
        ranked = number_rows(
            buyer_counts, [], [desc("buyers"), "product_name"], "place"
        )
        best_sellers = write_table(ranked, f"{self.path}/best_sellers")
        # Initialise groups round-robin by the popularity rank of each customer's most purchased product.
        favourite_rank = F.min(struct(-col("count"), "place"))["place"]
        by_customer = _join_products(weighted, best_sellers, "inner").groupBy(
            "customer_id"
        )
        assignments = by_customer.agg(
            (favourite_rank % len(self._groups)).alias("group")
        )

        preferences = write_table(
            self._settle(weighted, assignments), f"{self.path}/tastes"
        )
        votes = preferences.select(
            "product_name", "buyers", posexplode("votes").alias("group", "vote")
        )
        rankings = number_rows(
            votes, ["group"], [desc("vote"), desc("buyers"), "product_name"], "place"
        )
        write_table(
            rankings.select("group", "place", "product_name"), f"{self.path}/rankings"
        )

    def recommend(self, purchases: DataFrame, count: int) -> DataFrame:
        """Return each customer's top ``count`` unpurchased products from their group's ranking."""
        weighted = bucket_by_customer(purchases)
        assignments = self._assign(weighted, self._stored("tastes"))
        return _top_unpurchased(assignments, self._stored("rankings"), weighted, count)

    def best_sellers(self, purchases: DataFrame, count: int) -> DataFrame:
        """Return each customer's top ``count`` unpurchased products, ranked by number of buyers."""
        weighted = bucket_by_customer(purchases)
        global_group = lit(0).alias("group")
        assignments = (
            weighted.select("customer_id", "owned").distinct().select("*", global_group)
        )
        return _top_unpurchased(
            assignments,
            self._stored("best_sellers").select("*", global_group),
            weighted,
            count,
        )

    def _settle(self, weighted: DataFrame, assignments: DataFrame) -> DataFrame:
        score = float("-inf")
        for _ in range(MAX_STEPS):
            preferences = self._tastes(weighted, assignments)
            assignments = materialize(self._assign(weighted, preferences), "members")
            mean_log_likelihood = (
                F.sum(col("likelihood").cast("decimal(20,0)")) / F.sum("weight") / _UNIT
            )
            previous_score = score
            score = float(assignments.agg(mean_log_likelihood).first()[0] or 0)
            if score - previous_score < TOLERANCE:
                return preferences
        raise ConvergenceError(
            f"the customer groups still change after {MAX_STEPS} steps"
        )

    def _tastes(self, weighted: DataFrame, assignments: DataFrame) -> DataFrame:
        """Compute each product's per-group purchase weight (``votes``) and smoothed log lift (``lifts``)."""
        group_weights = (
            F.sum(when(col("group") == n, col("weight")).otherwise(0))
            for n in self._groups
        )
        votes = materialize(
            weighted.join(
                assignments.select("customer_id", "group").hint("shuffle_hash"),
                "customer_id",
            )
            .groupBy("product_name")
            .agg(
                array(*group_weights).alias("votes"),
                F.sum("weight").alias("weight"),
                F.count("*").alias("buyers"),
            ),
            "votes",
        )
        group_totals = [
            total or 1
            for total in votes.agg(
                *(F.sum(col("votes")[n]) for n in self._groups)
            ).first()
        ]

        def log_lift(vote, group_total):
            lift = vote / col("weight") * sum(group_totals) / group_total
            return F.round(
                _UNIT * log(_COMMON_SHARE + (1 - _COMMON_SHARE) * lift)
            ).cast("long")

        return votes.withColumn("lifts", zip_with("votes", lit(group_totals), log_lift))

    def _assign(self, weighted: DataFrame, preferences: DataFrame) -> DataFrame:
        """Assign each customer to the most likely ``group``, or group 0 if all their products are unseen."""
        lifts = preferences.select(
            "product_name", col("lifts").cast("array<int>"), "buyers"
        )
        scores = array(*(F.sum(col("weight") * col("lifts")[n]) for n in self._groups))
        return (
            _join_products(weighted, lifts, "left")
            .groupBy("customer_id", "owned")
            .agg(scores.alias("scores"), F.sum("weight").alias("weight"))
            .withColumn("likelihood", array_max("scores"))
            .withColumn(
                "group",
                coalesce(array_position("scores", col("likelihood")) - 1, lit(0)),
            )
            .drop("scores")
        )

    def _stored(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}")


def _join_products(weighted: DataFrame, products: DataFrame, how: str) -> DataFrame:
    """Join purchases to ``products`` by broadcast if small enough, otherwise salting by the ``buyers`` count."""
    if products.count() <= MAX_BROADCAST_PRODUCTS:
        return weighted.join(broadcast(products), "product_name", how)
    return salted_join(weighted, products, ["product_name"], how, counted_in="buyers")


def _top_unpurchased(
    assignments: DataFrame, rankings: DataFrame, weighted: DataFrame, count: int
) -> DataFrame:
    """Return the top ``count`` unpurchased products per customer. With n owned, n + ``count`` ranks suffice."""
    fits_top = col("owned") <= BROADCAST_PLACES - count
    picks = _unpurchased_from_top_ranks(
        assignments.filter(fits_top), rankings, weighted.filter(fits_top), count
    )
    return picks.unionByName(
        _unpurchased_from_all_ranks(
            assignments.filter(~fits_top), rankings, weighted.filter(~fits_top), count
        )
    )


def _unpurchased_from_top_ranks(
    assignments: DataFrame, rankings: DataFrame, purchases: DataFrame, count: int
) -> DataFrame:
    """Select unpurchased products from each group's broadcast top ranks, without shuffling the purchases."""
    ranked_products = sort_array(collect_list(struct("place", "product_name")))[
        "product_name"
    ]
    top_products = (
        rankings.filter(col("place") <= BROADCAST_PLACES)
        .groupBy("group")
        .agg(ranked_products.alias("top"))
    )
    purchased = purchases.groupBy("customer_id").agg(
        collect_list("product_name").alias("products")
    )
    unpurchased = array_except(
        F.slice("top", 1, (col("owned") + count).cast("int")), "products"
    )
    return (
        assignments.join(purchased, "customer_id")
        .join(broadcast(top_products), "group")
        .select(
            "customer_id",
            posexplode(F.slice(unpurchased, 1, count)).alias(
                "position", "product_name"
            ),
        )
        .select("customer_id", (col("position") + 1).alias("pick_rank"), "product_name")
    )


def _unpurchased_from_all_ranks(
    assignments: DataFrame, rankings: DataFrame, purchases: DataFrame, count: int
) -> DataFrame:
    """Select unpurchased products with an anti join, so a customer's products need not fit in one array."""
    ranks = explode(sequence(lit(1), col("owned") + count)).alias("place")
    candidates = salted_join(
        assignments.select("customer_id", "group", ranks), rankings, ["group", "place"]
    )
    picks = top_rows(
        candidates.join(purchases, _PURCHASE_KEY, "left_anti"),
        ["customer_id"],
        ["place"],
        count,
        "pick_rank",
    )
    return picks.select("customer_id", "pick_rank", "product_name")


def product_recommendations(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Fit with the last four weeks held out, and flag whether each recommendation was ``bought`` in that period."""
    history = read_history(spark, data_dir)
    is_test = col("run_date") > latest_run_date(history) - timedelta(TEST_DAYS)
    train_df = bucket_by_customer(
        materialize(count_purchases(history.filter(~is_test)), "purchases")
    )
    test_df = count_purchases(history.filter(is_test))
    model = Recommender(spark, scratch_folder(spark, "recommender"))
    model.fit(train_df)

    def label_and_write(picks: DataFrame, name: str) -> DataFrame:
        bought = isnotnull("count").alias("bought")
        return write_table(
            picks.join(test_df, _PURCHASE_KEY, "left").select(*picks.columns, bought),
            f"{model.path}/{name}",
        )

    picks, baseline = run_concurrently(
        [
            lambda: label_and_write(model.recommend(train_df, count), "test_picks"),
            lambda: label_and_write(
                model.best_sellers(train_df, count), "baseline_picks"
            ),
        ]
    )
    report(
        spark,
        model.path,
        hits=(picks.filter("bought").count(), baseline.filter("bought").count()),
    )
    return picks
