"""Tests evaluating each model on held-out data against an independently computed naive baseline."""

from collections import Counter
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, when

from daybook.days import latest_run_date
from daybook.functions.sql import REGION_MISSING, SALE_VALUE
from daybook.models import recommendations, repeat_purchase, segments
from daybook.models.anomalies import AnomalyModel, sale_anomaly_scores
from daybook.models.evaluation import ConvergenceError
from daybook.models.forecast import RevenueForecast, region_revenue_forecast
from daybook.models.recommendations import (
    Recommender,
    bucket_by_customer,
    product_recommendations,
)
from daybook.models.regions import RegionModel, missing_region_prediction
from daybook.models.repeat_purchase import RepeatPurchaseModel, repeat_purchase_model
from daybook.models.segments import (
    FEATURES,
    SegmentModel,
    customer_profiles,
    customer_segments,
)
from daybook.schemas import FACT, LANDED_ORDER
from daybook.sources.tables import read_history
from tests.compare import fetch_sql_rows
from tests.rows import (
    collect_multiset,
    day,
    make_df,
    make_order,
    make_sale,
    count_shuffles,
)

LATEST_RUN_DATE_SQL = "(SELECT max(run_date) FROM txn_history)"


def test_forecast_error_is_comparable_to_weekday_mean_baseline(spark, medium_dir):
    ((row_count, mismatched_actuals, error, baseline_error),) = fetch_sql_rows(
        medium_dir,
        f"""
        WITH daily AS (
            SELECT region, run_date, {LATEST_RUN_DATE_SQL} - run_date AS age, coalesce(sum({SALE_VALUE}), 0) AS revenue
            FROM (SELECT DISTINCT region FROM txn_history WHERE run_date <= {LATEST_RUN_DATE_SQL} - 28)
            CROSS JOIN (SELECT DISTINCT run_date FROM txn_history)
            LEFT JOIN txn_history USING (region, run_date) GROUP BY region, run_date
        ), tested AS (
            SELECT *, avg(revenue) FILTER (age BETWEEN 28 AND 83) OVER (PARTITION BY region, age % 7) AS mean
            FROM daily QUALIFY age < 28
        )
        SELECT count(*), count(*) FILTER ((abs(actual - revenue) < 1e-6) IS NOT TRUE),
               sum(abs(forecast - actual)), sum(abs(coalesce(mean, 0) - actual))
        FROM tested FULL JOIN found USING (region, run_date)
        """,
        found=region_revenue_forecast(spark, medium_dir).toArrow(),
    )
    assert row_count and not mismatched_actuals
    assert error <= 1.1 * baseline_error


@pytest.mark.parametrize("data_dir", ["odd_dir", "medium_dir"], indirect=True)
def test_segments_converge_with_lower_inertia_than_revenue_quintiles(spark, data_dir):
    customers = (
        customer_segments(spark, data_dir)
        .toPandas()
        .sort_values(["revenue", "customer_id"])
    )
    points = np.log1p(customers[list(FEATURES)].clip(lower=0).to_numpy(float))
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def compute_squared_distances(labels):
        centroids = [points[labels == label].mean(axis=0) for label in range(5)]
        distances = np.stack(
            [((points - centroid) ** 2).sum(axis=1) for centroid in centroids]
        )
        return distances[labels, np.arange(len(points))], distances.min(axis=0)

    assert set(customers.segment) == set(range(5))
    assigned_distances, nearest_distances = compute_squared_distances(
        customers.segment.to_numpy()
    )
    assert (assigned_distances <= nearest_distances + 1e-4).all()
    assert (
        assigned_distances.sum()
        <= compute_squared_distances(np.arange(len(points)) * 5 // len(points))[0].sum()
    )


def test_five_distinct_profiles_yield_five_segments_despite_skew(spark, tmp_path):
    typical_sales = [make_sale(n, customer_id=n) for n in range(40)]
    outlier_sales = [make_sale(-n, customer_id=-n, quantity=10**n) for n in range(1, 5)]
    profiles_df = customer_profiles(make_df(spark, FACT, typical_sales + outlier_sales))
    SegmentModel.fit(profiles_df).save(spark, str(tmp_path))
    segment_sizes = collect_multiset(
        SegmentModel.load(spark, str(tmp_path)).assign(profiles_df), "segment"
    )
    assert sorted(segment_sizes.values()) == [1, 1, 1, 1, 40]


def get_purchases_by_customer(data_dir, comparison):
    """Return each customer's set of products purchased before (``<=``) or during (``>``) the last four weeks."""
    query = f"""
        SELECT customer_id, list(DISTINCT product_name) FROM txn_history
        WHERE customer_id IS NOT NULL AND run_date {comparison} {LATEST_RUN_DATE_SQL} - 28 GROUP BY customer_id
    """
    return {customer: set(names) for customer, names in fetch_sql_rows(data_dir, query)}


def test_recommends_up_to_five_unpurchased_products_per_customer(spark, odd_dir):
    training = get_purchases_by_customer(odd_dir, "<=")
    held_out = get_purchases_by_customer(odd_dir, ">")
    known_products = set().union(*training.values())
    recs = sorted(product_recommendations(spark, odd_dir).collect())
    assert {rec.customer_id for rec in recs} <= set(training)
    for customer, products in training.items():
        customer_recs = [rec for rec in recs if rec.customer_id == customer]
        assert [rec.pick_rank for rec in customer_recs] == list(
            range(1, min(5, len(known_products - products)) + 1)
        )
        assert len(
            {rec.product_name for rec in customer_recs} & (known_products - products)
        ) == len(customer_recs)
        assert all(
            rec.bought == (rec.product_name in held_out.get(customer, ()))
            for rec in customer_recs
        )


def test_least_purchased_product_affects_recommendations(spark, tmp_path):
    common_purchases = [(name, 5) for name in ("Bread", "Milk", "Salt")]
    training_purchases = (
        [[("Tea", 9), ("Kettle", 1)]] * 12
        + [[("Nails", 9), ("Hammer", 1)]] * 10
        + [[("Nails", 9)]] * 3
    )
    test_purchases = [[("Tea", 1)], [("Nails", 1)]]

    def make_purchases_df(customer_purchases):
        rows = [
            (n, *purchase)
            for n, purchases in enumerate(customer_purchases)
            for purchase in common_purchases + purchases
        ]
        return spark.createDataFrame(
            rows, "customer_id long, product_name string, count long"
        )

    model = Recommender(spark, str(tmp_path))
    model.fit(make_purchases_df(training_purchases))
    recs_df = model.recommend(make_purchases_df(test_purchases), 1)
    assert collect_multiset(recs_df, "customer_id", "product_name") == {
        (0, "Kettle"): 1,
        (1, "Hammer"): 1,
    }


@pytest.fixture
def varied_purchases(spark):
    """Return purchase counts for 30 customers, each with 1 to 10 of the 11 products."""
    rows = [
        (n, f"Product {(n + 3 * k) % 11}", 1 + (n + k) % 4)
        for n in range(30)
        for k in range(1 + n % 10)
    ]
    return spark.createDataFrame(
        rows, "customer_id long, product_name string, count long"
    )


def test_fit_shuffles_purchases_once_across_iterations(
    spark, tmp_path, varied_purchases, plans
):
    Recommender(spark, str(tmp_path), groups=3).fit(varied_purchases)
    assert count_shuffles(plans, "customer_id", "product_name") == 1


def test_recommendations_are_unchanged_above_broadcast_limits(
    spark, tmp_path, varied_purchases, set_conf, monkeypatch
):
    purchases_df = bucket_by_customer(varied_purchases)

    def fit_and_recommend(name):
        model = Recommender(spark, str(tmp_path / name), groups=3)
        model.fit(purchases_df)
        return collect_multiset(model.recommend(purchases_df, 2)), collect_multiset(
            model.best_sellers(purchases_df, 2)
        )

    broadcast_results = fit_and_recommend("within")
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(recommendations, "MAX_BROADCAST_PRODUCTS", 4)
    monkeypatch.setattr(recommendations, "BROADCAST_PLACES", 5)
    assert fit_and_recommend("beyond") == broadcast_results
    assert [len(result) for result in broadcast_results] == [57, 57]


def test_forecast_gives_older_revenue_lower_nonzero_weight(spark, tmp_path):
    peak_weeks = {"None": 0, "Old": 60, "Recent": 1}
    rows = [
        make_sale(
            1,
            region=region,
            run_date=day(-7 * weeks_ago),
            quantity=100 if weeks_ago == peak_week else 1,
        )
        for region, peak_week in peak_weeks.items()
        for weeks_ago in range(1, 61)
    ]
    model = RevenueForecast(spark, str(tmp_path))
    model.fit(make_df(spark, FACT, rows), day(0))
    forecast = dict(model.predict([day(0)]).select("region", "forecast").collect())
    assert pytest.approx(10) == forecast["None"] < forecast["Old"] < forecast["Recent"]


@pytest.mark.parametrize(
    ("module", "query"),
    [
        (segments, customer_segments),
        (repeat_purchase, repeat_purchase_model),
        (recommendations, product_recommendations),
    ],
)
def test_fit_raises_if_not_converged_within_max_steps(
    spark, small_dir, monkeypatch, module, query
):
    monkeypatch.setattr(module, "MAX_STEPS", 1)
    with pytest.raises(ConvergenceError):
        query(spark, small_dir)


def test_recommendations_outperform_popularity_baseline(spark, large_dir):
    training = get_purchases_by_customer(large_dir, "<=")
    held_out = get_purchases_by_customer(large_dir, ">")
    buyer_counts = Counter(
        product for products in training.values() for product in products
    )
    ranking = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = sum(
        len(
            held_out[customer].intersection(
                [name for name in ranking if name not in training[customer]][:5]
            )
        )
        for customer in training.keys() & held_out.keys()
    )
    assert (
        product_recommendations(spark, large_dir).where("bought").count()
        > baseline_hits
    )


def test_region_accuracy_is_comparable_to_customer_mode_baseline(spark, large_dir):
    ((row_count, held_out_count, valid_count, accuracy, baseline_accuracy),) = (
        fetch_sql_rows(
            large_dir,
            f"""
        WITH training AS (
            SELECT * FROM raw_sales
            WHERE run_date < (SELECT max(run_date) FROM raw_sales) AND NOT {REGION_MISSING}
        ), habits AS (SELECT customer_id, mode(region ORDER BY region) AS usual FROM training GROUP BY ALL)
        SELECT count(*), (SELECT count(*) FROM raw_sales) - (SELECT count(*) FROM training),
               count_if(confidence BETWEEN 0 AND 1 AND predicted_region IN (SELECT region FROM training)),
               avg((region = predicted_region)::INT) FILTER (NOT {REGION_MISSING}),
               avg((region = coalesce(usual, (SELECT mode(region) FROM training)))::INT)
                   FILTER (NOT {REGION_MISSING})
        FROM found LEFT JOIN habits USING (customer_id)
        """,
            found=missing_region_prediction(spark, large_dir).toArrow(),
        )
    )
    assert row_count == held_out_count == valid_count
    assert accuracy >= baseline_accuracy - 0.01


@pytest.mark.parametrize(
    ("regions", "expected"),
    [
        (
            {1: "Hills", 2: "Coast", 3: "Coast", 4: " null"},
            {1: "Hills", 4: "Coast", None: "Coast"},
        ),
        ({1: "\\N"}, {1: None, None: None}),
    ],
)
def test_unseen_customers_fall_back_to_most_frequent_region_or_null(
    spark, tmp_path, regions, expected
):
    model = RegionModel(spark, str(tmp_path))
    model.fit(
        make_df(
            spark,
            LANDED_ORDER,
            [make_order(1, customer_id=c, region=r) for c, r in regions.items()] * 3,
        )
    )
    test_df = make_df(
        spark,
        LANDED_ORDER,
        [make_order(2, customer_id=c, region="Elsewhere") for c in expected],
    )
    assert (
        dict(model.predict(test_df).select("customer_id", "predicted_region").collect())
        == expected
    )


def test_repeat_purchase_model_meets_auc_and_brier_score_baselines(spark, large_dir):
    customers = repeat_purchase_model(spark, large_dir).toPandas()
    labels = customers.came_back

    def compute_roc_auc(score: pd.Series) -> float:
        return (score.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()

    assert compute_roc_auc(customers.probability) >= compute_roc_auc(
        -customers.recency_days
    )
    assert ((customers.probability - labels) ** 2).mean() <= labels.var(ddof=0)


def test_repeat_purchase_recency_and_labels_match_sql_reference(spark, odd_dir):
    expected = fetch_sql_rows(
        odd_dir,
        f"""
        SELECT customer_id, min(age) FILTER (age >= 0) AS recency, min(age) < 0
        FROM (SELECT customer_id, {LATEST_RUN_DATE_SQL} - 30 - run_date AS age FROM txn_history)
        GROUP BY customer_id HAVING customer_id IS NOT NULL AND recency IS NOT NULL
        """,
    )
    actual_df = repeat_purchase_model(spark, odd_dir).where(
        "probability BETWEEN 0 AND 1"
    )
    assert collect_multiset(
        actual_df, "customer_id", "recency_days", "came_back"
    ) == Counter(expected)


def test_repeat_purchase_model_save_load_round_trip(spark, tmp_path):
    model = RepeatPurchaseModel({"intercept": 0.25, "log_visits": -1.5})
    model.save(spark, str(tmp_path))
    assert RepeatPurchaseModel.load(spark, str(tmp_path)) == model


@pytest.mark.parametrize(
    ("query", "outcome"),
    [
        (region_revenue_forecast, "actual"),
        (product_recommendations, "bought"),
        (repeat_purchase_model, "came_back"),
    ],
)
def test_predictions_are_independent_of_held_out_rows_and_row_order(
    spark, odd_dir, tmp_path, query, outcome
):
    history_df = read_history(spark, odd_dir)
    is_held_out = col("run_date") > latest_run_date(history_df) - timedelta(28)
    perturbed_columns = {
        name: when(is_held_out, 1).otherwise(col(name))
        for name in ("customer_id", "quantity")
    }
    history_df.withColumns(perturbed_columns).repartition(3).write.parquet(
        f"{tmp_path}/txn_history.parquet"
    )
    assert collect_multiset(
        query(spark, str(tmp_path)).drop(outcome)
    ) == collect_multiset(query(spark, odd_dir).drop(outcome))


def test_injected_anomalies_get_highest_scores(spark, tmp_path):
    normal_sales = [
        make_sale(n, quantity=1 + n % 3, unit_price=Decimal(20 + n % 3))
        for n in range(300)
    ]
    normal_sales += [
        make_sale(-n, product_name="Oven", unit_price=Decimal(210))
        for n in range(1, 30)
    ]
    anomalies = [
        make_sale("price", unit_price=Decimal(210)),
        make_sale("quantity", quantity=5000, unit_price=Decimal(21)),
        make_sale("date", txn_date=day(200), unit_price=Decimal(21)),
    ]
    model = AnomalyModel(spark, str(tmp_path))
    model.fit(make_df(spark, FACT, normal_sales))
    scored = (
        model.score(make_df(spark, FACT, normal_sales + anomalies))
        .orderBy(desc("anomaly_score"))
        .collect()
    )
    assert all(row.main_cause == row.txn_id for row in scored[:3])
    assert not any(row.main_cause for row in scored[3:])


def test_anomaly_scores_are_finite_for_edge_case_sales(spark, odd_dir):
    scores_df = sale_anomaly_scores(spark, odd_dir).where(
        "anomaly_score BETWEEN 0 AND 100"
    )
    assert scores_df.count() == read_history(spark, odd_dir).count()
