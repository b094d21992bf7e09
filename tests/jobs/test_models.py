"""Test that models beat simple baselines on held-out rentals without data leakage."""

from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from fleetmart.ml import long_rentals, pricing
from fleetmart.plans import models
from fleetmart.schemas import TABLES
from fleetmart.sources.warehouse import read_tables
from tests.support.compare import assert_same_rows, connect_duckdb, query
from tests.support.spark import settings

CUTOFF = date(2024, 11, 1)
ORIGIN = date(2025, 1, 20)

DATED_FACTS_SQL = """
    SELECT f.*, date, customer_id, make, model
    FROM rentals_fact f
    JOIN date_dim ON date_key = start_date_key
    LEFT JOIN customer_dim USING (customer_key)
    LEFT JOIN car_dim USING (car_key)
"""


def read_dated_facts(data_dir: str) -> pd.DataFrame:
    result = connect_duckdb(data_dir).execute(DATED_FACTS_SQL)
    columns = [column[0] for column in result.description]
    return pd.DataFrame(result.fetchall(), columns=columns)


def area_under_curve(labels, scores) -> float:
    labels = np.asarray(labels, bool)
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    positives = labels.sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def copy_tables_with_overrides(
    source_dir: str, target_dir: Path, **overrides: str
) -> str:
    """Copy all tables to `target_dir`, replacing those in `overrides` with their query results."""
    connection = connect_duckdb(source_dir)
    for name in TABLES:
        select_sql = overrides.get(name, f"FROM {name}")
        connection.execute(f"COPY ({select_sql}) TO '{target_dir / name}.parquet'")
    return str(target_dir)


def test_pricing_model_halves_flat_daily_rate_error(spark, sample_dir, tmp_path):
    facts = read_dated_facts(sample_dir).query(
        "amount > 0 and rental_duration_days > 0"
    )
    train = facts[facts.date < CUTOFF]
    test = facts[facts.date >= CUTOFF]
    baseline = (
        train.amount / train.rental_duration_days
    ).median() * test.rental_duration_days

    result = models.rental_amount_model(spark, sample_dir, str(tmp_path))
    scored = result.toPandas()
    assert sorted(scored.rental_id) == sorted(test.rental_id)
    error = np.log(scored.predicted_amount / scored.amount).abs().mean()
    assert error <= np.log(baseline / test.amount).abs().mean() / 2

    saved_model = PipelineModel.load(str(next(tmp_path.glob("models/rental_amount/*"))))
    tables = read_tables(spark, sample_dir, "rentals_fact", "car_dim", "date_dim")
    unlabeled = (
        pricing.get_priced_rentals(*tables)
        .where(f"start_date >= '{CUTOFF}'")
        .drop("amount", "total_rental_amount", "average_daily_rental_amount")
    )
    rescored = pricing.score(saved_model, unlabeled).select(
        "rental_id", "predicted_amount"
    )
    assert_same_rows(rescored, result.drop("amount"))


def test_long_rental_model_beats_location_baseline_auc(spark, sample_dir, tmp_path):
    facts = read_dated_facts(sample_dir)
    train = facts[facts.date < CUTOFF]
    test = facts[facts.date >= CUTOFF]
    long_rates = train.groupby("pickup_location_key").is_long_rental.mean()
    baseline_scores = test.pickup_location_key.map(long_rates).fillna(
        train.is_long_rental.mean()
    )

    result = models.long_rental_model(spark, sample_dir, str(tmp_path))
    scored = result.toPandas()
    assert sorted(scored.rental_id) == sorted(test.rental_id)
    baseline_auc = area_under_curve(test.is_long_rental, baseline_scores)
    assert (
        area_under_curve(scored.is_long_rental, scored.probability)
        >= baseline_auc + 0.01
    )

    model_dir = str(next(tmp_path.glob("models/long_rental/*")))
    tables = read_tables(
        spark, sample_dir, "rentals_fact", "customer_dim", "car_dim", "date_dim"
    )
    holdout = long_rentals.build_labeled_rentals(*tables).where(
        f"start_date >= '{CUTOFF}'"
    )
    saved_model = long_rentals.LongRentalModel.load(spark, model_dir)
    rescored = saved_model.score(holdout.drop("is_long_rental"))
    assert_same_rows(
        rescored.select("rental_id", "probability"), result.drop("is_long_rental")
    )


@pytest.mark.parametrize("job", [models.rental_amount_model, models.long_rental_model])
def test_saved_model_scores_without_training_data(spark, awkward_dir, tmp_path, job):
    expected = job(spark, awkward_dir, str(tmp_path))
    (model_dir,) = tmp_path.glob("models/*/*")
    holdout_sql = f"FROM rentals_fact WHERE start_date_key >= {CUTOFF:%Y%m%d}"
    holdout_dir = copy_tables_with_overrides(
        awkward_dir, tmp_path, rentals_fact=holdout_sql
    )
    assert_same_rows(job(spark, holdout_dir, saved=str(model_dir)), expected)


def test_return_probabilities_rank_well_and_are_calibrated(spark, sample_dir):
    scored = models.customer_return_model(spark, sample_dir).toPandas()
    outcomes_sql = f"""
        SELECT customer_id, DATE '{CUTOFF}' - max(date) FILTER (date < '{CUTOFF}'),
               bool_or(date - DATE '{CUTOFF}' BETWEEN 0 AND 89)
        FROM ({DATED_FACTS_SQL}) WHERE customer_id IS NOT NULL
        GROUP BY customer_id HAVING min(date) < '{CUTOFF}'
    """
    assert_same_rows(
        scored.iloc[:, :3].itertuples(index=False), query(sample_dir, outcomes_sql)
    )
    recency_auc = area_under_curve(scored.rented_again, -scored.recency_days)
    assert area_under_curve(scored.rented_again, scored.probability) >= recency_auc
    assert abs(scored.probability.mean() - scored.rented_again.mean()) <= 0.1


def test_segments_are_compact_and_deterministic(spark, sample_dir):
    result = models.customer_segments(spark, sample_dir)
    customers = result.toPandas()
    points = np.column_stack(
        [
            np.log(customers.rental_count),
            np.log1p(customers.avg_revenue),
            customers.long_share,
            customers.one_way_share,
        ]
    )
    points = (points - points.mean(0)) / points.std(0)

    def compute_inertia(clusters) -> float:
        return sum(((cluster - cluster.mean(0)) ** 2).sum() for cluster in clusters)

    assert set(customers.segment) == set(range(5))
    clusters = [points[customers.segment == segment] for segment in range(5)]
    distances = [((points - cluster.mean(0)) ** 2).sum(1) for cluster in clusters]
    assert (np.argmin(distances, axis=0) == customers.segment).mean() >= 0.95
    quintile_baselines = [
        np.array_split(points[np.argsort(feature)], 5) for feature in points.T
    ]
    assert compute_inertia(clusters) <= min(map(compute_inertia, quintile_baselines))

    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert_same_rows(models.customer_segments(spark, sample_dir), result)


def test_segment_profiles_on_edge_case_tables(spark, awkward_dir):
    profiles_sql = """
        SELECT customer_id, count(*), avg(greatest(total_rental_amount, 0)),
               avg(is_long_rental::INT), avg((pickup_location_key != dropoff_location_key)::INT)
        FROM rentals_fact JOIN customer_dim USING (customer_key) GROUP BY ALL
    """
    result = models.customer_segments(spark, awkward_dir).drop("segment")
    assert_same_rows(result, query(awkward_dir, profiles_sql))


def get_rented_models(facts: pd.DataFrame) -> pd.Series:
    valid_facts = facts.dropna(subset=["customer_id", "make", "model"])
    items = pd.Series(
        list(zip(valid_facts.make, valid_facts.model)), valid_facts.customer_id
    )
    return items.groupby(level=0).agg(set)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_recommends_up_to_five_unseen_models_per_customer(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    facts = read_dated_facts(data_dir)
    rented = get_rented_models(facts[facts.date < CUTOFF])
    all_models = set().union(*rented)
    rows = models.car_recommendations(spark, data_dir).collect()
    expected_positions = [
        (customer, position + 1)
        for customer, seen in rented.items()
        for position in range(min(5, len(all_models - seen)))
    ]
    assert_same_rows([row[:2] for row in rows], expected_positions)
    assert all(row[2:] in all_models - rented[row.customer_id] for row in rows)
    assert len({(row.customer_id, *row[2:]) for row in rows}) == len(rows)


def test_recommendations_beat_popularity_baseline(spark, sample_dir):
    facts = read_dated_facts(sample_dir)
    train = get_rented_models(facts[facts.date < CUTOFF])
    test = get_rented_models(facts[facts.date >= CUTOFF])
    renter_counts = train.explode().value_counts()
    popular = sorted(renter_counts.index, key=lambda item: (-renter_counts[item], item))
    baseline_hits = sum(
        len(
            test.get(customer, set())
            & set([item for item in popular if item not in seen][:5])
        )
        for customer, seen in train.items()
    )
    rows = models.car_recommendations(spark, sample_dir).collect()
    assert (
        sum(row[2:] in test.get(row.customer_id, ()) for row in rows)
        >= 2 * baseline_hits
        > 0
    )


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    demand = (
        read_dated_facts(sample_dir)
        .groupby(["pickup_location_key", "date"])
        .rental_id.nunique()
    )
    demand = demand.to_dict()
    rows = models.location_demand_forecast(spark, sample_dir).collect()
    days = [ORIGIN + timedelta(offset) for offset in range(28)]
    keys = [
        key for (key,) in query(sample_dir, "SELECT location_key FROM location_dim")
    ]
    observed_demand = [
        (key, day, demand.get((key, day), 0)) for key in keys for day in days
    ]
    assert_same_rows([row[:3] for row in rows], observed_demand)

    def predict_seasonal_naive(row) -> int:
        day = ORIGIN + timedelta((row.date - ORIGIN).days % 7 - 7)
        return demand.get((row.location_key, day), 0)

    squared_error = sum((row.forecast - row.actual) ** 2 for row in rows)
    assert squared_error < sum(
        (predict_seasonal_naive(row) - row.actual) ** 2 for row in rows
    )


@pytest.mark.parametrize(
    ("job", "first_unseen", "outcome"),
    [
        (models.customer_return_model, 20241101, "rented_again"),
        (models.car_recommendations, 20241101, None),
        (models.location_demand_forecast, 20250120, "actual"),
    ],
)
def test_holdout_data_does_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, job, first_unseen, outcome
):
    train_sql = f"FROM rentals_fact WHERE start_date_key < {first_unseen}"
    expected = job(
        spark, copy_tables_with_overrides(awkward_dir, tmp_path, rentals_fact=train_sql)
    )
    columns = [name for name in expected.columns if name != outcome]
    assert_same_rows(job(spark, awkward_dir).select(columns), expected.select(columns))


def test_anomaly_scores_detect_injected_errors(spark, sample_dir, tmp_path):
    # Inject synthetic errors: amounts in cents and drop-offs at a nonexistent location.
    anomalies_sql = """
        SELECT * REPLACE (
            if(record_no % 200 = 0, amount * 100, amount) AS amount,
            {'pickup_location': rental_location.pickup_location,
             'dropoff_location':
                if(record_no % 200 = 1, 'Atlantis', rental_location.dropoff_location)
            } AS rental_location)
        FROM rental_feed
    """
    data_dir = copy_tables_with_overrides(
        sample_dir, tmp_path, rental_feed=anomalies_sql
    )
    scored = models.rental_anomaly_scores(spark, data_dir).toPandas()
    assert scored.record_no.is_unique
    for remainder, reason in [(0, "price"), (1, "route")]:
        is_injected = scored.record_no % 200 == remainder
        assert area_under_curve(is_injected, scored.anomaly_score) > 0.9
        assert (scored.main_reason[is_injected] == reason).mean() > 0.9


def test_invalid_cars_are_detected_and_price_scores_are_uncapped(
    spark, sample_dir, tmp_path
):
    # Inject synthetic errors: an unknown model, an invalid year and extreme price outliers.
    anomalies_sql = """
        SELECT * REPLACE (
            {'make': car.make, 'model': if(record_no % 200 IN (0, 2), 'Nonesuch', car.model),
             'year': if(record_no % 200 = 1, 1900, car.year)} AS car,
            amount * CASE record_no % 200 WHEN 2 THEN 1e2 WHEN 3 THEN 1e9 WHEN 4 THEN 1e30
                     ELSE 1 END AS amount)
        FROM rental_feed
    """
    data_dir = copy_tables_with_overrides(
        sample_dir, tmp_path, rental_feed=anomalies_sql
    )
    scored = models.rental_anomaly_scores(spark, data_dir).toPandas()
    assert [(len(scored),)] == query(sample_dir, "SELECT count(*) FROM rental_feed")
    buckets = scored.record_no % 200
    for error_bucket in range(3):
        subset = scored[(buckets == error_bucket) | (buckets > 4)]
        assert (
            area_under_curve(
                subset.record_no % 200 == error_bucket, subset.anomaly_score
            )
            > 0.9
        )
    price_scores = scored.price_surprise.groupby(buckets).median()
    assert 3 * price_scores[0] < price_scores[2] < price_scores[3] < price_scores[4]


def test_anomaly_scores_are_finite_for_min_int_duration(spark, awkward_dir, tmp_path):
    min_int_sql = f"SELECT * REPLACE (({-(2**31)})::INTEGER AS rental_duration_days) FROM rentals_fact"
    data_dir = copy_tables_with_overrides(
        awkward_dir, tmp_path, rentals_fact=min_int_sql
    )
    assert np.isfinite(
        models.rental_anomaly_scores(spark, data_dir).toPandas().anomaly_score
    ).all()


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("job", "column", "lowest", "highest"),
    [
        (models.rental_amount_model, "predicted_amount", 1e-300, 1e300),
        (models.long_rental_model, "probability", 0, 1),
        (models.customer_return_model, "probability", 0, 1),
        (models.customer_segments, "segment", 0, 4),
        (models.car_recommendations, "position", 1, 5),
        (models.location_demand_forecast, "forecast", 0, 1e300),
        (models.rental_anomaly_scores, "anomaly_score", 0, 1e300),
    ],
)
def test_outputs_are_in_range_for_edge_case_and_empty_tables(
    spark, request, as_if_huge, tables, job, column, lowest, highest
):
    rows = job(spark, request.getfixturevalue(tables)).collect()
    assert bool(rows) == (tables == "awkward_dir")
    assert all(lowest <= row[column] <= highest for row in rows)
