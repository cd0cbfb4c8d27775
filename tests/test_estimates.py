"""Validate sketches against exact counts, and models against holdout data and simple baselines."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stayledger.models.anomalies import score_bills
from stayledger.models.cancellations import CancellationModel
from stayledger.models.occupancy import forecast_occupancy
from stayledger.models.segments import segment_guests
from stayledger.models.stay_length import StayLengthModel
from stayledger.operators.dedup import get_latest_stays
from stayledger.operators.enrich import with_room
from stayledger.queries import estimates, with_shared_views
from stayledger.schemas import ROOM, STAY
from stayledger.sources.exports import Exports
from tests.duck import connect
from tests.hotel import ROOMS, RUN_DATE, create_df, records, stay, values


def query_ground_truth(data_dir: str, statement: str) -> pd.DataFrame:
    with connect(data_dir) as connection:
        return connection.sql(with_shared_views(statement)).df()


def compute_roc_auc(score: pd.Series, label: pd.Series) -> float:
    positives, negatives = label.sum(), (~label).sum()
    return (score.rank()[label].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_approx_distinct_guests_and_rooms_are_within_tolerance(spark, any_exports):
    exact = query_ground_truth(
        any_exports,
        """SELECT coalesce(strftime(month_start, '%Y-%m'), 'all') AS period, count(*) AS stays,
                  count(DISTINCT guest_id) AS guests, count(DISTINCT room_id) AS rooms
           FROM stays WHERE month_start IS NOT NULL GROUP BY ROLLUP (month_start) ORDER BY period""",
    )
    estimated = (
        estimates.approx_monthly_guests_rooms(spark, any_exports)
        .orderBy("period")
        .toPandas()
    )
    assert estimated[["period", "stays"]].equals(exact[["period", "stays"]])
    for name in ("guests", "rooms"):
        assert (
            (estimated[f"approx_{name}"] - exact[name]).abs()
            <= np.maximum(2, 0.05 * exact[name])
        ).all()


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, any_exports):
    observed = query_ground_truth(
        any_exports,
        """SELECT room_type, 'days' AS measure, stay_duration_days AS value FROM stays WHERE value > 0
           UNION ALL SELECT room_type, 'total_amount', total_amount FROM stays WHERE total_amount IS NOT NULL""",
    )
    groups = {
        key: group["value"].to_numpy()
        for key, group in observed.groupby(["room_type", "measure"])
    }
    estimated = estimates.approx_stay_quantiles(spark, any_exports).collect()
    assert sorted(row[:3] for row in estimated) == sorted(
        (*key, pct) for key in groups for pct in (50, 90, 99)
    )
    for row in estimated:
        group, value = groups[row.room_type, row.measure], float(row.approx_value)
        assert row.stays == len(group) and value in group
        assert 100 * (group < value).mean() <= row.percentile + 0.5
        assert 100 * (group <= value).mean() >= row.percentile - 0.5


def test_approx_frequent_guests_includes_heavy_hitters_and_excludes_rare_guests(
    spark, any_exports
):
    counts = query_ground_truth(
        any_exports,
        "SELECT guest_id, count(*) AS n FROM stay_records WHERE guest_id NOTNULL GROUP BY 1",
    )
    exact = dict(zip(counts["guest_id"], counts["n"]))
    total = counts["n"].sum()
    estimated = estimates.approx_frequent_guests(spark, any_exports).collect()
    assert {guest for guest, count in exact.items() if count >= 0.002 * total} <= {
        row.guest_id for row in estimated
    }
    for row in estimated:
        assert row.total_rows == total and exact[row.guest_id] >= 0.001 * total
        assert abs(row.approx_rows - exact[row.guest_id]) <= np.ceil(0.001 * total)


@pytest.mark.parametrize(
    ("query", "highest"),
    [(estimates.cancellation_risk, 1), (estimates.stay_length_prediction, 60)],
)
def test_every_holdout_stay_gets_one_prediction_in_range(
    spark, any_exports, query, highest
):
    holdout = query_ground_truth(
        any_exports, "SELECT stay_id FROM stays WHERE checkin_date >= DATE '2026-03-01'"
    )
    predictions = query(spark, any_exports).collect()
    assert sorted(stay_id for stay_id, _ in predictions) == sorted(holdout["stay_id"])
    assert all(0 <= prediction <= highest for _, prediction in predictions)


def test_cancellation_risk_is_calibrated_and_beats_booking_source_baseline(
    spark, training_exports
):
    labelled = query_ground_truth(
        training_exports,
        """SELECT stay_id, coalesce(booking_source, '?') AS source, NOT took_place AS lost,
                  checkin_date < DATE '2026-03-01' AS training
           FROM stays WHERE (took_place OR status IN ('Cancelled', 'NoShow')) AND checkin_date < DATE '2026-05-28'""",
    )
    training = labelled[labelled["training"]]
    holdout = labelled.merge(
        estimates.cancellation_risk(spark, training_exports).toPandas()
    )
    baseline = (
        holdout["source"]
        .map(training.groupby("source")["lost"].mean())
        .fillna(training["lost"].mean())
    )
    assert holdout["risk"].mean() == pytest.approx(holdout["lost"].mean(), abs=0.02)
    assert (
        compute_roc_auc(holdout["risk"], holdout["lost"])
        > compute_roc_auc(baseline, holdout["lost"]) + 0.03
    )


def test_cancellation_risk_is_low_and_uniform_without_positive_labels(spark):
    stays_df = records(spark, STAY, [stay(stay_id) for stay_id in range(8)])
    assert (
        values(CancellationModel.fit(stays_df).score(stays_df), "risk")
        == [(pytest.approx(0.1),)] * 8
    )


def test_cancellation_model_handles_high_cardinality_booking_source(spark):
    rng, size = np.random.default_rng(1), 80_000
    stays = pd.DataFrame(
        {"stay_id": range(size), "source": rng.integers(400, size=size)}
    )
    stays["discount"] = rng.integers(2, size=size)
    log_odds = rng.normal(-1.5, 1, 400)[stays["source"]] + stays["discount"]
    stays["lost"] = rng.random(size) < 1 / (1 + np.exp(-log_odds))
    synthetic_df = spark.createDataFrame(stays).selectExpr(
        "stay_id",
        "string(source) AS booking_source",
        "discount AS discount_amount",
        "if(lost, 'Cancelled', 'CheckedOut') AS status",
        "100 AS room_rate",
        "2 AS number_of_guests",
        "TIMESTAMP_NTZ '2026-01-01 14:00:00' AS checkin_datetime",
    )
    model = CancellationModel.fit(synthetic_df.where("stay_id % 2 = 0"))
    holdout = stays[1::2].merge(model.score(synthetic_df).toPandas())
    baseline = holdout["source"].map(stays[::2].groupby("source")["lost"].mean())
    assert model.evidence.where("trait = 'source'").count() == 400
    assert compute_roc_auc(holdout["risk"], holdout["lost"]) > compute_roc_auc(
        baseline, holdout["lost"]
    )


def test_predictions_have_no_target_leakage(spark, sample_exports):
    exports = Exports(spark, sample_exports)
    stays_df = with_room(get_latest_stays(exports.stays), exports.rooms)
    outcome_cols = (
        "checkout_datetime",
        "extra_charges",
        "total_amount",
        "payment_mode",
        "status",
        "last_updated",
    )
    masked_df = stays_df.withColumns(
        {
            name: F.lit(None).cast(stays_df.schema[name].dataType)
            for name in outcome_cols
        }
    )
    masked_df = masked_df.withColumn(
        "checkin_datetime", F.col("checkin_datetime").cast("date").cast("timestamp_ntz")
    )
    for predict in (
        CancellationModel.fit(stays_df).score,
        StayLengthModel.fit(stays_df).predict,
    ):
        assert sorted(predict(masked_df).collect()) == sorted(
            predict(stays_df).collect()
        )


def test_stay_length_prediction_beats_global_median_baseline(spark, training_exports):
    completed = query_ground_truth(
        training_exports,
        """SELECT stay_id, checkout_date - checkin_date AS nights, checkout_date < DATE '2026-03-01' AS training
           FROM stays WHERE status = 'CheckedOut' AND nights BETWEEN 0 AND 60""",
    )
    holdout = completed.merge(
        estimates.stay_length_prediction(spark, training_exports).toPandas()
    )
    baseline_mae = (
        (holdout["nights"] - completed[completed["training"]]["nights"].median())
        .abs()
        .mean()
    )
    assert (
        holdout["nights"] - holdout["predicted_nights"]
    ).abs().mean() <= 0.95 * baseline_mae


def test_stay_length_falls_back_to_coarser_groups(spark):
    def make_stays(room_type: str, source: str, nights: int, copies: int = 1):
        row = stay(
            1,
            checkin="05-01 14:00",
            checkout=f"05-{1 + nights:02} 10:00",
            source=source,
            status="CheckedOut",
        )
        return records(spark, STAY, [row] * copies).withColumn(
            "room_type", F.lit(room_type)
        )

    suites_df = make_stays("Suite", "Agent", 7, copies=3).union(
        make_stays("Suite", "OTA", 4, copies=5)
    )
    train_df = suites_df.union(make_stays("Cot", "OTA", 1, copies=9))
    test_df = (
        make_stays(" suite", "AGENT", 0)
        .union(make_stays("Suite", "Fax", 0))
        .union(make_stays("Igloo", "OTA", 0))
    )
    assert values(
        StayLengthModel.fit(train_df, min_stays=3).predict(test_df), "predicted_nights"
    ) == [(7,), (4,), (1,)]


def test_forecast_covers_every_room_type_and_day_within_capacity(spark, any_exports):
    capacity = dict(
        query_ground_truth(
            any_exports, "SELECT room_type, count(*) FROM rooms GROUP BY 1"
        ).values
    )
    forecast = estimates.occupancy_forecast(spark, any_exports).collect()
    expected = [
        (room_type, date(2026, 5, day), rooms)
        for room_type, rooms in capacity.items()
        for day in range(1, 29)
    ]
    assert sorted(row[:3] for row in forecast) == sorted(expected)
    assert all(0 <= row.forecast_rooms <= row.rooms for row in forecast)


def test_forecast_beats_recent_mean_baseline(spark, training_exports):
    counts = query_ground_truth(
        training_exports,
        """SELECT room_type, day, count(DISTINCT room_id) AS rooms
           FROM days_in_house WHERE NOT missing_room GROUP BY ALL""",
    )
    occupancy = counts.pivot(index="day", columns="room_type", values="rooms").fillna(0)
    actual = occupancy["2026-05-01":"2026-05-28"]
    recent_mean = occupancy["2026-04-03":"2026-04-30"].mean()
    forecast = estimates.occupancy_forecast(spark, training_exports).toPandas()
    predicted = forecast.pivot(
        index="forecast_date", columns="room_type", values="forecast_rooms"
    )[actual.columns]
    assert (
        np.abs(predicted.to_numpy() - actual.to_numpy()).sum()
        < (actual - recent_mean).abs().sum().sum()
    )


def test_forecast_uses_first_history_day_and_ignores_days_after_cutoff(spark):
    def run_forecast(*extra_stays: dict) -> list[tuple]:
        stays_df = records(
            spark,
            STAY,
            [stay(1, checkin="03-10 14:00", checkout="04-20 09:00"), *extra_stays],
        )
        rooms_df = records(spark, ROOM, ROOMS)
        return sorted(
            values(
                forecast_occupancy(
                    stays_df,
                    rooms_df,
                    date(2026, 3, 1),
                    date(2026, 4, 30),
                    days_ahead=3,
                )
            )
        )

    baseline = run_forecast()
    assert (
        run_forecast(
            stay(2, room_id=102, checkin="03-01 08:00", checkout="03-01 20:00")
        )
        != baseline
    )
    assert run_forecast(stay(2, room_id=102, checkin="05-01 08:00")) == baseline


def test_segments_cover_all_guests_with_visits_and_are_ordered_by_revenue(
    spark, any_exports
):
    expected = query_ground_truth(
        any_exports,
        """SELECT guest_id, count(*), greatest(sum(total_amount), 0), DATE '2026-05-28' - max(checkin_date)
           FROM visits WHERE checkin_date <= DATE '2026-05-28' GROUP BY 1""",
    )
    segments_df = estimates.guest_value_segments(spark, any_exports)
    assert sorted(values(segments_df.drop("segment"))) == sorted(
        expected.itertuples(index=False)
    )
    means = values(
        segments_df.groupBy("segment")
        .agg(F.avg("revenue").alias("mean"))
        .orderBy("mean", "segment")
    )
    assert [segment for segment, _ in means] == list(range(len(means)))


def test_segments_form_compact_clusters(spark, training_exports):
    guests = estimates.guest_value_segments(spark, training_exports).toPandas()
    log_features = np.log1p(guests[["visits", "revenue", "recency_days"]].astype(float))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(guests["segment"]).mean().to_numpy()
    distances = ((scaled_features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert len(centroids) == 5
    assert (distances.argmin(axis=1) == guests["segment"]).mean() >= 0.97
    assert (
        distances[np.arange(len(guests)), guests["segment"]].sum()
        <= 0.42 * (scaled_features**2).sum().sum()
    )


@pytest.mark.parametrize("revenues", [[10], [10, 10], [10, 10, 900]])
def test_segmentation_handles_fewer_distinct_points_than_clusters(spark, revenues):
    rows = [
        (guest_id, 1, Decimal(revenue), 5) for guest_id, revenue in enumerate(revenues)
    ]
    guests_df = create_df(
        spark,
        "guest_id long, visits long, revenue decimal(20,2), recency_days int",
        rows,
    )
    assert values(segment_guests(guests_df).orderBy("guest_id"), "segment") == [
        (revenue > 10,) for revenue in revenues
    ]


def test_every_stay_gets_anomaly_score_and_matching_rank(spark, any_exports):
    scored = estimates.billing_anomaly_scores(spark, any_exports).toPandas()
    assert sorted(scored["stay_id"]) == sorted(
        query_ground_truth(any_exports, "SELECT stay_id FROM stays")["stay_id"]
    )
    assert (
        scored["anomaly_rank"]
        == scored["anomaly_score"].astype(float).rank(method="min", ascending=False)
    ).all()


def test_rate_scores_are_robust_z_scores_in_narrowest_group_with_enough_peers(spark):
    rng = np.random.default_rng(4)
    sizes = {"OTA": 60, " ota": 5, "Agent": 30, "Fax": 3, None: 2}
    sources = [source for source, size in sizes.items() for _ in range(size)]
    rates = [
        int(rng.lognormal(6 if source == "Agent" else 4, 0.5)) for source in sources
    ]
    rows = [
        stay(n, source=source, rate=rate, total=rate)
        for n, (source, rate) in enumerate(zip(sources, rates))
    ]
    scored_df = score_bills(
        records(spark, STAY, rows).withColumn("room_type", F.lit("Suite")),
        RUN_DATE,
        min_peers=20,
    )

    log_rates = np.rint(100 * np.log1p(rates))
    peer_groups = [log_rates[:65]] * 65 + [log_rates[65:95]] * 30 + [log_rates] * 5
    p5, median, p95 = np.transpose(
        [np.percentile(group, [5, 50, 95]) for group in peer_groups]
    )
    expected = np.abs(log_rates - median) / ((p95 - p5) / 3.29)
    assert np.ravel(
        values(scored_df.orderBy("stay_id"), "anomaly_score")
    ) == pytest.approx(expected, abs=0.0051)


def test_injected_billing_errors_are_flagged_with_reason(spark):
    def make_bill(
        stay_id: int, rate: int, extras: int = 0, discount: int = 0, factor: int = 1
    ) -> dict:
        total = (2 * rate + extras - discount) * factor
        row = stay(
            stay_id, checkout="05-30 09:00", rate=rate, total=total, status="CheckedOut"
        )
        return {
            **row,
            "extra_charges": Decimal(extras),
            "discount_amount": Decimal(discount),
        }

    inliers = [make_bill(n, 90 + n % 20, extras=n % 15) for n in range(10, 210)]
    outliers = [
        make_bill(1, 9_000),
        make_bill(2, 100, extras=900),
        make_bill(3, 100, discount=190),
        make_bill(4, 100, factor=100),
    ]
    scored_df = score_bills(
        records(spark, STAY, inliers + outliers).withColumn(
            "room_type", F.lit("Suite")
        ),
        RUN_DATE,
    )
    assert sorted(values(scored_df.where("needs_review"), "stay_id", "reason")) == [
        (1, "room_rate"),
        (2, "extra_charges"),
        (3, "discount_amount"),
        (4, "total_amount"),
    ]


def test_inflated_totals_are_flagged_and_review_rate_is_low(spark, training_exports):
    inflated = query_ground_truth(
        training_exports,
        """SELECT stay_id, coalesce(checkout_date, DATE '2026-05-28') - checkin_date AS nights FROM stays
           WHERE nights >= 0 AND total_amount > 20 * (room_rate * greatest(nights, 1) + coalesce(extra_charges, 0))""",
    )
    scored = (
        estimates.billing_anomaly_scores(spark, training_exports)
        .select("stay_id", "needs_review")
        .toPandas()
    )
    assert (
        len(inflated)
        and scored.set_index("stay_id")["needs_review"][inflated["stay_id"]].all()
    )
    assert scored["needs_review"].mean() < 0.06
