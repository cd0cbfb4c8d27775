"""Sketches, predictions and scores. Results are approximate, within accuracy bounds."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.functions.clock import timestamp_literal
from stayledger.functions.stay import arrives_before
from stayledger.models.anomalies import score_bills
from stayledger.models.cancellations import CancellationModel
from stayledger.models.occupancy import forecast_occupancy
from stayledger.models.segments import compute_guest_rfm, segment_guests
from stayledger.models.stay_length import StayLengthModel
from stayledger.operators.dedup import get_latest_stays
from stayledger.operators.enrich import with_duration, with_room
from stayledger.queries.defaults import (
    FORECAST_ORIGIN,
    RUN_DATE,
    RUN_TIME,
    SCORING_START,
    YEAR_START,
    create_temp_warehouse,
)
from stayledger.reports import sketches
from stayledger.sources.exports import Exports
from stayledger.sources.warehouse import Table


def approx_monthly_guests_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct guests and rooms, per month and overall, from stored monthly sketches."""
    warehouse = create_temp_warehouse(spark)
    summaries = sketches.monthly_summaries(
        get_latest_stays(Exports(spark, data_dir).stays)
    )
    table = Table("monthly_summaries", summaries.schema, key=("month_start",))
    with warehouse.transaction() as transaction:
        transaction.upsert(table, summaries)
    return sketches.estimate_distinct_counts(warehouse.read(table))


def approx_stay_quantiles(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of stay duration and spend per room type."""
    return sketches.estimate_stay_quantiles(
        with_duration(_stays_with_room(Exports(spark, data_dir)), as_of)
    )


def approx_frequent_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find guest ids on at least 0.2% of stay rows: house and corporate accounts that skew rankings."""
    return sketches.find_frequent_guests(Exports(spark, data_dir).stays)


def cancellation_risk(
    spark: SparkSession, data_dir: str, scoring_start: date = SCORING_START
) -> DataFrame:
    """Predict cancellation probability for arrivals on or after ``scoring_start``, training on earlier arrivals."""
    stays = get_latest_stays(Exports(spark, data_dir).stays)
    in_training_period = arrives_before(scoring_start)
    return CancellationModel.fit(stays.filter(in_training_period)).score(
        stays.filter(~in_training_period)
    )


def stay_length_prediction(
    spark: SparkSession, data_dir: str, scoring_start: date = SCORING_START
) -> DataFrame:
    """Predict nights per stay for arrivals on or after ``scoring_start``, training on stays that ended before it."""
    stays = _stays_with_room(Exports(spark, data_dir))
    model = StayLengthModel.fit(
        stays.filter(F.col("checkout_datetime") < timestamp_literal(scoring_start))
    )
    return model.predict(stays.filter(~arrives_before(scoring_start)))


def occupancy_forecast(
    spark: SparkSession,
    data_dir: str,
    start_date: date = YEAR_START,
    end_date: date = FORECAST_ORIGIN,
) -> DataFrame:
    """Forecast occupied rooms per room type for the 28 days after ``end_date``, training on the given date range."""
    exports = Exports(spark, data_dir)
    return forecast_occupancy(
        get_latest_stays(exports.stays), exports.rooms, start_date, end_date
    )


def guest_value_segments(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Assign guests to five segments by recency, frequency and monetary value (RFM)."""
    return segment_guests(
        compute_guest_rfm(get_latest_stays(Exports(spark, data_dir).stays), as_of)
    )


def billing_anomaly_scores(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Rank all stays by billing anomaly score, given their status, room type, season and booking source."""
    return score_bills(_stays_with_room(Exports(spark, data_dir)), as_of)


def _stays_with_room(exports: Exports) -> DataFrame:
    return with_room(
        get_latest_stays(exports.stays), exports.rooms, origin=exports.stays
    )
