"""Anomaly scoring of bills within peer groups defined by status, room type, season and booking source."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.functions.clock import date_literal
from stayledger.functions.money import or_zero
from stayledger.functions.stay import checkin_date, checkout_date
from stayledger.functions.text import normalize_code, or_unknown
from stayledger.models.peers import PeerGroups
from stayledger.operators.ordered import with_rank
from stayledger.runtime.scratch import materialize
from stayledger.schemas import AMOUNT, INT

# Minimum anomaly score at which a bill is flagged for review.
REVIEW_THRESHOLD = 6

_PEER_KEYS = ("peer_status", "peer_type", "peer_season", "peer_source")
_AMOUNT_COLUMNS = ("room_rate", "extra_charges", "discount_amount", "total_amount")

# The amount column scored by each feature. The last feature is a fallback for stays with a null room rate.
_SCORED_COLUMNS = (*_AMOUNT_COLUMNS, "total_amount")
_LEVEL_COLUMNS = tuple(f"level_{index}" for index in range(len(_SCORED_COLUMNS)))

# Open stays are billed for their planned length, which is not exported. Their nights are inferred from the total,
# capped at this many beyond the nights already elapsed. The same applies to stays with missing or invalid dates.
_MAX_ASSUMED_NIGHTS = 14

# The 5th to 95th percentile of a normal distribution spans this many standard deviations.
_P5_P95_SPAN_SIGMAS = 3.29
# Most bills have no extras and no discount. A minimum spread prevents small amounts from scoring as outliers.
_MIN_SPREAD = 5


def score_bills(stays: DataFrame, as_of: date, min_peers: int = 50) -> DataFrame:
    """Score and rank ``stays``, which must include ``room_type``, for review. Rank 1 is the most anomalous.

    Each of the four amounts is normalised for length of stay and converted to a robust z-score against its peer
    group's median. ``anomaly_score`` is the largest absolute z-score and ``reason`` names the corresponding amount.
    Peers share a status because cancellations and no-shows are only charged a fee. Open stays are measured up to
    ``as_of``. A stay with no comparable amounts scores 0.
    """
    status, room_type, source = (
        normalize_code(or_unknown(name))
        for name in ("status", "room_type", "booking_source")
    )
    peer_key_exprs = [status, room_type, or_zero(F.quarter(checkin_date())), source]
    output_columns = [
        "stay_id",
        "room_type",
        "booking_source",
        "checkin_datetime",
        "status",
        *_AMOUNT_COLUMNS,
    ]
    features_df = stays.select(
        *output_columns, *peer_key_exprs, *_scale_amounts(as_of)
    ).toDF(*output_columns, *_PEER_KEYS, *_LEVEL_COLUMNS)
    bills = materialize(features_df)

    distances = [
        _distance(index, level_column)
        for index, level_column in enumerate(_LEVEL_COLUMNS)
    ]
    distances[-1] = F.when(F.col("room_rate").isNull(), distances[-1]).otherwise(0)
    scored_df = (
        _compute_peer_percentiles(bills, min_peers)
        .attach(bills, "ranges")
        .select(*output_columns, F.array(*distances).alias("distances"))
        .withColumn("greatest", F.array_max("distances"))
        .select(
            *output_columns,
            F.when(
                F.col("greatest") > 0,
                F.element_at(
                    F.lit(list(_SCORED_COLUMNS)),
                    F.array_position("distances", F.col("greatest")).cast(INT),
                ),
            ).alias("reason"),
            (F.col("greatest") >= REVIEW_THRESHOLD).alias("needs_review"),
            F.col("greatest").cast(AMOUNT).alias("anomaly_score"),
        )
    )
    return with_rank(scored_df, "anomaly_rank", "anomaly_score")


def _scale_amounts(as_of: date) -> list[Column]:
    """Return the features: room rate; extras, discount and residual relative to the room charge; effective rate.

    Each is transformed with a signed log1p, which handles zero and negative values, and expressed in integer
    hundredths. Null extras and discounts are treated as zero when deriving the room charge from the total.
    """
    rate, extras, discount, total_amount = (
        F.col(name).cast("double") for name in _AMOUNT_COLUMNS
    )
    room_charge = total_amount - or_zero(extras) + or_zero(discount)
    elapsed_nights = F.datediff(
        F.coalesce(checkout_date(), date_literal(as_of)), checkin_date()
    )
    billed_nights = F.coalesce(
        F.rint(F.try_divide(room_charge, rate)), or_zero(elapsed_nights)
    )
    assumed_nights = F.least(
        billed_nights, F.greatest(elapsed_nights, F.lit(0)) + _MAX_ASSUMED_NIGHTS
    )
    nights = F.greatest(
        F.when(checkout_date() >= checkin_date(), elapsed_nights).otherwise(
            assumed_nights
        ),
        F.lit(1),
    )
    scale = F.greatest(
        F.abs(F.coalesce(rate * nights, room_charge, extras, discount)), F.lit(1.0)
    )
    features = (
        rate,
        extras / scale,
        discount / scale,
        (room_charge - rate * nights) / scale,
        room_charge / nights,
    )
    return [
        F.rint(100 * F.signum(feature) * F.log1p(F.abs(feature))).cast(INT)
        for feature in features
    ]


def _compute_peer_percentiles(bills: DataFrame, min_peers: int) -> PeerGroups:
    """Compute the 5th, 50th and 95th percentiles per peer group and feature from a histogram of a few thousand bins."""
    levels = bills.select(
        *_PEER_KEYS, F.posexplode(F.array(*_LEVEL_COLUMNS)).alias("amount", "level")
    )
    histogram = levels.groupBy(*_PEER_KEYS, "amount", "level").agg(
        F.count("*").alias("bills")
    )
    percentiles = (
        F.percentile(
            F.when(F.col("amount") == index, F.col("level")),
            [0.05, 0.5, 0.95],
            F.col("bills"),
        )
        for index in range(len(_LEVEL_COLUMNS))
    )
    return PeerGroups.fit(
        histogram,
        _PEER_KEYS,
        F.array(*percentiles),
        enough=F.sum("bills") >= min_peers * len(_LEVEL_COLUMNS),
    )


def _distance(index: int, level_column: str) -> Column:
    p5, median, p95 = (F.col("ranges")[index][position] for position in range(3))
    return or_zero(
        F.abs(F.col(level_column) - median)
        / F.greatest((p95 - p5) / _P5_P95_SPAN_SIGMAS, F.lit(_MIN_SPREAD))
    )
