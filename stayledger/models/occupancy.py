"""Forecast daily occupancy per room type for the coming weeks."""

from __future__ import annotations

from datetime import date, timedelta
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayledger.functions.clock import date_literal
from stayledger.functions.money import or_zero
from stayledger.operators.calendar import (
    explode_day_mask,
    explode_date_range,
    build_monthly_room_masks,
)
from stayledger.operators.enrich import room_details
from stayledger.runtime.scratch import materialize

_DAYS_PER_YEAR = 365.25

# Hyperparameter grid: ridge penalties, from negligible to effectively disabling a term, and half-lives in days.
_RIDGE_PENALTIES = (0.01, 1.0, 100.0, 10_000.0)
_HALF_LIVES = (7, 14, 28, 56, 112)
_ORIGIN_STEP_DAYS = 7

# The history omits stays that began before it. Decay terms with these time constants absorb that warm-up bias.
_START_DECAY_DAYS = (2.0, 7.0)

# Room types are hashed into this many buckets to bound the number of series used in validation.
_POOLS = 61


class _Hyperparameters(NamedTuple):
    """Ridge penalties for the trend, yearly and half-yearly terms, and the half-life of each room type's level."""

    penalties: tuple[float, float, float]
    half_life: int


def forecast_occupancy(
    stays: DataFrame,
    rooms: DataFrame,
    start_date: date,
    end_date: date,
    days_ahead: int = 28,
) -> DataFrame:
    """Forecast the next ``days_ahead`` days from the daily occupancy between ``start_date`` and ``end_date``.

    Chain-wide vacancy is modelled as the product of trend, seasonal and weekday components. Each room type scales that
    curve to its own recent level, which avoids overfitting types with few rooms. Hyperparameters are selected by
    weekly rolling-origin validation over the second half of the history.
    """
    room_types = room_details(rooms).select("room_id", "room_type")
    occupancy_df = (
        explode_day_mask(
            build_monthly_room_masks(stays, start_date, end_date).join(
                room_types, "room_id"
            )
        )
        .groupBy("room_type", "day")
        .count()
    )
    series = materialize(
        room_types.groupBy("room_type")
        .agg(F.count("*").alias("rooms"))
        .withColumn(
            "day", explode_date_range(start_date, end_date + timedelta(days=days_ahead))
        )
        .join(occupancy_df, ["room_type", "day"], "left")
        .select(
            "room_type",
            "day",
            "rooms",
            (F.col("rooms") - or_zero("count")).alias("vacant"),
        )
    )
    day_index = F.datediff("day", date_literal(start_date))
    age_days = F.datediff(date_literal(end_date), "day")
    vacancy_matrix = np.zeros(((end_date - start_date).days + 1, _POOLS))
    bucket_totals = (
        series.filter(age_days >= 0)
        .groupBy(day_index, F.pmod(F.hash("room_type"), F.lit(_POOLS)))
        .sum("vacant")
    )
    for day, bucket, vacant_rooms in bucket_totals.collect():
        vacancy_matrix[day, bucket] = vacant_rooms
    params = _tune_hyperparameters(vacancy_matrix, days_ahead)
    curve = _fit_vacancy_curve(vacancy_matrix.sum(axis=1), days_ahead, params.penalties)

    def exp_weighted_sum(column: str) -> Column:
        weight = F.when(age_days >= 0, F.pow(0.5, age_days / params.half_life))
        return F.sum(weight * F.col(column)).over(Window.partitionBy("room_type"))

    predicted_vacant = (
        F.col("vacancy") * exp_weighted_sum("vacant") / exp_weighted_sum("vacancy")
    )
    return (
        series.withColumn("vacancy", F.lit(curve)[day_index])
        .withColumn(
            "forecast_rooms", F.greatest(F.col("rooms") - predicted_vacant, F.lit(0.0))
        )
        .filter(age_days < 0)
        .select(
            "room_type", F.col("day").alias("forecast_date"), "rooms", "forecast_rooms"
        )
    )


def _tune_hyperparameters(
    vacancy_matrix: np.ndarray, days_ahead: int
) -> _Hyperparameters:
    """Grid-search for the lowest rolling-origin absolute error. Use the strongest penalties if history is too short."""
    candidates = list(product(reversed(_RIDGE_PENALTIES), repeat=3))
    errors = np.zeros((len(candidates), len(_HALF_LIVES)))
    for origin in range(
        len(vacancy_matrix) - days_ahead, len(vacancy_matrix) // 2, -_ORIGIN_STEP_DAYS
    ):
        train = vacancy_matrix[:origin]
        actual = vacancy_matrix[origin : origin + days_ahead]
        weights = 0.5 ** (np.arange(origin)[::-1] / np.array(_HALF_LIVES)[:, None])
        for error, penalties in zip(errors, candidates):
            curve = _fit_vacancy_curve(train.sum(axis=1), days_ahead, penalties)
            levels = (weights @ train) / (weights @ curve[:origin, None])
            error += np.abs(levels[:, None, :] * curve[origin:, None] - actual).sum(
                axis=(1, 2)
            )
    candidate_index, half_life_index = np.unravel_index(errors.argmin(), errors.shape)
    return _Hyperparameters(candidates[candidate_index], _HALF_LIVES[half_life_index])


def _fit_vacancy_curve(
    vacant_rooms: np.ndarray, days_ahead: int, penalties: tuple[float, float, float]
) -> np.ndarray:
    """Fit a ridge regression to the log of chain-wide daily ``vacant_rooms`` and return fitted and forecast values."""
    day, (trend_penalty, yearly_penalty, half_yearly_penalty), min_penalty = (
        np.arange(len(vacant_rooms) + days_ahead),
        penalties,
        min(_RIDGE_PENALTIES),
    )
    years = day / _DAYS_PER_YEAR
    terms = [
        (np.ones(len(day)), 0.0),
        (years, trend_penalty),
        *(
            (basis_fn(2 * np.pi * years), yearly_penalty)
            for basis_fn in (np.sin, np.cos)
        ),
        *(
            (basis_fn(4 * np.pi * years), half_yearly_penalty)
            for basis_fn in (np.sin, np.cos)
        ),
        *((day % 7 == weekday, min_penalty) for weekday in range(7)),
        *((np.exp(-day / decay_days), min_penalty) for decay_days in _START_DECAY_DAYS),
    ]
    columns, term_penalties = zip(*terms)
    design_matrix = np.column_stack(columns)
    x_train = design_matrix[: len(vacant_rooms)]
    return np.exp(
        design_matrix
        @ np.linalg.solve(
            x_train.T @ x_train + np.diag(term_penalties),
            x_train.T @ np.log1p(vacant_rooms),
        )
    )
