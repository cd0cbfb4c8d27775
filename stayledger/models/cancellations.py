"""Predict the probability that a booking ends in a cancellation or no-show."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.functions.money import or_zero
from stayledger.functions.stay import checkin_date, is_cancelled_or_no_show, took_place
from stayledger.functions.text import normalize_code
from stayledger.operators.joins import skew_safe_join
from stayledger.runtime.scratch import materialize, write_scratch
from stayledger.schemas import TEXT

# A normal prior on each category's log-odds. It prevents overfitting rare categories and matters less with more data.
_PRIOR_VARIANCE = 0.5


@dataclass(frozen=True)
class CancellationModel:
    """Logistic regression on features known at booking time: source, weekday, discount, rate and party size.

    ``evidence`` is the weight-of-evidence (WoE) table. For each ``trait`` and ``value``, at any cardinality, it holds
    the ``log_odds`` relative to the base rate. ``weights`` maps each feature to its regression coefficient.
    """

    intercept: float
    weights: Mapping[str, float]
    evidence: DataFrame

    @classmethod
    def fit(cls, stays: DataFrame) -> CancellationModel:
        """Fit on stays with a known outcome. If only one class is present, the model predicts a constant risk."""
        features = _feature_columns()
        labelled_df = stays.filter(
            is_cancelled_or_no_show() | took_place()
        ).withColumns(features)
        aggregated_df = labelled_df.groupBy(*features).agg(
            F.count("*").alias("stays"),
            F.count_if(is_cancelled_or_no_show()).alias("lost"),
        )
        counts_df, _, totals = write_scratch(
            aggregated_df, known=or_zero(F.sum("stays")), losses=or_zero(F.sum("lost"))
        )
        num_labelled = totals["known"]
        num_positive = totals["losses"]
        base_rate = (num_positive + 1) / (num_labelled + 2)
        woe_df = materialize(_compute_weight_of_evidence(counts_df, base_rate))
        if num_positive in (0, num_labelled):
            return cls(
                math.log(base_rate / (1 - base_rate)),
                dict.fromkeys(features, 0.0),
                woe_df,
            )

        # The label is each group's positive rate. Heavily weighted 0/1 labels would make the solver diverge.
        training_columns = {
            "features": array_to_vector(F.array(*features)),
            "label": F.col("lost") / F.col("stays"),
        }
        estimator = GeneralizedLinearRegression(
            family="binomial", weightCol="stays", regParam=1 / num_labelled, tol=1e-3
        )
        model = estimator.fit(
            materialize(_encode_features(counts_df, woe_df)).withColumns(
                training_columns
            )
        )
        return cls(
            model.intercept, dict(zip(features, model.coefficients.tolist())), woe_df
        )

    def score(self, stays: DataFrame) -> DataFrame:
        """Return ``stay_id`` and ``risk``, from 0 to 1. Categories unseen in training get a neutral WoE of 0."""
        encoded_df = _encode_features(
            stays.withColumns(_feature_columns()).select("stay_id", *self.weights),
            self.evidence,
        )
        log_odds = self.intercept + sum(
            weight * F.col(feature) for feature, weight in self.weights.items()
        )
        return encoded_df.select("stay_id", (1 / (1 + F.exp(-log_odds))).alias("risk"))


def _feature_columns() -> dict[str, Column]:
    """Return each feature as a string column formatted as ``=value``, with nulls mapped to the empty string."""
    features = {
        "source": normalize_code("booking_source"),
        "weekday": F.dayofweek(checkin_date()),
        "discounted": F.col("discount_amount") > 0,
        "rate_band": F.floor(F.log2("room_rate")),
        "party": F.floor(F.log2("number_of_guests")),
    }
    return {
        name: F.concat_ws("=", F.lit(""), feature.cast(TEXT))
        for name, feature in features.items()
    }


def _compute_weight_of_evidence(counts_df: DataFrame, base_rate: float) -> DataFrame:
    """Smooth each category's positive rate toward ``base_rate`` and return the log odds ratio between the two."""
    pseudo_count = 1 / (_PRIOR_VARIANCE * base_rate * (1 - base_rate))
    smoothed_rate = (F.sum("lost") + pseudo_count * base_rate) / (
        F.sum("stays") + pseudo_count
    )
    log_odds = F.log(smoothed_rate / (1 - smoothed_rate)) - math.log(
        base_rate / (1 - base_rate)
    )
    unpivoted_df = counts_df.unpivot(
        ["stays", "lost"], list(_feature_columns()), "trait", "value"
    )
    return unpivoted_df.groupBy("trait", "value").agg(log_odds.alias("log_odds"))


def _encode_features(df: DataFrame, woe_df: DataFrame) -> DataFrame:
    """Replace each feature value in ``df`` with its weight of evidence."""
    encoded_df = df
    for feature in _feature_columns():
        lookup_df = woe_df.filter(F.col("trait") == feature).select(
            F.col("value").alias(feature), "log_odds"
        )
        encoded_df = (
            skew_safe_join(encoded_df, lookup_df, [feature], origin=df)
            .withColumn(feature, or_zero("log_odds"))
            .drop("log_odds")
        )
    return encoded_df
