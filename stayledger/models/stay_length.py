"""Predict the length of a stay, in nights, at check-in."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.functions.stay import CHECKED_OUT, checkin_date, checkout_date
from stayledger.functions.text import normalize_code, or_unknown
from stayledger.models.peers import PeerGroups

# Longer stays are treated as date entry errors.
MAX_NIGHTS = 60

_FEATURE_COLUMNS = ("room_type", "booking_source")


@dataclass(frozen=True)
class StayLengthModel:
    """Predicts the median nights of past stays with the same room type and source, which minimises absolute error."""

    medians: PeerGroups

    @classmethod
    def fit(cls, stays: DataFrame, min_stays: int = 20) -> StayLengthModel:
        """Fit on checked-out ``stays``, which must include ``room_type``. Medians are computed from exact histograms."""
        nights = F.datediff(checkout_date(), checkin_date())
        completed_stays = _normalize_features(
            stays.filter(
                (F.col("status") == CHECKED_OUT) & nights.between(0, MAX_NIGHTS)
            )
        )
        histogram = completed_stays.groupBy(
            *_FEATURE_COLUMNS, nights.alias("nights")
        ).agg(F.count("*").alias("stays"))
        median = F.percentile("nights", 0.5, F.col("stays"))
        return cls(
            PeerGroups.fit(
                histogram, _FEATURE_COLUMNS, median, enough=F.sum("stays") >= min_stays
            )
        )

    def predict(self, stays: DataFrame) -> DataFrame:
        """Return ``stay_id`` and ``predicted_nights``, defaulting to one night if there was no training data."""
        predictions = self.medians.attach(_normalize_features(stays), "median")
        return predictions.select(
            "stay_id", F.coalesce("median", F.lit(1.0)).alias("predicted_nights")
        )


def _normalize_features(stays: DataFrame) -> DataFrame:
    return stays.withColumns(
        {feature: normalize_code(or_unknown(feature)) for feature in _FEATURE_COLUMNS}
    )
