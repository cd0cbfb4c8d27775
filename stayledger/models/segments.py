"""Guest segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.functions.clock import date_literal
from stayledger.functions.money import total
from stayledger.functions.stay import arrives_before, checkin_date
from stayledger.reports.guests import visits
from stayledger.runtime.scratch import materialize, write_scratch
from stayledger.runtime.session import run_concurrently

_RFM_COLUMNS = ("visits", "revenue", "recency_days")
_CELLS_PER_STDDEV = 16
_SEEDS = (1, 2, 3)


def compute_guest_rfm(stays: DataFrame, as_of: date) -> DataFrame:
    """Compute each guest's visit count, revenue (floored at 0) and days since the latest visit, up to ``as_of``."""
    return (
        visits(stays)
        .filter(arrives_before(as_of + timedelta(days=1)))
        .groupBy("guest_id")
        .agg(
            F.count("*").alias("visits"),
            F.greatest(total("total_amount"), F.lit(0)).alias("revenue"),
            F.datediff(date_literal(as_of), F.max(checkin_date())).alias(
                "recency_days"
            ),
        )
    )


def segment_guests(rfm_df: DataFrame, num_segments: int = 5) -> DataFrame:
    """Add ``segment`` to the output of :func:`compute_guest_rfm`, numbered from 0 by ascending mean revenue.

    k-means runs on the standardised logarithms of the three RFM features. It is trained on a fine grid of weighted
    cells, so the training size depends on the spread of the features rather than the number of guests.
    """
    log_features = {name: F.log1p(name) for name in _RFM_COLUMNS}
    guests = write_scratch(
        rfm_df,
        **{
            name: F.array(F.avg(feature), F.stddev_pop(feature))
            for name, feature in log_features.items()
        },
    )
    scaled_features = [
        (log_features[name] - mean) / stddev
        for name, (mean, stddev) in guests.figures.items()
        if stddev
    ]
    if not scaled_features:
        return guests.rows.withColumn("segment", F.lit(0))

    grid_df = guests.rows.groupBy(
        *(F.floor(feature * _CELLS_PER_STDDEV) for feature in scaled_features)
    ).agg(
        array_to_vector(F.array(*map(F.avg, scaled_features))).alias("features"),
        F.count("*").alias("guests"),
    )
    model = _fit_best_kmeans(
        materialize(grid_df.select("features", "guests")), num_segments
    )
    clustered_df = model.transform(
        guests.rows.withColumn("features", array_to_vector(F.array(*scaled_features)))
    )
    mean_revenues = dict(
        clustered_df.groupBy("prediction").agg(F.avg("revenue")).collect()
    )
    segment = (
        F.array_position(
            F.lit(sorted(mean_revenues, key=mean_revenues.get)), F.col("prediction")
        )
        - 1
    )
    return clustered_df.select(*rfm_df.columns, segment.cast("int").alias("segment"))


def _fit_best_kmeans(grid_df: DataFrame, num_segments: int) -> KMeansModel:
    """Fit several seeds concurrently and return the lowest-cost model, since k-means only finds a local optimum."""
    estimators = (
        KMeans(k=num_segments, weightCol="guests", seed=seed, maxIter=100, tol=0.01)
        for seed in _SEEDS
    )
    models = run_concurrently(
        grid_df.sparkSession,
        *(partial(estimator.fit, grid_df) for estimator in estimators),
    )
    return min(models, key=lambda model: model.summary.trainingCost)
