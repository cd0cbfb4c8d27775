"""Guest revenue, visit frequency and retention reports.

Every report aggregates stays per guest before joining or ranking, so the house account does not cause skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayledger.functions.money import mean, or_zero, percent, ratio, total, sum_or_zero
from stayledger.functions.stay import (
    checkin_date,
    checkin_month,
    has_checkin,
    took_place,
)
from stayledger.functions.text import or_unknown
from stayledger.operators.enrich import guest_details, with_guest
from stayledger.operators.identity import find_linked_guests
from stayledger.operators.ordered import with_rank
from stayledger.runtime.scratch import materialize
from stayledger.runtime.sizes import fits_broadcast
from stayledger.schemas import INT


def top_guests(
    stays: DataFrame, guests: DataFrame | None = None, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` guests by descending revenue, breaking ties by lowest guest id.

    If the guest master is provided, names are looked up only for those guests.
    """
    guest_columns = ["guest_id", "guest_full_name", "country"]
    metrics = {
        "total_revenue_per_guest": total("total_amount"),
        "number_of_visits": F.count("*"),
        "avg_spend_per_stay": mean("total_amount"),
        "avg_stay_days": mean("stay_duration_days"),
    }
    sort_order = [
        F.desc_nulls_last("total_revenue_per_guest"),
        F.asc_nulls_last("guest_id"),
    ]
    by_guest = stays.groupBy(guest_columns if guests is None else "guest_id")
    top_df = (
        by_guest.agg(*(metric.alias(name) for name, metric in metrics.items()))
        .orderBy(sort_order)
        .limit(top_n)
    )
    if guests is None:
        return top_df
    enriched_df = with_guest(
        top_df if fits_broadcast(guests) else materialize(top_df), guests
    )
    return enriched_df.select(*guest_columns, *metrics).orderBy(sort_order).limit(top_n)


def get_top_guests_brief(
    stays: DataFrame, guests: DataFrame | None = None, top_n: int = 10
) -> DataFrame:
    """Return the post-load version of :func:`top_guests`, without country and average length of stay."""
    return top_guests(stays, guests, top_n).drop("country", "avg_stay_days")


def summarize_revenue_by_name(
    stays: DataFrame, guests: DataFrame | None = None
) -> DataFrame:
    """Sum revenue per guest name, highest first. Guests with the same name are grouped together."""
    if guests is not None:
        by_guest = stays.groupBy("guest_id").agg(
            F.sum("total_amount").alias("total_amount")
        )
        stays = by_guest.join(guest_details(guests), "guest_id", "left")
    return (
        stays.groupBy(or_unknown("guest_full_name").alias("guest_full_name"))
        .agg(total("total_amount").alias("revenue"))
        .orderBy(F.desc_nulls_last("revenue"), "guest_full_name")
    )


def get_top_guests_per_country(
    stays: DataFrame, guests: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` registered guests by revenue in each country.

    Spark keeps only ``top_n`` rows per country in each partition before the shuffle, regardless of country size.
    """
    rank_window = Window.partitionBy("country").orderBy(
        F.desc("total_revenue"), "guest_id"
    )
    return (
        _aggregate_guest_spend(stays)
        .join(guest_details(guests), "guest_id")
        .withColumn("revenue_rank", F.row_number().over(rank_window))
        .filter(F.col("revenue_rank") <= top_n)
        .select(
            "country",
            "revenue_rank",
            "guest_id",
            "guest_full_name",
            "number_of_visits",
            "total_revenue",
        )
    )


def rank_persons_by_revenue(stays: DataFrame, guests: DataFrame) -> DataFrame:
    """Compute visits, revenue and revenue rank for persons registered under multiple guest ids."""
    persons = (
        find_linked_guests(guests)
        .join(_aggregate_guest_spend(stays), "guest_id", "left")
        .groupBy("person_id")
        .agg(
            F.count("*").alias("guest_ids"),
            or_zero(F.sum("number_of_visits")).alias("number_of_visits"),
            sum_or_zero("total_revenue").alias("total_revenue"),
        )
    )
    return with_rank(materialize(persons), "revenue_rank", "total_revenue")


def visits(stays: DataFrame) -> DataFrame:
    """Filter to stays that took place and have a guest id and a check-in date."""
    return stays.filter(took_place() & has_checkin() & F.col("guest_id").isNotNull())


def compute_visit_frequency(stays: DataFrame) -> DataFrame:
    """Compute each guest's visit count, revenue, first and last visit, and longest and mean gap between visits.

    Visits are pre-aggregated by day, which limits each window partition to one row per date. The gaps sum to the
    time between the first and last visit, so the mean is derived from that interval.
    """
    daily = visits(stays).groupBy("guest_id", checkin_date().alias("day"))
    daily = daily.agg(
        F.count("*").alias("visits"), F.sum("total_amount").alias("revenue")
    )
    previous_visit_date = F.lag("day").over(
        Window.partitionBy("guest_id").orderBy("day")
    )
    return (
        daily.withColumn("gap", F.datediff("day", previous_visit_date))
        .groupBy("guest_id")
        .agg(
            F.sum("visits").alias("number_of_visits"),
            sum_or_zero("revenue").alias("total_revenue"),
            F.min("day").alias("first_visit"),
            F.max("day").alias("last_visit"),
            F.when(F.sum("visits") > 1, or_zero(F.max("gap"))).alias(
                "longest_gap_days"
            ),
            ratio(F.datediff(F.max("day"), F.min("day")), F.sum("visits") - 1).alias(
                "avg_gap_days"
            ),
        )
    )


def compute_cohort_retention(stays: DataFrame) -> DataFrame:
    """Compute monthly guest retention, with cohorts defined by the month of the first visit."""
    monthly = visits(stays).groupBy("guest_id", checkin_month().alias("month"))
    monthly = monthly.agg(F.sum("total_amount").alias("revenue"))
    cohort_size = F.max("guests").over(Window.partitionBy("cohort_month"))
    return (
        monthly.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("guest_id"))
        )
        .groupBy(
            "cohort_month",
            F.months_between("month", "cohort_month").cast(INT).alias("months_later"),
        )
        .agg(
            F.count("*").alias("guests"), sum_or_zero("revenue").alias("total_revenue")
        )
        .withColumn("return_pct", percent(F.col("guests"), cohort_size))
    )


def _aggregate_guest_spend(stays: DataFrame) -> DataFrame:
    return stays.groupBy("guest_id").agg(
        F.count("*").alias("number_of_visits"),
        sum_or_zero("total_amount").alias("total_revenue"),
    )
