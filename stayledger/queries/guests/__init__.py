"""Guest value, loyalty and identity resolution queries.

A person who registered more than once has multiple guest ids, so rankings by id understate their spend. The
last three queries identify these duplicates.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stayledger.operators.cleaning import clean
from stayledger.operators.dedup import get_latest_stays
from stayledger.operators.enrich import with_duration
from stayledger.operators.identity import resolve_identities
from stayledger.operators.matching import find_fuzzy_matches
from stayledger.queries.defaults import RUN_TIME
from stayledger.reports import guests
from stayledger.sources.exports import Exports


def high_value_guests(
    spark: SparkSession, data_dir: str, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Return the top ten guests by revenue, with visit count, average spend and average stay duration."""
    exports = Exports(spark, data_dir)
    return guests.top_guests(
        with_duration(get_latest_stays(exports.stays), as_of), exports.guests
    )


def high_value_guests_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten guests by revenue from clean stays."""
    exports = Exports(spark, data_dir)
    stays = get_latest_stays(clean(exports.stays, exports.guests, exports.rooms))
    return guests.get_top_guests_brief(with_duration(stays, RUN_TIME), exports.guests)


def top_guests_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all guest names by revenue."""
    exports = Exports(spark, data_dir)
    return guests.summarize_revenue_by_name(
        get_latest_stays(exports.stays), exports.guests
    )


def top_guests_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten guests by revenue in each country."""
    exports = Exports(spark, data_dir)
    return guests.get_top_guests_per_country(
        get_latest_stays(exports.stays), exports.guests
    )


def guest_visit_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each guest's visit frequency, time between visits and spend."""
    return guests.compute_visit_frequency(
        get_latest_stays(Exports(spark, data_dir).stays)
    )


def guest_cohort_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly guest retention for each cohort, defined by month of first stay."""
    return guests.compute_cohort_retention(
        get_latest_stays(Exports(spark, data_dir).stays)
    )


def guest_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each guest to a person through transitive matches on email, phone number or identity document."""
    return resolve_identities(Exports(spark, data_dir).guests)


def high_value_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue and rank of each person whose stays span multiple guest ids."""
    exports = Exports(spark, data_dir)
    return guests.rank_persons_by_revenue(
        get_latest_stays(exports.stays), exports.guests
    )


def guest_fuzzy_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate guests by fuzzy matching, despite misspelled names and no shared contact details."""
    return find_fuzzy_matches(Exports(spark, data_dir).guests)
