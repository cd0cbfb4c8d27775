"""Identity resolution: group guest ids that belong to the same person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayledger.functions.text import normalize_code, extract_digits, null_if_empty
from stayledger.operators.components import connected_components
from stayledger.operators.dedup import get_latest_guests
from stayledger.operators.joins import skew_safe_join

# A contact shared by more guests than this is treated as a placeholder or company contact and ignored.
MAX_GUESTS_PER_CONTACT = 10


def build_contact_links(
    guests: DataFrame, max_guests: int = MAX_GUESTS_PER_CONTACT
) -> DataFrame:
    """Return one row per ``guest_id`` and shared identifying ``contact``, with its lowest id as ``first_holder``.

    ``guests`` must have one row per guest. Linking each guest to the lowest id yields the same connected components
    as linking all pairs. ``max_guests + 1`` rows are enough to detect a placeholder, and Spark drops the rest before
    the shuffle, so a placeholder shared by millions of guests does not cause skew.
    """
    contact_window = Window.partitionBy("contact").orderBy("guest_id")
    unbounded_window = contact_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        guests.select("guest_id", F.explode(_normalize_contacts()).alias("contact"))
        .filter(F.col("contact").isNotNull())
        .withColumn("place", F.row_number().over(contact_window))
        .filter(F.col("place") <= max_guests + 1)
        .withColumns(
            {
                "holders": F.max("place").over(unbounded_window),
                "first_holder": F.min("guest_id").over(unbounded_window),
            }
        )
        .filter(F.col("holders").between(2, max_guests))
        .select("guest_id", "contact", "first_holder")
    )


def find_linked_guests(
    guests: DataFrame, max_guests: int = MAX_GUESTS_PER_CONTACT
) -> DataFrame:
    """Return ``guest_id``, ``person_id`` and ``group_size`` for guests transitively linked by shared contacts."""
    links = build_contact_links(get_latest_guests(guests), max_guests)
    non_roots = connected_components(links, "guest_id", "first_holder").toDF(
        "guest_id", "person_id"
    )
    group_sizes = non_roots.groupBy("person_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    roots = group_sizes.select(
        F.col("person_id").alias("guest_id"), "person_id", "group_size"
    )
    return roots.unionByName(skew_safe_join(non_roots, group_sizes, ["person_id"]))


def resolve_identities(
    guests: DataFrame, max_guests: int = MAX_GUESTS_PER_CONTACT
) -> DataFrame:
    """Assign each guest a ``person_id``, the lowest guest id in its group. Unlinked guests form groups of one."""
    guest_ids = guests.select("guest_id").dropna().distinct()
    return guest_ids.join(
        find_linked_guests(guests, max_guests), "guest_id", "left"
    ).select(
        "guest_id",
        F.coalesce("person_id", "guest_id").alias("person_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def _normalize_contacts() -> Column:
    """Return an array of the normalized email, phone number and identity document, with nulls for missing values.

    To prevent collisions, each value is prefixed with its kind, and the document also with the length of its type.
    """
    proof_type = null_if_empty("id_proof_type")
    proof_number = null_if_empty("id_proof_number")
    return F.array(
        F.concat(F.lit("e:"), null_if_empty(normalize_code("email"))),
        F.concat(F.lit("p:"), null_if_empty(extract_digits("phone_number"))),
        F.concat(
            F.lit("d:"),
            F.length(proof_type).cast("string"),
            F.lit(":"),
            proof_type,
            proof_number,
        ),
    )
