"""Fuzzy matching of likely duplicate guests who share no contact details.

The *blocking keys* (``anchor``) are a name with the birth date, a name with the address, and the birth date with the
address. Only guests in the same block are compared. Names that differ by one typo become equal after deleting at most
one letter from each, so guests are joined on these deletion variants of the remaining name.
All guests that share a variant are linked to one *representative* (``hub``) that matches each of them. This yields the
same connected components as linking all pairs, with one row per guest even when many guests have the same name.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.functions.clock import date_literal
from stayledger.functions.text import (
    normalize_text,
    full_name,
    null_if_empty,
    collapse_repeated_letters,
)
from stayledger.operators.dedup import get_latest_guests
from stayledger.operators.identity import build_contact_links
from stayledger.operators.joins import skew_safe_join
from stayledger.runtime.scratch import materialize

# Entered by the front desk when a guest gives no date of birth.
PLACEHOLDER_BIRTH_DATE = date(1901, 1, 1)

# A matching attribute adds its weight to the score; a mismatch subtracts half. With the name weight, they sum to 1.
_ATTRIBUTE_WEIGHTS = {
    "birth_date": 0.3,
    "address": 0.15,
    "city": 0.1,
    "state": 0.05,
    "gender": 0.05,
}
_NAME_WEIGHT = 0.35

# Below this length, a one-letter difference indicates a different name rather than a typo.
_MIN_FUZZY_NAME_LENGTH = 3


def find_fuzzy_matches(guests: DataFrame) -> DataFrame:
    """Return matches for review: ``guest_id``, the lower ``matched_guest_id``, names, matching attributes and score.

    Name matching ignores case, accents, punctuation, repeated letters and swapped first and last names. One name of
    three or more letters may also differ by an insertion, deletion, substitution or transposition. The guests must
    share a birth date or, if one has none, an address; if they share both, both names may contain a typo. Pairs that
    share an identifying contact are excluded because identity resolution already links them.
    """
    latest_guests = get_latest_guests(guests)
    profiles = materialize(_normalize_profiles(latest_guests))
    pairs = materialize(_find_candidate_pairs(profiles))
    # collect_list is bounded: each guest has at most three contacts.
    contacts = (
        build_contact_links(latest_guests)
        .groupBy("guest_id")
        .agg(F.collect_list("contact").alias("contacts"))
    )
    profile_lookup = profiles.join(contacts, "guest_id", "left").select(
        "guest_id", F.struct("*")
    )
    pairs_with_profile = skew_safe_join(
        pairs, profile_lookup.toDF("guest_id", "own"), ["guest_id"]
    )
    return _score_pairs(
        skew_safe_join(
            pairs_with_profile,
            profile_lookup.toDF("matched_guest_id", "other"),
            ["matched_guest_id"],
            origin=pairs,
        )
    )


def _normalize_profiles(guests: DataFrame) -> DataFrame:
    """Normalize guest names and attributes for comparison, using null for unknown values."""
    return guests.select(
        "guest_id",
        full_name("first_name", "last_name").alias("name"),
        collapse_repeated_letters(normalize_text("first_name")).alias("first"),
        collapse_repeated_letters(normalize_text("last_name")).alias("last"),
        F.nullif("date_of_birth", date_literal(PLACEHOLDER_BIRTH_DATE)).alias(
            "birth_date"
        ),
        normalize_text("address_line1").alias("address"),
        *(
            normalize_text(column).alias(column)
            for column in ("city", "state", "gender")
        ),
    ).withColumns(
        {
            column: null_if_empty(column)
            for column in ("first", "last", "address", "city", "state", "gender")
        }
    )


def _find_candidate_pairs(profiles: DataFrame) -> DataFrame:
    """Pair guests with the representative of each block and name variant. The lower id is ``matched_guest_id``."""
    blocks = (
        profiles.dropna(subset=["first", "last"])
        .select("guest_id", F.inline(_anchors()))
        .dropna()
    )
    candidates = materialize(
        skew_safe_join(
            blocks,
            _find_block_representatives(blocks, "anchor"),
            ["anchor"],
            "left_semi",
        )
    )
    variants = candidates.withColumn(
        "spelling", F.explode(_hash_name_variants(F.col("loose")))
    )
    return (
        skew_safe_join(
            variants,
            _find_block_representatives(variants, "anchor", "spelling"),
            ["anchor", "spelling"],
            "inner",
        )
        .filter(F.col("guest_id") != F.col("hub"))
        .select(
            F.greatest("guest_id", "hub").alias("guest_id"),
            F.least("guest_id", "hub").alias("matched_guest_id"),
        )
        .distinct()
    )


def _anchors() -> Column:
    """Return an array of hashed blocking keys, each with the name to fuzzy match (``loose``).

    A key is null if any of its columns is null. In a name and address block, only a guest without a birth date
    matches all the others and can be the representative.
    """

    def build_blocking_key(*key_columns: str) -> Column:
        all_present = F.concat(
            *(F.col(column).cast("string") for column in key_columns)
        ).isNotNull()
        return F.when(all_present, F.xxhash64(*key_columns)).alias("anchor")

    return F.array(
        *(
            F.struct(
                build_blocking_key(*key_columns),
                F.col(fuzzy_name).alias("loose"),
                can_be_representative.alias("can_be_hub"),
            )
            for exact_name, fuzzy_name in (("first", "last"), ("last", "first"))
            for key_columns, can_be_representative in (
                ((exact_name, "birth_date"), F.lit(True)),
                ((exact_name, "address", "city"), F.col("birth_date").isNull()),
                (("birth_date", "address", "city"), F.lit(True)),
            )
        )
    )


def _find_block_representatives(df: DataFrame, *keys: str) -> DataFrame:
    """Return the values of ``keys`` shared by two or more guests, with the lowest eligible guest id as ``hub``."""
    blocks = df.groupBy(*keys).agg(
        F.min(F.when(F.col("can_be_hub"), F.col("guest_id"))).alias("hub"),
        (F.min("guest_id") < F.max("guest_id")).alias("shared"),
    )
    return materialize(
        blocks.filter(F.col("shared") & F.col("hub").isNotNull()).drop("shared")
    )


def _hash_name_variants(name: Column) -> Column:
    """Hash the name and, if it is long enough for fuzzy matching, each of its single-letter deletion variants."""
    past_end = F.length(name) + 1
    positions = F.sequence(
        F.when(F.length(name) >= _MIN_FUZZY_NAME_LENGTH, 1).otherwise(past_end),
        past_end,
    )
    return F.transform(
        positions, lambda pos: F.xxhash64(F.overlay(name, F.lit(""), pos, 1))
    )


def _is_similar_name(own_field: str, other_field: str) -> Column:
    return F.arrays_overlap(
        _hash_name_variants(F.col(f"own.{own_field}")),
        _hash_name_variants(F.col(f"other.{other_field}")),
    )


def _score_pairs(pairs: DataFrame) -> DataFrame:
    name = F.concat_ws(" ", "own.first", "own.last")
    distance = F.least(
        F.levenshtein(name, F.concat_ws(" ", "other.first", "other.last")),
        F.levenshtein(name, F.concat_ws(" ", "other.last", "other.first")),
    )
    attribute_matches = {
        attr: F.col(f"own.{attr}") == F.col(f"other.{attr}")
        for attr in _ATTRIBUTE_WEIGHTS
    }
    attribute_score = sum(
        F.when(attribute_matches[attr], weight)
        .when(~attribute_matches[attr], -weight / 2)
        .otherwise(0)
        for attr, weight in _ATTRIBUTE_WEIGHTS.items()
    )
    names_match = (
        _is_similar_name("first", "first") & _is_similar_name("last", "last")
    ) | (_is_similar_name("first", "last") & _is_similar_name("last", "first"))
    shares_contact = F.coalesce(
        F.arrays_overlap("own.contacts", "other.contacts"), F.lit(False)
    )
    return (
        pairs.filter(~shares_contact & names_match)
        .withColumn("name_distance", distance)
        .select(
            "guest_id",
            "matched_guest_id",
            F.col("own.name").alias("guest_full_name"),
            F.col("other.name").alias("matched_full_name"),
            "name_distance",
            F.concat_ws(
                ",",
                *(
                    F.when(is_match, attr)
                    for attr, is_match in attribute_matches.items()
                ),
            ).alias("agrees_on"),
            F.round(
                attribute_score + _NAME_WEIGHT / (1 + F.col("name_distance") / 2), 3
            ).alias("match_score"),
        )
    )
