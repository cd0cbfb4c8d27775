"""Proposals of guests who are one person. All names and contact details are made up for the tests."""

from __future__ import annotations

from datetime import date

from stayledger.operators.matching import PLACEHOLDER_BIRTH_DATE, find_fuzzy_matches
from stayledger.queries import guests, with_shared_views
from stayledger.schemas import GUEST
from tests.duck import connect
from tests.hotel import records, values

LONG_NAME = "abcdefg" * 100
HOME_ADDRESS = {"address_line1": "1 Mill lane", "city": "Aton"}

# Each case holds field overrides for two Marta Lindqvist records and whether they should match.
CASES = {
    "equal names": ({}, {}, True),
    "letter lost": ({}, {"last_name": "Lindvist"}, True),
    "last letter added": ({}, {"last_name": "Lindqvists"}, True),
    "letter replaced": ({}, {"first_name": "Marla"}, True),
    "letters transposed": ({}, {"last_name": "Lindqvits"}, True),
    "case, accent and padding": (
        {},
        {"first_name": " MÄRTA\t", "last_name": "lind-qvistt"},
        True,
    ),
    "names swapped": ({}, {"first_name": "Lindqvist", "last_name": "Marte"}, True),
    "slip at the end of a long name": (
        {"last_name": LONG_NAME},
        {"last_name": LONG_NAME[:-1] + "x"},
        True,
    ),
    "letter lost among 1,050": (
        {"last_name": "abc" * 350},
        {"last_name": "abc" * 50 + "ac" + "abc" * 299},
        True,
    ),
    "both names misspelt at one address": (
        HOME_ADDRESS,
        {**HOME_ADDRESS, "first_name": "Marla", "last_name": "Lindvist"},
        True,
    ),
    "address instead of birth date": (
        HOME_ADDRESS,
        {**HOME_ADDRESS, "address_line1": "1, MILL LANE", "date_of_birth": None},
        True,
    ),
    "only a filler email in common": (
        {"email": "none@example.test"},
        {"email": "none@example.test"},
        True,
    ),
    "other last name": ({}, {"last_name": "Lindberg"}, False),
    "other ending of a long name": (
        {"last_name": LONG_NAME + "son"},
        {"last_name": LONG_NAME + "dottir"},
        False,
    ),
    "both names misspelt": (
        {},
        {"first_name": "Marla", "last_name": "Lindvist"},
        False,
    ),
    "other one-letter name": (
        {"first_name": "伟", "last_name": "王"},
        {"first_name": "芳", "last_name": "王"},
        False,
    ),
    "twins": (HOME_ADDRESS, {**HOME_ADDRESS, "first_name": "Sigrid"}, False),
    "parent and child": (
        HOME_ADDRESS,
        {**HOME_ADDRESS, "date_of_birth": date(2010, 1, 1)},
        False,
    ),
    "filler birth date": (
        {"date_of_birth": PLACEHOLDER_BIRTH_DATE},
        {"date_of_birth": PLACEHOLDER_BIRTH_DATE},
        False,
    ),
    "already linked": ({"phone_number": "+0 123"}, {"phone_number": "0123"}, False),
    "blank names": ({"first_name": " "}, {"first_name": " "}, False),
    "no name": ({"last_name": None}, {"last_name": None}, False),
}


def guest(guest_id: int, birth_year: int, **overrides) -> dict:
    defaults = {
        "first_name": "Marta",
        "last_name": "Lindqvist",
        "date_of_birth": date(birth_year, 5, 1),
    }
    return {"guest_id": guest_id, **defaults, **overrides}


def test_matches_typos_but_not_different_people(spark):
    rows = [guest(1_000 + i, 1800 + i, email="none@example.test") for i in range(11)]
    for i, (left, right, _) in enumerate(CASES.values()):
        for side, overrides in enumerate((left, right)):
            rows.append(
                guest(2 * i + side, 1950 + i, **overrides | {"city": f"Town {i}"})
            )
    matches = values(
        find_fuzzy_matches(records(spark, GUEST, rows)), "guest_id", "matched_guest_id"
    )
    assert all(guest_id == matched_id + 1 for guest_id, matched_id in matches)
    assert {list(CASES)[matched_id // 2] for _, matched_id in matches} == {
        case for case in CASES if CASES[case][2]
    }


def test_identical_guests_yield_one_match_per_duplicate_instead_of_all_pairs(
    spark, as_if_large
):
    matches_df = find_fuzzy_matches(
        records(spark, GUEST, [guest(i, 1980) for i in range(300)])
    )
    assert sorted(values(matches_df, "guest_id", "matched_guest_id")) == [
        (i, 0) for i in range(1, 300)
    ]


def test_relative_with_lower_id_does_not_suppress_match(spark):
    rows = [
        guest(1, 1950, **HOME_ADDRESS),
        guest(2, 1980, **HOME_ADDRESS),
        guest(3, 1980, **HOME_ADDRESS, date_of_birth=None),
    ]
    matches_df = find_fuzzy_matches(records(spark, GUEST, rows))
    assert sorted(values(matches_df, "guest_id", "matched_guest_id")) == [
        (3, 1),
        (3, 2),
    ]


def test_more_matching_fields_score_higher(spark):
    guest_overrides = [
        HOME_ADDRESS,
        HOME_ADDRESS,
        {"city": "Aton"},
        {"first_name": "Mara"},
    ]
    rows = [guest(i, 1980, **overrides) for i, overrides in enumerate(guest_overrides)]
    matches_df = find_fuzzy_matches(records(spark, GUEST, rows)).orderBy("match_score")
    assert values(matches_df, "guest_id", "name_distance", "agrees_on") == [
        (3, 1, "birth_date"),
        (2, 0, "birth_date,city"),
        (1, 0, "birth_date,address,city"),
    ]


def test_conflicting_field_scores_lower_than_null_field(spark):
    rows = [
        guest(i, 1980, gender=gender)
        for i, gender in enumerate(["Female", "Female", None, "Male"])
    ]
    assert values(
        find_fuzzy_matches(records(spark, GUEST, rows)).orderBy("match_score"),
        "guest_id",
    ) == [(3,), (2,), (1,)]


def test_matches_are_distinct_pairs_with_scores_up_to_one(spark, any_exports):
    matches = guests.guest_fuzzy_matches(spark, any_exports).collect()
    assert len({(row.guest_id, row.matched_guest_id) for row in matches}) == len(
        matches
    )
    assert all(
        row.guest_id > row.matched_guest_id and 0 < row.match_score <= 1
        for row in matches
    )


def test_matches_include_duplicates_found_by_birth_date_self_join(
    spark, sample_exports
):
    statement = """
        WITH named AS (
            SELECT guest_id, person_id, date_of_birth, lower(strip_accents(guest_full_name)) AS name
            FROM guests JOIN persons USING (guest_id)
            WHERE date_of_birth > DATE '1901-01-01' AND trim(first_name) <> '' AND trim(last_name) <> ''
        )
        SELECT DISTINCT a.guest_id
        FROM named a JOIN named b USING (date_of_birth)
        WHERE a.guest_id = a.person_id AND a.guest_id > b.guest_id AND damerau_levenshtein(a.name, b.name) <= 1
    """
    with connect(sample_exports) as connection:
        duplicate_guest_ids = {
            guest_id
            for (guest_id,) in connection.sql(with_shared_views(statement)).fetchall()
        }
    matches = guests.guest_fuzzy_matches(spark, sample_exports).collect()
    assert duplicate_guest_ids and duplicate_guest_ids <= {
        row.guest_id for row in matches
    }
    assert max(row.name_distance for row in matches) <= 2
