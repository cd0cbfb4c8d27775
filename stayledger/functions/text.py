"""Clean and normalize names, codes and contact details."""

from __future__ import annotations

import re
import string
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"
WHITESPACE_CHARS = " \t\r\n"

# Combining diacritics for Latin, Greek and Cyrillic letters, plus the two kana voicing marks.
_ACCENTS = "[\u0300-\u036f\u3099\u309a]"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing spaces, tabs and line breaks."""
    return F.btrim(text, F.lit(WHITESPACE_CHARS))


def or_unknown(text: Column | str) -> Column:
    """Replace null with 'Unknown'."""
    return F.coalesce(text, F.lit(UNKNOWN))


def null_if_empty(text: Column | str) -> Column:
    """Replace the empty string with null."""
    return F.nullif(text, F.lit(""))


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Trim both names and join them with a space. Return null if either is null."""
    return F.concat(strip(first_name), F.lit(" "), strip(last_name))


def normalize_code(text: Column | str) -> Column:
    """Normalize a manually entered code or address for comparison: trim spaces and lowercase ASCII letters."""
    return F.translate(F.trim(text), string.ascii_uppercase, string.ascii_lowercase)


def extract_digits(text: Column | str) -> Column:
    """Remove all characters except the digits 0-9."""
    return F.regexp_replace(text, "[^0-9]+", "")


def normalize_text(text: Column | str) -> Column:
    """Lowercase ``text``, strip precomposed and combining accents, and keep only letters and digits."""
    unaccented = F.translate(F.lower(text), *_build_accent_table())
    normalized_unicode = F.regexp_replace(
        unaccented, rf"{_ACCENTS}|[^\p{{L}}\p{{M}}\p{{N}}]", ""
    )
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(
        is_ascii, F.regexp_replace(F.lower(text), "[^a-z0-9]+", "")
    ).otherwise(normalized_unicode)


def collapse_repeated_letters(text: Column | str) -> Column:
    """Collapse each run of the same letter into a single letter."""
    return F.regexp_replace(text, r"(\p{L})\1++", "$1")


@cache
def _build_accent_table() -> tuple[str, str]:
    """Return the accented lowercase letters through the kana blocks and their base letters, for ``F.translate``."""
    letters = (chr(code_point) for code_point in range(0xC0, 0x3100))
    bases = {
        letter: re.sub(_ACCENTS, "", unicodedata.normalize("NFD", letter))
        for letter in letters
    }
    table = {
        letter: base
        for letter, base in bases.items()
        if len(base) == 1 and base != letter == letter.lower()
    }
    return "".join(table), "".join(table.values())
