"""Normalization of names and contact details. Values that cannot identify anyone become null."""

import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    length,
    lit,
    lower,
    map_from_arrays,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    transform,
    translate,
    trim,
    try_element_at,
    when,
)

MIN_PHONE_DIGITS = 7
# Entered by staff when the customer does not provide a phone number.
PLACEHOLDER_PHONE = "9990000000100"

# Standard postal abbreviations for street types and unit designators.
ADDRESS_ABBREVIATIONS = {
    "apartment": "apt",
    "avenue": "ave",
    "boulevard": "blvd",
    "court": "ct",
    "drive": "dr",
    "lane": "ln",
    "place": "pl",
    "road": "rd",
    "street": "st",
    "suite": "ste",
}

# Maps each accented Latin letter to its base letter under Unicode NFD decomposition.
_ACCENT_FOLDING_MAP = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xC0, 0x250))
    if letter.islower() and unicodedata.normalize("NFD", letter) != letter
}


def normalize_email(email: Column) -> Column:
    """Trim an email, lowercase its ASCII letters and strip the ``dup_`` duplicate-account prefix."""
    ascii_lowercased = translate(email, string.ascii_uppercase, string.ascii_lowercase)
    lowercased = when(is_ascii(email), lower(email)).otherwise(ascii_lowercased)
    return nullif(regexp_replace(trim(lowercased), "^dup_", ""), lit(""))


def normalize_phone(phone: Column) -> Column:
    """Return a phone number's digits, or null if there are fewer than ``MIN_PHONE_DIGITS``."""
    return regexp_substr(extract_digits(phone), lit(f"[0-9]{{{MIN_PHONE_DIGITS},}}"))


def normalize_personal_phone(phone: Column) -> Column:
    """Apply ``normalize_phone`` and replace the placeholder number with null."""
    return nullif(normalize_phone(phone), lit(PLACEHOLDER_PHONE))


def extract_digits(text: Column) -> Column:
    return regexp_replace(text, "[^0-9]+", "")


def extract_normalized_words(text: Column) -> Column:
    """Tokenize text into lowercase words, removing accents and punctuation."""
    unaccented = translate(
        lower(text), "".join(_ACCENT_FOLDING_MAP), "".join(_ACCENT_FOLDING_MAP.values())
    )
    unaccented = regexp_replace(unaccented, r"[\u0300-\u036f’]", "")
    normalized = replace(
        when(is_ascii(text), lower(text)).otherwise(unaccented), lit("'")
    )
    return regexp_extract_all(normalized, lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def name_words(name: Column) -> Column:
    """Tokenize a name after stripping the ``_dup`` duplicate-account suffix."""
    return extract_normalized_words(regexp_replace(name, r"(?i)(_dup)+\s*\z", ""))


def normalize_address(address: Column) -> Column:
    """Normalize an address, city or postal code, abbreviating street types."""
    abbreviations = map_from_arrays(
        lit(list(ADDRESS_ABBREVIATIONS)), lit(list(ADDRESS_ABBREVIATIONS.values()))
    )
    words = transform(
        extract_normalized_words(address),
        lambda word: coalesce(try_element_at(abbreviations, word), word),
    )
    return nullif(array_join(words, " "), lit(""))


def is_ascii(text: Column) -> Column:
    """Check whether text is pure ASCII, so that most values can skip the slow Unicode handling."""
    return octet_length(text) == length(text)
