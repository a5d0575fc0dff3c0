"""Spark column expressions that validate identifier checksums to rule out false positives."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    conv,
    left,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    substr,
    transform,
    translate,
    when,
)


def extract_digits(text: Column) -> Column:
    """Remove all characters except ASCII digits."""
    return regexp_replace(text, "[^0-9]+", "")


def passes_luhn(digits: Column) -> Column:
    """Validate the Luhn checksum of payment cards, doubling every second digit from the right."""

    def weight_digit(digit: Column, position: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(position % 2 == 1, doubled).otherwise(digit).cast("int")

    weighted_digits = transform(_split_chars(reverse(digits)), weight_digit)
    return aggregate(weighted_digits, lit(0), lambda acc, x: acc + x) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Validate the ISO 7064 MOD 97-10 checksum of an IBAN without whitespace.

    The first four characters are moved to the end, and letters map to values starting at 10.
    """

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    rearranged = concat(substr(iban, lit(5)), left(iban, lit(4)))
    return aggregate(_split_chars(rearranged), lit(0), update_remainder) == 1


def passes_mod_11(number: Column) -> Column:
    """Validate the ISO 7064 MOD 11-2 checksum of Chinese resident ID cards, where X means 10."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        return (remainder * 2 + coalesce(character.try_cast("int"), lit(10))) % 11

    return aggregate(_split_chars(number), lit(0), update_remainder) == 1


def _split_chars(text: Column) -> Column:
    return regexp_extract_all(text, lit("."), 0)
