"""Strict parsing of raw strings into typed values. Unparseable values become null."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    struct,
    substring,
    substring_index,
    when,
)
from pyspark.sql.types import DataType, DateType, IntegralType, StringType

from grantmill.functions.text import blank_to_null

ISO_DATE = "yyyy-MM-dd"
_DATE_PARTS = ISO_DATE.split("-")


def parse_date(text: Column) -> Column:
    """Parse a valid Gregorian date, year 0001 or later, in strict ``yyyy-MM-dd`` format."""
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def recover_date(text: Column, formats: Sequence[str]) -> Column:
    """Return a struct of the ``iso`` date string and first matching ``format``, or null if none.

    Each format must contain ``yyyy``, ``MM`` and ``dd`` exactly once and no other letters. A format
    matches if the entire string follows its pattern and represents a valid date.
    """

    def try_format(fmt: str) -> Column:
        if sorted(re.findall("yyyy|MM|dd|[A-Za-z]", fmt)) != sorted(_DATE_PARTS):
            raise ValueError(
                f"a date format needs yyyy, MM and dd and no other letters: {fmt!r}"
            )
        pattern = "".join(
            "[0-9]" if char in "yMd" else rf"\x{{{ord(char):x}}}" for char in fmt
        )
        parts = (
            substring(text, fmt.index(part) + 1, len(part)) for part in _DATE_PARTS
        )
        iso = concat_ws("-", *parts)
        is_match = text.rlike(rf"\A{pattern}\z") & parse_date(iso).isNotNull()
        return when(is_match, struct(iso.alias("iso"), lit(fmt).alias("format")))

    return coalesce(*map(try_format, formats))


def parse_integer(text: Column, kind: DataType | str = "int") -> Column:
    """Parse an integer that fits ``kind``. Accepts values like ``12.0`` from spreadsheets."""
    digits = substring_index(text, ".", 1)
    return when(text.rlike(r"\A-?[0-9]+(\.0+)?\z"), digits.try_cast(kind))


def parse_as(text: Column, kind: DataType) -> Column:
    """Convert a field to the type that its schema declares."""
    if isinstance(kind, StringType):
        return blank_to_null(text)
    if isinstance(kind, DateType):
        return parse_date(text)
    if isinstance(kind, IntegralType):
        return parse_integer(text, kind)
    return text.try_cast(kind)
