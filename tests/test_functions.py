"""Unit tests for column expressions, using synthetic edge cases."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from grantmill.functions import numbers, text
from grantmill.functions.parsing import parse_date, parse_integer, recover_date
from grantmill.functions.technology import technology_area
from grantmill.sources.grant_lines import parse_grant_lines
from tests.feeds import ALPHA, BAD_DATES, NBSP


def assert_function_cases(spark, function, cases, dtype="string"):
    """Check ``function`` against ``cases``, which maps a value or argument tuple to its result."""
    rows = [case if isinstance(case, tuple) else (case,) for case in cases]
    df = spark.createDataFrame(
        rows, ", ".join(f"c{i} {dtype}" for i in range(len(rows[0])))
    )
    results = df.select(function(*map(col, df.columns))).collect()
    assert dict(zip(cases, (row[0] for row in results), strict=True)) == cases


def test_parse_date_accepts_only_valid_iso_dates(spark):
    valid = {
        day: date.fromisoformat(day)
        for day in ["2020-02-29", "0001-01-01", "1582-10-10"]
    }
    assert_function_cases(
        spark,
        parse_date,
        {**valid, **dict.fromkeys([*BAD_DATES, "1900-02-29", "", None])},
    )


def test_recover_date_uses_first_format_yielding_valid_date(spark):
    formats = ["MM.dd.yyyy", "dd.MM.yyyy"]
    cases = {
        "02.01.2020": ("2020-02-01", formats[0]),
        "13.01.2020": ("2020-01-13", formats[1]),
    }
    invalid = ["2020-01-02", "02x01x2020", "2.1.2020", "30.02.2020", "01.01.0000", None]
    assert_function_cases(
        spark, lambda c: recover_date(c, formats), {**cases, **dict.fromkeys(invalid)}
    )
    with pytest.raises(ValueError, match="dd MMM yyyy"):
        recover_date(lit(""), ["dd MMM yyyy"])


def test_parse_integer_accepts_zero_decimals_and_rejects_overflow(spark):
    valid = {"12": 12, "12.00": 12, "-0": 0, "0" * 20 + "7": 7, "-2147483648": -(2**31)}
    invalid = [
        "2147483648",
        "2.5",
        "12.",
        "+1",
        " 1",
        "1\n",
        "1e3",
        "n/a",
        "１２",
        "",
        None,
    ]
    assert_function_cases(spark, parse_integer, {**valid, **dict.fromkeys(invalid)})


def test_full_name_strips_only_leading_and_trailing_whitespace(spark):
    cases = {
        ("Ada", None): "Ada",
        (None, None): None,
        (" \t", NBSP): None,
        (f"{NBSP}Ada ", " Quill\N{IDEOGRAPHIC SPACE}\n"): "Ada   Quill",
    }
    assert_function_cases(spark, text.full_name, cases)


def test_company_name_prefers_unmodified_organization_name(spark):
    cases = {
        (" Acme ", "A", "B"): " Acme ",
        ("", "A", "B"): "A B",
        (None, None, " "): None,
    }
    assert_function_cases(spark, text.company_name, cases)


def test_name_key_keeps_letters_digits_and_accents(spark):
    assert_function_cases(
        spark,
        text.name_key,
        {"ÁCME-2, Inc.": "ácme2inc", "...": None, "x²": "x", None: None},
    )


def test_terms_extracts_lowercase_alphabetic_tokens(spark):
    cases = {
        f"Gear-pump 5µm, {ALPHA}x GEAR": ["gear", "pump", "µm", f"{ALPHA}x", "gear"],
        "İZ": ["İZ".lower()],
        "42": [],
        None: [],
    }
    assert_function_cases(spark, text.terms, cases)


def test_labels_are_truncated_and_padded_by_code_points(spark):
    assert_function_cases(
        spark, lambda c: text.short_label(c, 2), {ALPHA * 3: ALPHA * 2, "": "Unknown"}
    )
    assert_function_cases(
        spark, lambda c: text.pad_right(c, 3), {ALPHA: f"{ALPHA}  ", "long": "long"}
    )


def test_technology_area_requires_exact_match(spark):
    assert_function_cases(
        spark,
        technology_area,
        {"G": "Physics", "g": "Other", "G ": "Other", "Z": "Other"},
    )


def test_rounding_matches_numpy(spark):
    ratios = [
        recent / baseline for recent in range(50, 250) for baseline in (8, 24, 40, 200)
    ]
    cases = {ratio: float(np.round(ratio, 2)) for ratio in ratios}
    assert_function_cases(spark, lambda c: numbers.round_places(c, 2), cases, "double")


def test_one_decimal_matches_python_formatting(spark):
    values = [hundredths / 100 for hundredths in range(400)] + [24632.25]
    assert_function_cases(
        spark,
        numbers.one_decimal,
        {value: f"{value:.1f}" for value in values},
        "double",
    )


def test_floored_ratio_treats_zero_or_null_denominator_as_one(spark):
    assert_function_cases(
        spark, numbers.floored_ratio, {(6, 0): 6.0, (6, None): 6.0, (6, 4): 1.5}, "long"
    )


def test_parse_grant_lines_follows_quoting_rules(spark):
    null_fields = (None,) * 6
    long_title = 'x"\t' * 50_000
    cases = {
        "": ("blank", *null_fields),
        "\t": ("ok", *null_fields),
        '"7': ("malformed", *null_fields),
        '"7""': ("malformed", *null_fields),
        '7\t\t\t\t\t\t\t\t"surplus" field': ("malformed", *null_fields),
        '007\t 3/4"\\': ("ok", "007", ' 3/4"\\', None, None, None, None),
        '"7"\t""\t"2020-02-29"\t"a\t""b""\n"\tB2\t"12.0"\t2.5': (
            ("ok", "7", None, date(2020, 2, 29), 'a\t"b"\n', 12, None)
        ),
        '\t\t\t"{}"'.format(long_title.replace('"', '""')): (
            ("ok", None, None, None, long_title, None, None)
        ),
    }
    df = spark.createDataFrame(list(enumerate(cases)), "line_no long, raw_text string")
    assert {
        row.raw_text: tuple(row[1:-1]) for row in parse_grant_lines(df).collect()
    } == cases
