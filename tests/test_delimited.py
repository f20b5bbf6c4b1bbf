"""Tests for delimited file round trips and record ordering, using synthetic edge cases."""

import gzip
import random
from dataclasses import replace
from itertools import product

import pytest

from grantmill.errors import MalformedFileError, MissingColumnError, MissingInputError
from grantmill.schemas import INT, TEXT, columns
from grantmill.sources.delimited import (
    CSV,
    TSV,
    read_delimited,
    read_delivery,
    read_with_line_numbers,
    read_delimited_output,
    write_delimited,
)
from tests.compare import rows_of
from tests.feeds import ALPHA, parse_tsv_sequentially
from tests.traffic import traffic

ID_TEXT_SCHEMA = columns(id=TEXT, text=TEXT)
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.mark.parametrize(("dialect", "block"), [(CSV, "1g"), (TSV, "1g"), (TSV, "9k")])
def test_round_trip_preserves_text(spark, scratch, tmp_path, configure, dialect, block):
    configure({MAX_PARTITION_BYTES_KEY: block})
    characters = f'"\\\t,\n\r #\0\ufeff{ALPHA}'
    texts = [
        "".join(chars)
        for size in (1, 2, 3)
        for chars in product(characters, repeat=size)
    ]
    values = [*texts, "NA", "null", "007", "x" * 200_000, None]
    df = spark.createDataFrame([(value, value) for value in values], ID_TEXT_SCHEMA)
    path = str(tmp_path / "out")
    assert write_delimited(df, path, dialect) == len(values)
    assert rows_of(read_delimited(scratch, path, ID_TEXT_SCHEMA, dialect)) == rows_of(
        df
    )
    assert rows_of(
        read_delimited_output(spark, path, ID_TEXT_SCHEMA, dialect)
    ) == rows_of(df)


def test_columns_are_selected_by_name_and_invalid_values_become_null(scratch, tmp_path):
    path = tmp_path / "feed.tsv"
    path.write_text('n\trow\tid\n2.0\tx\t007\nmany\tx\t3/4" NA\n5\n6\tx\tNA\tsurplus\n')
    schema = columns(id=TEXT, n=INT)
    expected = [(None, 5), ("007", 2), ('3/4" NA', None), ("NA", 6)]
    assert rows_of(read_delimited(scratch, str(path), schema, TSV)) == expected
    na_as_null_df = read_delimited(
        scratch, str(path), schema, replace(TSV, null_tokens=("NA",))
    )
    assert (None, 6) in rows_of(na_as_null_df)


@pytest.mark.parametrize("block", ["1g", "7"])
def test_handles_bom_crlf_and_duplicate_or_unnamed_columns(
    scratch, tmp_path, configure, block
):
    configure({MAX_PARTITION_BYTES_KEY: block})
    path = tmp_path / "feed.tsv"
    content = '"id"\tfile\tfile\t\ttext\r\n1\t\t\t\t"a\nb\r\n"\r\n2\t\t\t\tc\r\n'
    path.write_bytes(content.encode("utf-8-sig"))
    assert rows_of(read_with_line_numbers(scratch, str(path), ID_TEXT_SCHEMA)) == [
        (1, "1", "a\nb\r\n"),
        (2, "2", "c"),
    ]


def test_records_are_numbered_by_file_name_then_row(scratch, tmp_path, configure):
    (tmp_path / "b.tsv").write_text(
        "id\ttext\n" + "".join(f"{n}\tx\n" for n in range(5, 40))
    )
    (tmp_path / "a!.tsv.gz").write_bytes(gzip.compress(b"id\ttext\n3\t\n4\t"))
    (tmp_path / "a [1]+.tsv").write_text('id\ttext\n1\t"two\nlines"\n2\t\n')
    (tmp_path / "c.tsv").write_text("id\ttext\n")
    (tmp_path / "0.tsv").write_text("")
    for split_size in ("1g", "100"):
        configure({MAX_PARTITION_BYTES_KEY: split_size})
        records_df = read_with_line_numbers(scratch, str(tmp_path), ID_TEXT_SCHEMA)
        assert rows_of(records_df, "line_no", "id") == [
            (n, str(n)) for n in range(1, 40)
        ]


def test_column_order_can_differ_between_files(scratch, tmp_path):
    (tmp_path / "a.tsv").write_text("id\ttext\n1\tone\n")
    (tmp_path / "b.tsv").write_text("text\textra\tid\ntwo\tx\t2\n")
    (tmp_path / "c.tsv").write_text("id\ttext\n3\tthree\n")
    records_df = read_with_line_numbers(scratch, str(tmp_path), ID_TEXT_SCHEMA)
    assert rows_of(records_df) == [(1, "1", "one"), (2, "2", "two"), (3, "3", "three")]


def test_errors_identify_missing_files_and_columns(scratch, tmp_path):
    with pytest.raises(MissingInputError, match="absent.tsv"):
        read_delimited(scratch, str(tmp_path / "absent.tsv"), ID_TEXT_SCHEMA, TSV)
    (tmp_path / "a.tsv").write_text("id\ttext\n1\tone\n")
    (tmp_path / "b.tsv").write_text("id\tother\n2\ttwo\n")
    with pytest.raises(MissingColumnError, match="b.tsv lacks text"):
        read_delimited(scratch, str(tmp_path), ID_TEXT_SCHEMA, TSV)


@pytest.mark.parametrize("block_bytes", [61, 700])
def test_records_are_independent_of_split_boundaries(
    scratch, tmp_path, configure, block_bytes
):
    rng = random.Random(block_bytes)

    def generate_value():
        return "".join(rng.choices('"\n\t\rab', k=rng.choice([0, 1, 2, 3, 6]))) or None

    def escape(text):
        # A mid-field quote needs no quoting, so counting quotes cannot locate record boundaries.
        needs_quotes = text and (text[0] == '"' or set(text) & set("\n\t\r"))
        return '"{}"'.format(text.replace('"', '""')) if needs_quotes else text or ""

    records = [(generate_value(), generate_value()) for _ in range(250)]
    records[40:40] = [("many blocks", "line\n" * 60), ("one long line", "x" * 300)]
    path = tmp_path / "feed.tsv"
    path.write_bytes(
        "".join(
            f"{escape(a)}\t{escape(b)}\n" for a, b in [ID_TEXT_SCHEMA.names, *records]
        ).encode()
    )
    configure({MAX_PARTITION_BYTES_KEY: str(block_bytes)})
    numbered_df = read_with_line_numbers(scratch, str(path), ID_TEXT_SCHEMA)
    assert rows_of(numbered_df) == [
        (n, *record) for n, record in enumerate(records, start=1)
    ]


def test_unclosed_quote_is_reported_without_losing_later_records(scratch, tmp_path):
    path = tmp_path / "feed.tsv"
    path.write_text('id\ttext\n1\t"open\n' + "".join(f"{n}\tx\n" for n in range(2, 8)))
    delivery = read_delivery(scratch, str(path), ID_TEXT_SCHEMA)
    assert (delivery.size, delivery.malformed, delivery.sound().count()) == (7, 1, 6)
    assert rows_of(delivery.broken()) == [(1, "feed.tsv", 2, '1\t"open')]
    with pytest.raises(MalformedFileError, match="line 2 of feed.tsv"):
        read_with_line_numbers(scratch, str(path), ID_TEXT_SCHEMA)


@pytest.mark.parametrize("block", ["1g", "53"])
def test_malformed_quoting_matches_sequential_parser(
    scratch, tmp_path, configure, block
):
    chars = random.Random(block).choices('"\n\t\ra\ufeff', [5, 6, 2, 1, 3, 1], k=4000)
    body = "".join(chars) + '\n"\t"' + "no quote\n" * 40
    path = tmp_path / "feed.tsv"
    path.write_bytes(f"id\ttext\n{body}".encode())
    configure({MAX_PARTITION_BYTES_KEY: block})
    records_df = read_delivery(scratch, str(path), ID_TEXT_SCHEMA).records
    actual_df = records_df.selectExpr(
        "line_no", "start_line", "raw_text IS NULL", "id", "text"
    )
    assert rows_of(actual_df) == parse_tsv_sequentially(body)


@pytest.mark.parametrize(
    "content", ["id\ttext\r" * 500_000, 'id\ttext\t"open\n1\tx"\n'], ids="ab"
)
def test_unterminated_header_raises(scratch, tmp_path, content):
    (tmp_path / "feed.tsv").write_bytes(content.encode())
    with pytest.raises(MalformedFileError, match="header of .*feed.tsv"):
        read_with_line_numbers(scratch, str(tmp_path), ID_TEXT_SCHEMA)


def test_intermediate_files_are_much_smaller_than_uncompressed_input(
    spark, scratch, tmp_path
):
    content = 'id\ttext\n0\t"two\nlines"\n' + "".join(
        f"{n}\tsome text\n" for n in range(1, 50_000)
    )
    path = tmp_path / "feed.tsv.gz"
    path.write_bytes(gzip.compress(content.encode()))
    with traffic(spark) as metrics:
        records_df = read_with_line_numbers(scratch, str(path), ID_TEXT_SCHEMA)
    assert records_df.filter("id = string(line_no - 1)").count() == 50_000
    assert 0 < metrics.written < len(content) / 4


@pytest.mark.parametrize("quote", ["", '"'])
def test_rare_multiline_records_do_not_cause_full_shuffle(
    spark, scratch, tmp_path, quote
):
    rng = random.Random(5)
    texts = [rng.randbytes(50).hex() for _ in range(25_000)]
    body = "".join(
        f"{n}\t{quote}{text}{quote}\n" for n, text in enumerate(texts, start=2)
    )
    path = tmp_path / "feed.tsv.gz"
    path.write_bytes(gzip.compress(f'id\ttext\n1\t"two\nlines"\n{body}'.encode()))
    with traffic(spark) as metrics:
        records_df = read_with_line_numbers(scratch, str(path), ID_TEXT_SCHEMA)
    expected = [
        (n, str(n), text) for n, text in enumerate(["two\nlines", *texts], start=1)
    ]
    assert rows_of(records_df) == expected
    assert 0 < metrics.shuffled < len(body) / 100


@pytest.mark.parametrize("block", ["29", "200"])
def test_record_counts_match_sequential_parser(scratch, tmp_path, configure, block):
    body = (
        "".join(random.Random(block).choices('"\n\t\ra', [5, 6, 2, 1, 3], k=700)) + "\n"
    )
    path = tmp_path / "feed.tsv"
    expected = parse_tsv_sequentially(body)
    path.write_bytes(f"id\ttext\n{body}".encode())
    configure({MAX_PARTITION_BYTES_KEY: block})
    delivery = read_delivery(scratch, str(path), ID_TEXT_SCHEMA, once=True)
    assert delivery.size == len(expected)
    assert delivery.malformed == sum(not is_valid for _, _, is_valid, *_ in expected)
    df = delivery.records.selectExpr(
        "line_no", "start_line", "raw_text IS NULL", "id", "text"
    )
    assert rows_of(df) == expected


def test_error_identifies_malformed_line_among_valid_lines(scratch, tmp_path):
    path = tmp_path / "feed.tsv.gz"
    path.write_bytes(gzip.compress(b'id\ttext\n1\t"a"\n2\t"b"c\n3\td\n'))
    with pytest.raises(MalformedFileError, match="has 1 record.*line 3 of feed.tsv.gz"):
        read_with_line_numbers(scratch, str(path), ID_TEXT_SCHEMA, once=True)


def test_line_numbers_are_stable_when_parallelism_changes(scratch, tmp_path, configure):
    path = tmp_path / "feed.tsv"
    path.write_text("id\ttext\n" + "".join(f"{n}\tx\n" for n in range(1, 1000)))
    configure({MAX_PARTITION_BYTES_KEY: "4000", "spark.sql.files.openCostInBytes": "1"})
    records_df = read_with_line_numbers(scratch, str(path), ID_TEXT_SCHEMA, once=True)
    configure({"spark.sql.leafNodeDefaultParallelism": "7"})
    records_df.createOrReplaceTempView("delivered")
    actual_df = scratch.spark.table("delivered")
    assert rows_of(actual_df, "line_no", "id") == [(n, str(n)) for n in range(1, 1000)]


def test_filtering_on_fields_does_not_reparse_records(scratch, tmp_path):
    path = tmp_path / "feed.tsv.gz"
    path.write_bytes(gzip.compress(b"id\ttext\n1\ta\n2\t\n\tb\n"))
    non_null_df = read_with_line_numbers(
        scratch, str(path), ID_TEXT_SCHEMA, once=True
    ).dropna()
    assert rows_of(non_null_df) == [(1, "1", "a")]
    assert (
        non_null_df._jdf.queryExecution().optimizedPlan().toString().count(" split(")
        == 1
    )
