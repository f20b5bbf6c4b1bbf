"""Read and write TSV/CSV with headers. Quoted fields may contain delimiters, quotes or newlines."""

import csv
import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    dense_rank,
    explode,
    get,
    isnotnull,
    lit,
    when,
)
from pyspark.sql.types import StructField, StructType

from grantmill.errors import MalformedFileError, MissingColumnError, MissingInputError
from grantmill.functions.parsing import ISO_DATE, parse_as
from grantmill.functions.records import split_fields, unquote
from grantmill.operators.totals import union_all
from grantmill.session import run_concurrently
from grantmill.sources.files import DataFile, list_data_files, first_line, escape_glob
from grantmill.sources.scratch import Scratch
from grantmill.sources.splitting import (
    Tally,
    has_oversized_file,
    split_records,
    tally_records,
)

# Cap the file size: output files are not splittable, so each is read back by a single task.
_RECORDS_PER_FILE = 500_000


@dataclass(frozen=True)
class Dialect:
    """Parsing options for delimited files.

    Only empty fields and ``null_tokens`` are read as null, so Namibia's ``NA`` is kept by default.
    Cleaning parses dates using the first matching format in ``date_formats``.
    """

    sep: str
    null_tokens: tuple[str, ...] = ()
    date_formats: tuple[str, ...] = (ISO_DATE,)


TSV = Dialect("\t")
CSV = Dialect(",")


class Delivery(NamedTuple):
    """All records from a set of input files, with total and malformed record counts.

    The data columns are preceded by ``line_no`` (record number, ordered by file name and then row),
    ``file``, ``start_line`` (line number within that file) and ``raw_text``. ``raw_text`` is only
    set for malformed records, whose data columns are all null.
    """

    records: DataFrame
    size: int
    malformed: int

    def sound(self) -> DataFrame:
        """Return ``line_no`` and the data columns of the well-formed records."""
        return self.records.filter("raw_text IS NULL").drop(
            "file", "start_line", "raw_text"
        )

    def broken(self) -> DataFrame:
        """Return the source location and raw text of the malformed records."""
        malformed_df = self.records.select(
            "line_no", "file", "start_line", "raw_text"
        ).dropna()
        return malformed_df if self.malformed else malformed_df.limit(0)


def write_delimited(
    df: DataFrame,
    path: str,
    dialect: Dialect = CSV,
    replace: bool = False,
    compression: str | None = None,
) -> int:
    """Write delimited files with headers and return the row count. Overwrite if ``replace``."""
    observation = Observation()
    observed_df = df.observe(observation, count("*").alias("rows"))
    observed_df.write.option("maxRecordsPerFile", _RECORDS_PER_FILE).csv(
        path,
        mode="overwrite" if replace else "errorifexists",
        compression=compression,
        sep=dialect.sep,
        header=True,
        escape='"',
        lineSep="\n",
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return observation.get["rows"]


def read_delimited_output(
    spark: SparkSession, path: str, schema: StructType, dialect: Dialect = CSV
) -> DataFrame:
    """Read the output of ``write_delimited``, given the schema it was written with."""
    raw_df = spark.read.csv(
        escape_glob(path),
        schema=", ".join(f"{name} string" for name in schema.names),
        sep=dialect.sep,
        header=True,
        multiLine=True,
        lineSep="\n",
        escape='"',
        charToEscapeQuoteEscaping='"',
    )
    return raw_df.select(
        *(_parse_field(col(field.name), field, dialect) for field in schema)
    )


def read_delimited(
    scratch: Scratch,
    path: str,
    schema: StructType,
    dialect: Dialect = CSV,
    once: bool = False,
) -> DataFrame:
    """Like ``read_with_line_numbers``, but return only the columns in ``schema``."""
    return read_with_line_numbers(scratch, path, schema, dialect, once).select(
        *schema.names
    )


def read_with_line_numbers(
    scratch: Scratch,
    path: str,
    schema: StructType,
    dialect: Dialect = TSV,
    once: bool = False,
) -> DataFrame:
    """Read all records with their ``line_no``. Raise if any are malformed, reporting the first."""
    delivery = read_delivery(scratch, path, schema, dialect, once)
    if delivery.malformed:
        first_malformed = delivery.broken().orderBy("line_no").first()
        raise MalformedFileError(
            f"{path} has {delivery.malformed} record(s) with broken quoting;"
            f" the first is on line {first_malformed.start_line} of {first_malformed.file}"
        )
    return delivery.sound()


def read_delivery(
    scratch: Scratch,
    path: str,
    schema: StructType,
    dialect: Dialect = TSV,
    once: bool = False,
) -> Delivery:
    """Read a file or directory of files, matching the schema's columns by header name.

    Values that cannot be parsed as their type become null. If the schema includes ``line_no``, it
    is read from the files that have that column. The result is valid while ``scratch`` is open.

    Parsed records are materialized in ``scratch``. Callers that make a single pass can set ``once``
    to skip this where it has no benefit; the input files must then not change until that pass ends.
    """
    data_columns = [name for name in schema.names if name != "line_no"]
    files = list_data_files(scratch.spark, path)
    if not files:
        raise MissingInputError(f"no delimited files at {path}")
    groups, tallies = (
        _group_files_by_header(scratch.spark, files, dialect.sep, data_columns),
        [],
    )
    records_df = union_all(
        _parse_records(scratch, group_files, header, schema, dialect, tallies.append)
        for header, group_files in groups.items()
    )
    if len(tallies) < len(groups):
        records_df = scratch.save_compact(records_df)
        tallies = [tally_records(scratch, records_df, malformed=isnotnull("raw_text"))]
    elif (
        not once
        or _sum_counts(tallies, "malformed")
        or has_oversized_file(scratch.spark, files)
    ):
        # Extracting malformed records takes a second pass. Materializing also lets multiple tasks
        # process the contents of a large compressed file.
        records_df = scratch.save_compact(records_df)
    numbered_df = (
        records_df.join(
            _compute_split_offsets(union_all(tally.pieces for tally in tallies)),
            ["file", "piece"],
        )
        .withColumn("start_line", _start_line(records_df))
        .filter("row + file_offset > 1")
        .selectExpr(
            "coalesce(line_no, row + offset) AS line_no",
            "file_name AS file",
            "start_line",
            "raw_text",
            *data_columns,
        )
    )
    return Delivery(
        numbered_df,
        _sum_counts(tallies, "records") - len(files),
        _sum_counts(tallies, "malformed"),
    )


def _sum_counts(tallies: Sequence[Tally], metric: str) -> int:
    return sum(tally.totals[metric] for tally in tallies)


def _parse_records(
    scratch: Scratch,
    files: Sequence[DataFile],
    header: Sequence[str],
    schema: StructType,
    dialect: Dialect,
    on_tally: Callable[[Tally], None],
) -> DataFrame:
    text = col("text")
    is_malformed = col("malformed")
    fields = when(~is_malformed, split_fields(text, dialect.sep))
    records_df = split_records(scratch, files, dialect.sep, on_tally).withColumns(
        {
            # Explode stops the optimizer from inlining the split into every downstream filter.
            "fields": explode(array(fields)),
            "raw_text": when(is_malformed, text),
            "line_no": lit(None).cast("long"),
        }
    )
    present_fields = [field for field in schema if field.name in header]
    raw_columns = {
        field.name: unquote(get("fields", header.index(field.name)))
        for field in present_fields
    }
    typed_columns = {
        field.name: _parse_field(col(field.name), field, dialect)
        for field in present_fields
    }
    return (
        records_df.drop("text", "malformed")
        .withColumns(raw_columns)
        .withColumns(typed_columns)
        .drop("fields")
    )


def _compute_split_offsets(splits_df: DataFrame) -> DataFrame:
    """Compute each split's row offset within its file, and its global offset excluding headers.

    The windows run over one row per split, so they never sort the records themselves.
    """
    return (
        splits_df.coalesce(1)
        .withColumn("file_name", F.expr("url_decode(replace(file, '+', '%2B'))"))
        .select(
            "file",
            "piece",
            "file_name",
            _count_preceding_records(
                Window.partitionBy("file_name").orderBy("piece")
            ).alias("file_offset"),
            (
                _count_preceding_records(Window.orderBy("file_name", "piece"))
                - dense_rank().over(Window.orderBy("file_name"))
            ).alias("offset"),
        )
    )


def _start_line(records_df: DataFrame) -> Column:
    """Derive each record's starting line in its file from the columns ``split_records`` added."""
    end_line = F.sum("lines").over(Window.partitionBy("file", "piece").orderBy("row"))
    candidates = {"start_line": col("start_line"), "lines": end_line - col("lines") + 1}
    available = [
        expr for column, expr in candidates.items() if column in records_df.columns
    ]
    return coalesce(*available, F.expr("row + file_offset"))


def _count_preceding_records(window: WindowSpec) -> Column:
    return F.sum("records").over(window) - col("last_row")


def _group_files_by_header(
    spark: SparkSession,
    files: Sequence[DataFile],
    sep: str,
    required_columns: Sequence[str],
) -> dict[tuple[str, ...], list[DataFile]]:
    """Group files by header. Part files of a Spark write share a header, so only one is opened."""
    files_by_write = defaultdict(list)
    files_by_header = defaultdict(list)
    for file in files:
        files_by_write[
            re.sub(r"part-\d+-([0-9a-f-]{36})[^/]*$", r"\1", file.path)
        ].append(file)
    header_lines = run_concurrently(
        spark,
        lambda key: first_line(spark, files_by_write[key][0].path),
        files_by_write,
    )
    for part_files, line in zip(
        files_by_write.values(), header_lines.values(), strict=True
    ):
        try:
            header = tuple(next(csv.reader([line], delimiter=sep, strict=True)))
        except csv.Error as error:
            raise MalformedFileError(
                f"the header of {part_files[0].path} is broken: {error}"
            ) from error
        if missing := [name for name in required_columns if name not in header]:
            raise MissingColumnError(
                f"the header of {part_files[0].path} lacks {', '.join(missing)}"
            )
        files_by_header[header] += part_files
    return files_by_header


def _parse_field(text: Column, field: StructField, dialect: Dialect) -> Column:
    if dialect.null_tokens:
        text = when(~text.isin(*dialect.null_tokens), text)
    return parse_as(text, field.dataType).alias(field.name)
