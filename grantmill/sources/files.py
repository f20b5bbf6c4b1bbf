"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark can read."""

import re
from collections.abc import Iterable
from contextlib import closing
from posixpath import basename
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from grantmill.errors import MalformedFileError

_MAX_HEADER_BYTES = 1 << 20


class DataFile(NamedTuple):
    """An input file's full path, size in bytes and modification time."""

    path: str
    size: int
    modified_ms: int


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def has_glob_match(spark: SparkSession, directory: str, pattern: str) -> bool:
    """Return whether any path under ``directory`` matches the relative glob ``pattern``."""
    fs, glob_path = resolve_hadoop_path(spark, f"{escape_glob(directory)}/{pattern}")
    return bool(fs.globStatus(glob_path))


def is_committed(spark: SparkSession, directory: str) -> bool:
    """Return whether ``directory`` has the ``_SUCCESS`` marker of a committed Spark write."""
    return exists(spark, f"{directory}/_SUCCESS")


def has_uncommitted_write(spark: SparkSession, directory: str) -> bool:
    """Return whether a Spark write to ``directory`` is running or was interrupted before commit."""
    return exists(spark, f"{directory}/_temporary")


def list_committed_folders(spark: SparkSession, parent: str) -> list[str]:
    """List the names of the subdirectories of ``parent`` that contain a committed write."""
    fs, glob_path = resolve_hadoop_path(spark, f"{escape_glob(parent)}/*/_SUCCESS")
    return [
        marker.getPath().getParent().getName()
        for marker in fs.globStatus(glob_path) or []
    ]


def list_committed_versions(spark: SparkSession, parent: str) -> list[str]:
    """List the paths of committed versions (``v1``, ``v2``, ...) in ``parent``, oldest first."""
    return [
        f"{parent}/v{version}"
        for version in _parse_version_numbers(list_committed_folders(spark, parent))
    ]


def next_version_path(spark: SparkSession, parent: str) -> str:
    """Return the path for the version after the highest one in ``parent``, committed or not."""
    fs, glob_path = resolve_hadoop_path(spark, f"{escape_glob(parent)}/v*")
    versions = _parse_version_numbers(
        status.getPath().getName() for status in fs.globStatus(glob_path) or []
    )
    return f"{parent}/v{max(versions, default=0) + 1}"


def _parse_version_numbers(names: Iterable[str]) -> list[int]:
    return sorted(int(name[1:]) for name in names if re.fullmatch("v[0-9]+", name))


def list_data_files(spark: SparkSession, path: str) -> list[DataFile]:
    """List the non-empty, non-hidden files at ``path`` (a file or directory), sorted by name."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    files = (
        DataFile(
            status.getPath().toString(), status.getLen(), status.getModificationTime()
        )
        for status in fs.listStatus(hadoop_path)
        if status.isFile()
    )
    return sorted(
        file for file in files if file.size and basename(file.path)[0] not in "_."
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\[\]{}*?\\]", r"\\\g<0>", path)


def first_line(spark: SparkSession, path: str) -> str:
    """Read a UTF-8 file up to its first line feed, inferring compression from the extension."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    codec_factory = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        fs.getConf()
    )
    codec = codec_factory.getCodec(hadoop_path)
    buffer = b""
    raw_stream = fs.open(hadoop_path)
    with closing(
        raw_stream if codec is None else codec.createInputStream(raw_stream)
    ) as stream:
        while b"\n" not in buffer and (chunk := stream.readNBytes(len(buffer) + 1024)):
            buffer += chunk
            if len(buffer) > 2 * _MAX_HEADER_BYTES:
                raise MalformedFileError(f"no line feed ends the header of {path}")
    return buffer.partition(b"\n")[0].decode("utf-8-sig")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file. Raise ``ValueError`` if it is corrupt."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    try:
        with closing(fs.open(hadoop_path)) as stream:
            return stream.readAllBytes().decode()
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() in (
            "ChecksumException",
            "EOFException",
        ):
            raise ValueError(f"{path} does not match its checksum") from error
        raise


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file to exactly ``path``, overwriting any existing file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())
