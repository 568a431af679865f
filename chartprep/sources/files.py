"""Helpers for folders and small JSON files. Paths are resolved using the session's Hadoop configuration."""

import json
import math
import posixpath
import re
import uuid
from collections.abc import Callable, Iterator
from typing import Any

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession


def _get_hadoop_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _resolve(spark: SparkSession, path: str):
    hadoop_path = _get_hadoop_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _is_local(fs) -> bool:
    return fs.getUri().getScheme() == "file"


def _resolve_small_file(spark: SparkSession, path: str):
    """Resolve a path, bypassing local checksum files, since a file and its checksum cannot be replaced atomically."""
    fs, hadoop_path = _resolve(spark, path)
    if is_instance_of(
        spark.sparkContext._gateway, fs, "org.apache.hadoop.fs.ChecksumFileSystem"
    ):
        return fs.getRawFileSystem(), hadoop_path
    return fs, hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, so it resolves consistently across machines and libraries."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def get_relative_path(spark: SparkSession, path: str, folder: str) -> str:
    """Return ``path`` relative to ``folder``. Raises ``ValueError`` if they are on different file systems."""
    resolved = (_resolve(spark, raw_path) for raw_path in (path, folder))
    target_uri, base_uri = (
        fs.makeQualified(hadoop_path).toUri() for fs, hadoop_path in resolved
    )
    if (target_uri.getScheme(), target_uri.getAuthority()) != (
        base_uri.getScheme(),
        base_uri.getAuthority(),
    ):
        raise ValueError(f"{path} and {folder} must be on the same file system")
    return posixpath.relpath(target_uri.getPath(), base_uri.getPath())


def joined(folder: str, relative_path: str) -> str:
    """Resolve a path returned by ``get_relative_path`` against ``folder``."""
    uri_prefix, folder_path = re.fullmatch(
        r"(\w[\w+.-]*:(?://[^/]*)?)?(.*)", folder, re.DOTALL
    ).groups("")
    return uri_prefix + posixpath.normpath(f"{folder_path}/{relative_path}")


def literal(path: str) -> str:
    """Escape glob characters in a path. Spark's readers treat paths as glob patterns, whereas its writers do not."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _glob(spark: SparkSession, folder: str, pattern: str):
    fs, hadoop_path = _resolve(spark, f"{literal(folder)}/{pattern}")
    return fs.globStatus(hadoop_path) or []


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.isFile(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def holds(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether any entry in the folder matches the glob pattern."""
    return len(_glob(spark, folder, pattern)) > 0


def iter_entries_descending(
    spark: SparkSession, folder: str, pattern: str
) -> Iterator[str]:
    """Yield entry names matching the glob pattern in descending order, or nothing if the folder is missing.

    Names are fetched lazily, so getting the first is fast even with thousands of entries.
    """
    matches = _glob(spark, folder, pattern)
    return (
        matches[index].getPath().getName() for index in reversed(range(len(matches)))
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder and its parents."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, parent: str, name: str) -> str:
    """Create a folder in ``parent`` that is deleted when the application exits. It must not already exist."""
    path = f"{parent.rstrip('/')}/{name}"
    fs, hadoop_path = _resolve(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def release_temporary_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this application created with ``make_temporary_folder``. No-op for any other path."""
    fs, hadoop_path = _resolve(spark, path)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. The target must not already exist."""
    (fs, source_path), (_, target_path) = _resolve(spark, source), _resolve(
        spark, target
    )
    if fs.exists(target_path):
        raise FileExistsError(f"could not move {source} to {target}, which exists")
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Move a fully written file to ``target``, overwriting it. Atomic on local file systems and HDFS."""
    (fs, source_path), (_, target_path) = _resolve_small_file(spark, source), _resolve(
        spark, target
    )
    if fs.isDirectory(target_path):
        raise IsADirectoryError(target)
    fs.mkdirs(target_path.getParent())
    if _is_local(fs) or not fs.exists(target_path):
        if not fs.rename(source_path, target_path):
            raise OSError(f"could not move {source} to {target}")
        return
    rename_enum = _get_hadoop_class(spark, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    _get_hadoop_class(spark, "FileUtil").rename(fs, source_path, target_path, options)


def _stringify_non_finite(value: Any) -> Any:
    if isinstance(value, dict):
        return {key: _stringify_non_finite(item) for key, item in value.items()}
    if isinstance(value, list | tuple):
        return [_stringify_non_finite(item) for item in value]
    return (
        str(value) if isinstance(value, float) and not math.isfinite(value) else value
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file to a temporary sibling path and then rename it, so readers never see a partial write."""
    folder, name = posixpath.split(path)
    temp_path = posixpath.join(folder, f".{name}.{uuid.uuid4().hex}")
    fs, hadoop_path = _resolve_small_file(spark, temp_path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    replace_file(spark, temp_path, path)


def serialize_json(document: Any, default: Callable[[Any], Any] | None = None) -> str:
    """Serialize a document. JSON does not support NaN or infinity, so these become strings that ``float`` can parse."""
    return json.dumps(_stringify_non_finite(document), indent=2, default=default)


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a document, such as a report or fitted state, as JSON."""
    write_bytes(spark, path, f"{serialize_json(document)}\n".encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a document written by ``write_json``."""
    fs, hadoop_path = _resolve_small_file(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"no file at {path}")
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> dict | None:
    """Read a JSON completion marker, or return None if it is missing or corrupt."""
    try:
        return read_json(spark, path)
    except (FileNotFoundError, json.JSONDecodeError):
        return None
