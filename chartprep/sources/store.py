"""Versioned table storage with atomic overwrites.

Each write goes to a new numbered folder, along with its report and any fitted state, such as a scaler. A small pointer
file, updated last, makes it the current version. Readers therefore never see partial output, and a failed run leaves
the previous version intact.

External tools are not version-aware, so a table can define ``Exports``: files published at fixed paths while their
version is current. They are moved there on commit, and back into the version folder when the version is superseded::

    out/train.csv/   out/val.csv/   out/test.csv/   out/split_report.json        the exports of version 2
    out/splits/_current.json
    out/splits/v00000002/parquet/
    out/splits/v00000001/parquet/   out/splits/v00000001/csv/   out/splits/v00000001/split_report.json

File systems cannot rename multiple paths atomically. Instead, all old exports are unpublished before the pointer
changes (report first), and all new ones are published afterwards (report last). The fixed paths therefore never mix
output from two runs, and a report's presence guarantees that its data is complete. If a process is killed during these
renames, ``restore_exports`` or the next run recovers the exports.

Nothing is deleted: ``list_superseded_folders`` returns the folders that a retention policy can remove. Concurrent
writers to the same table are not supported.
"""

import posixpath
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartprep.functions.names import quoted
from chartprep.session import session_settings
from chartprep.sources import files
from chartprep.sources.csv import read_csv, read_external_csv, write_csv

# Supported storage formats, in order of read preference.
FORMATS = ("parquet", "json", "csv")

# Default stage output formats: Parquet for the next stage, and CSV for users and external tools.
STAGE_FORMATS = ("parquet", "csv")

_MANIFEST = "_manifest.json"
_MANIFEST_FIELDS = (
    "formats",
    "part_column",
    "parts",
    "quote_all",
    "exports",
    "base",
    "details",
)
_CURRENT_VERSION_FILE = "_current.json"
_VERSION_DIGITS = 8
_MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_PARQUET_CODEC_KEY = "spark.sql.parquet.compression.codec"

# Callback that saves fitted state to a folder.
type SaveState = Callable[[SparkSession, str], None]


class PartitionSpec(NamedTuple):
    """Partitions the output by ``column``. Partitions for the ``expected`` values are created even when empty."""

    column: str
    expected: Sequence[str]


@dataclass(frozen=True)
class Exports:
    """Outputs published at fixed paths while a version is current.

    Each of the ``formats`` is published next to the table: ``<part>.<format>`` for each expected partition, or
    ``<table>.<format>`` for an unpartitioned table. ``files`` maps files in the version folder to their export paths,
    with the main report last.
    """

    formats: Sequence[str] = ()
    files: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def into(cls, folder: str, *names: str, formats: Sequence[str] = ()) -> "Exports":
        """Create exports that publish the given files to ``folder`` under their base names."""
        return cls(
            formats, {name: f"{folder}/{posixpath.basename(name)}" for name in names}
        )


NO_EXPORTS = Exports()


@dataclass(frozen=True)
class TableVersion:
    """A single version of a table. ``details`` holds arbitrary metadata supplied by the writer.

    ``exports`` maps entries in the version folder to their export paths, which are relative to the table so that an
    output folder can be copied. ``away`` lists the entries that are currently published. A version with a ``base`` is
    a patch: it stores rows for a subset of keys and reads the rest from the base version.
    """

    table: str
    name: str
    schema: StructType
    formats: Sequence[str] = ()
    part_column: str | None = None
    parts: Sequence[str] = ()
    quote_all: bool = True
    exports: Mapping[str, str] = field(default_factory=dict)
    away: Sequence[str] = ()
    base: str | None = None
    details: Mapping = field(default_factory=dict)

    @property
    def number(self) -> int:
        """The version number, starting at 1. Aborted writes also consume a number."""
        return int(self.name[1:])

    @property
    def origin(self) -> str:
        """The name of the version written by the last full run. Later versions are incremental updates to it."""
        return self.details.get("origin", self.name)

    @property
    def root(self) -> str:
        """The version folder, which holds the data and any saved state."""
        return f"{self.table}/{self.name}"

    @property
    def patched_keys(self) -> str:
        """The path to the Parquet folder of keys whose rows this patch replaces."""
        return f"{self.root}/keys"

    def fixed_path(self, entry: str) -> str:
        """Return the path where an exported entry is published while this version is current."""
        return files.joined(self.table, self.exports[entry])

    def locate(self, entry: str) -> str:
        """Return an entry's export path if it is published, otherwise its path in the version folder."""
        return self.fixed_path(entry) if entry in self.away else f"{self.root}/{entry}"

    def entry(self, file_format: str | None = None, part: str | None = None) -> str:
        """Return the data path for a format or one of its partitions, relative to the version folder."""
        file_format = file_format or self.formats[0]
        return (
            file_format if part is None else f"{file_format}/{self.part_column}={part}"
        )

    def folder(self, file_format: str | None = None, part: str | None = None) -> str:
        """Return the current data path for a format or one of its partitions."""
        return self.locate(self.entry(file_format, part))

    def read(self, spark: SparkSession) -> DataFrame:
        """Read this version with its stored schema. A DataFrame backed by exports is valid until they are replaced."""
        df = self.own_rows(spark)
        if self.base is None:
            return df
        keys_df = spark.read.parquet(files.literal(self.patched_keys))
        return df.unionByName(
            replace(self, name=self.base)
            .own_rows(spark)
            .join(keys_df, keys_df.columns, "left_anti")
        )

    def own_rows(self, spark: SparkSession) -> DataFrame:
        """Read only this version's data files, excluding rows from its base version."""
        if not self.formats:
            return spark.createDataFrame([], self.schema)
        df = self._scan(spark, self.folder(), self.schema)
        if self.part_column is None:
            return df
        data_schema = StructType(
            [column for column in self.schema if column.name != self.part_column]
        )
        for part in self.parts:
            if self.entry(part=part) in self.away:
                exported_df = self._scan(spark, self.folder(part=part), data_schema)
                df = df.unionByName(
                    exported_df.withColumn(self.part_column, F.lit(part))
                )
        # Spark puts the partition column last and reads an empty partition value as null.
        return df.fillna({self.part_column: ""}).selectExpr(
            *map(quoted, self.schema.names)
        )

    def _scan(self, spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
        if self.formats[0] == "csv":
            return read_csv(spark, files.literal(folder), schema)
        return (
            spark.read.schema(schema)
            .format(self.formats[0])
            .load(files.literal(folder))
        )


def _iter_version_names(spark: SparkSession, table: str) -> Iterator[str]:
    """Iterate over version folder names, newest first, including incomplete writes."""
    return files.iter_entries_descending(spark, table, "v" + "[0-9]" * _VERSION_DIGITS)


def _name(number: int) -> str:
    return f"v{number:0{_VERSION_DIGITS}d}"


def _load_completed_version(
    spark: SparkSession, table: str, name: str
) -> TableVersion | None:
    manifest = files.read_marker(spark, f"{table}/{name}/{_MANIFEST}")
    if not manifest:
        return None
    fields = [
        {"name": column, "type": data_type}
        for column, data_type in manifest.pop("columns").items()
    ]
    published = [
        entry
        for entry in manifest.get("exports", ())
        if not files.exists(spark, f"{table}/{name}/{entry}")
    ]
    return TableVersion(
        table, name, StructType.fromJson({"fields": fields}), away=published, **manifest
    )


def iter_completed_versions(spark: SparkSession, table: str) -> Iterator[TableVersion]:
    """Iterate over completed versions, newest first."""
    return filter(
        None,
        (
            _load_completed_version(spark, table, name)
            for name in _iter_version_names(spark, table)
        ),
    )


def get_current_version(spark: SparkSession, table: str) -> TableVersion | None:
    """The version that ``_current.json`` names, if any. Only if that file is lost or cut off are folders listed."""
    pointer = files.read_marker(spark, f"{table}/{_CURRENT_VERSION_FILE}")
    version = (
        _load_completed_version(spark, table, _name(pointer["version"]))
        if pointer
        else None
    )
    return version or next(iter_completed_versions(spark, table), None)


def require_version(
    spark: SparkSession, table: str, number: int | None = None
) -> TableVersion:
    """Return the requested version (the current one by default), or raise ``FileNotFoundError``."""
    version = (
        get_current_version(spark, table)
        if number is None
        else _load_completed_version(spark, table, _name(number))
    )
    if version is None:
        raise FileNotFoundError(
            f"no finished {'table' if number is None else f'version {number}'} at {table}"
        )
    return version


def _is_data_entry(entry: str) -> bool:
    return entry.partition("/")[0] in FORMATS


def allocate_next_version(spark: SparkSession, like: TableVersion) -> TableVersion:
    """Return a version with the same layout as ``like`` and the next unused name.

    First republishes any exports that an interrupted run left in the current version's folder. Raises
    ``FileExistsError`` if an output path already contains unrelated data.
    """
    table = like.table
    previous = get_current_version(spark, like.table)
    if not previous and files.holds(spark, table, "*.{parquet,json,csv}"):
        raise FileExistsError(
            f"{table} holds other data; a stored table needs a folder of its own"
        )
    managed_paths = (
        list(map(previous.fixed_path, _publish_exports(spark, previous).away))
        if previous
        else []
    )
    for path in map(like.fixed_path, filter(_is_data_entry, like.exports)):
        if path not in managed_paths and files.exists(spark, path):
            raise FileExistsError(
                f"{path} does not come from {table}; choose another output folder"
            )
    names = map(_name, count(previous.number + 1 if previous else 1))
    return replace(
        like,
        name=next(name for name in names if not files.exists(spark, f"{table}/{name}")),
        away=(),
    )


def _with_exports(
    spark: SparkSession, version: TableVersion, exports: Exports
) -> TableVersion:
    file_stems = {part: part for part in version.parts} or {
        None: posixpath.basename(version.table)
    }
    data_exports = {
        version.entry(file_format, part): f"../{stem}.{file_format}"
        for file_format in version.formats
        for part, stem in file_stems.items()
        if file_format in exports.formats
    }
    file_exports = {
        entry: files.get_relative_path(spark, path, version.table)
        for entry, path in exports.files.items()
    }
    return replace(version, exports=data_exports | file_exports)


def _write_files(
    df: DataFrame, path: str, file_format: str, quote_all: bool, partition_by: list[str]
) -> None:
    if file_format == "csv":
        write_csv(df, path, quote_all, partition_by)
    elif file_format == "parquet":
        # Zstandard halves the size of notes compared with Spark's default codec. A session setting takes precedence.
        codec = df.sparkSession.conf.get(_PARQUET_CODEC_KEY, "zstd")
        df.write.option("compression", codec).partitionBy(partition_by).parquet(path)
    else:
        df.write.format(file_format).option("ignoreNullFields", False).partitionBy(
            partition_by
        ).save(path)


def _get_concurrent_writer_settings(
    spark: SparkSession, parts: Sequence[str]
) -> dict[str, str]:
    """Return settings that give each task one writer per output partition, avoiding a sort that spills note text."""
    return (
        {_MAX_FILE_WRITERS_KEY: str(len(parts) + 1)}
        if parts and int(spark.conf.get(_MAX_FILE_WRITERS_KEY)) <= len(parts)
        else {}
    )


def write_rows(df: DataFrame, version: TableVersion) -> TableVersion:
    """Write a new version's data files. ``df`` is computed once; other formats are converted from the first."""
    spark = df.sparkSession
    partition_columns = [version.part_column] if version.part_column else []
    for file_format in version.formats:
        output_df = df if file_format == version.formats[0] else version.own_rows(spark)
        with session_settings(
            spark, _get_concurrent_writer_settings(spark, version.parts)
        ):
            _write_files(
                output_df,
                version.folder(file_format),
                file_format,
                version.quote_all,
                partition_columns,
            )
        for folder in (version.folder(file_format, part) for part in version.parts):
            if not files.exists(spark, folder):
                empty_df = version.own_rows(spark).drop(version.part_column).limit(0)
                _write_files(empty_df, folder, file_format, version.quote_all, [])
    return version


def stage_table(
    df: DataFrame,
    table: str,
    formats: Sequence[str] = ("parquet",),
    parts: PartitionSpec | None = None,
    quote_all: bool = True,
    details: Mapping | None = None,
    exports: Exports = NO_EXPORTS,
) -> TableVersion:
    """Stage ``df`` as the table's next version. Its data and saved state are invisible to readers until ``commit``."""
    if not formats or set(formats) - set(FORMATS):
        raise ValueError(f"formats must be among {FORMATS}, got {formats}")
    spark = df.sparkSession
    ordered_formats = [file_format for file_format in FORMATS if file_format in formats]
    layout = TableVersion(
        table,
        "",
        df.schema,
        ordered_formats,
        *(parts or ()),
        quote_all=quote_all,
        details=dict(details or {}),
    )
    return write_rows(
        df, allocate_next_version(spark, _with_exports(spark, layout, exports))
    )


def stage_empty_version(
    spark: SparkSession, table: str, exports: Exports = NO_EXPORTS
) -> TableVersion:
    """Stage a version with no data files, to truncate a table or atomically replace its saved state."""
    previous = get_current_version(spark, table)
    layout = TableVersion(table, "", previous.schema if previous else StructType())
    return allocate_next_version(spark, _with_exports(spark, layout, exports))


def _publish_exports(spark: SparkSession, version: TableVersion) -> TableVersion:
    for entry in version.exports:
        if entry not in version.away:
            rename = files.move if _is_data_entry(entry) else files.replace_file
            rename(spark, version.locate(entry), version.fixed_path(entry))
    return replace(version, away=list(version.exports))


def _unpublish_exports(
    spark: SparkSession, version: TableVersion, successor: TableVersion
) -> None:
    """Move exports back into the version folder. Reports stay published if the successor exports to other paths."""
    for entry in reversed(version.away):
        is_stale = (
            _is_data_entry(entry)
            or not successor.exports
            or version.exports[entry] in successor.exports.values()
        )
        if is_stale and files.exists(spark, version.fixed_path(entry)):
            files.move(spark, version.fixed_path(entry), f"{version.root}/{entry}")


def restore_exports(spark: SparkSession, table: str) -> None:
    """Republish the current version's exports after an interrupted commit."""
    if version := get_current_version(spark, table):
        _publish_exports(spark, version)


def commit(spark: SparkSession, version: TableVersion) -> TableVersion:
    """Make a staged version current, including any state saved in its folder, and publish its exports."""
    previous = get_current_version(spark, version.table)
    column_types = {
        column.name: column.dataType.jsonValue() for column in version.schema
    }
    manifest = {name: getattr(version, name) for name in _MANIFEST_FIELDS}
    files.write_json(
        spark, f"{version.root}/{_MANIFEST}", {"columns": column_types, **manifest}
    )
    layout = {
        name: manifest[name] for name in ("formats", "part_column", "exports", "base")
    }
    try:
        if previous:
            _unpublish_exports(spark, previous, version)
        files.write_json(
            spark,
            f"{version.table}/{_CURRENT_VERSION_FILE}",
            {"version": version.number, "folder": version.name, **layout},
        )
        return _publish_exports(spark, version)
    except BaseException:
        restore_exports(spark, version.table)
        raise


def write_table(
    df: DataFrame,
    table: str,
    formats: Sequence[str] = ("parquet",),
    parts: PartitionSpec | None = None,
    quote_all: bool = True,
    details: Mapping | None = None,
    save_state: SaveState | None = None,
    exports: Exports = NO_EXPORTS,
) -> DataFrame:
    """Stage and commit ``df`` with any state written by ``save_state``, then read back the committed table."""
    spark = df.sparkSession
    version = stage_table(df, table, formats, parts, quote_all, details, exports)
    if save_state:
        save_state(spark, version.root)
    return commit(spark, version).read(spark)


def read_table(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """Read a versioned table or an external CSV or Parquet file or folder. A DataFrame is returned unchanged."""
    if isinstance(source, DataFrame):
        return source
    if version := get_current_version(spark, source):
        if version.details.get("builds_on"):
            raise ValueError(
                f"{source} has deliveries that are not folded in yet; read it through its KeyedTable"
            )
        return version.read(spark)
    if not files.exists(spark, source) or any(_iter_version_names(spark, source)):
        raise FileNotFoundError(f"no finished table at {source}")
    if source.endswith((".csv", ".csv.gz")) or files.holds(
        spark, source, "*.{csv,csv.gz}"
    ):
        return read_external_csv(spark, source)
    return spark.read.parquet(source)


def list_superseded_folders(spark: SparkSession, table: str) -> list[str]:
    """List older version folders, including incomplete writes, that the current version does not depend on."""
    version = get_current_version(spark, table)
    if version is None:
        return []
    referenced = {version.base, *version.details.get("builds_on", ())}
    return [
        f"{table}/{name}"
        for name in _iter_version_names(spark, table)
        if name < version.name and name not in referenced
    ]
