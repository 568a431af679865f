"""Write JSON reports whose sections can contain any number of rows."""

import json
import posixpath
import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartprep.sources import files
from chartprep.sources.tables import create_small_dataframe


@dataclass(frozen=True)
class JsonObjectRows:
    """A DataFrame-backed JSON object with one member per row, sorted by name. Member names must not be null."""

    rows: DataFrame
    name: str
    value: Column | str


def _to_json_value(value: Column | str) -> Column:
    json_array = F.to_json(F.array(value), {"ignoreNullFields": "false"})
    return F.substr(json_array, F.lit(2), F.length(json_array) - 2)


def _get_last_line_indent(text: str) -> str:
    line = text.rpartition("\n")[2]
    return line[: len(line) - len(line.lstrip())]


def _format_member_lines(
    json_object: JsonObjectRows, section: int, indent: str
) -> DataFrame:
    name = F.col(json_object.name).cast("string")
    line = F.concat(
        F.lit(indent),
        _to_json_value(name),
        F.lit(": "),
        _to_json_value(json_object.value),
    )
    return json_object.rows.select(F.lit(section).cast("long"), name, line)


def write_report(spark: SparkSession, path: str, document: Any) -> None:
    """Write a document like ``files.write_json``, serializing each ``JsonObjectRows`` on the executors.

    Rows are never collected to the driver. They are formatted within their partitions and, because the output is a
    single file, streamed through one task whose sort spills to disk if needed.
    """
    json_objects, placeholder = [], uuid.uuid4().hex

    def replace_with_placeholder(json_object: JsonObjectRows) -> str:
        json_objects.append(json_object)
        return placeholder

    fragments = (
        files.serialize_json(document, replace_with_placeholder)
        .replace(json.dumps(placeholder), f"{{{placeholder}}}")
        .split(placeholder)
    )
    if not json_objects:
        files.write_json(spark, path, document)
        return
    indents = ["", *map(_get_last_line_indent, fragments)]
    fragment_rows = [
        (2 * index, "", indents[index] + text) for index, text in enumerate(fragments)
    ]
    lines_df = create_small_dataframe(
        spark, fragment_rows, "section BIGINT, name STRING, line STRING"
    )
    for index, json_object in enumerate(json_objects):
        lines_df = lines_df.union(
            _format_member_lines(json_object, 2 * index + 1, f"{indents[index + 1]}  ")
        )
    comma = F.lead(F.lit(","), default="").over(
        Window.partitionBy("section").orderBy("name")
    )
    sorted_df = (
        lines_df.repartition(1)
        .withColumn("line", F.concat("line", comma))
        .sortWithinPartitions("section", "name")
    )

    temp_dir = files.make_temporary_folder(
        spark, posixpath.dirname(path) or ".", f"_report-{placeholder}"
    )
    sorted_df.select("line").write.options(
        compression="none", maxRecordsPerFile=0
    ).text(f"{temp_dir}/text")
    [part_file] = files.iter_entries_descending(spark, f"{temp_dir}/text", "part-*")
    files.replace_file(spark, f"{temp_dir}/text/{part_file}", path)
    files.release_temporary_folder(spark, temp_dir)
