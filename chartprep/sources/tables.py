"""Read the input tables."""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from chartprep.sources.schemas import TABLE_SCHEMAS

_HOSPITAL_TABLES = (
    "noteevents",
    "admissions",
    "patients",
    "labevents",
    "d_labitems",
    "diagnoses_icd",
)


def get_source_path(data_dir: str, name: str) -> str:
    """Return the path to a source table's Parquet file or folder under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, if any. Extracts from other sites vary, so their schemas are inferred."""
    reader = (
        spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    )
    return reader.parquet(get_source_path(data_dir, name))


def read_sources(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read each named table with ``read_source``."""
    return [read_source(spark, data_dir, name) for name in names]


@dataclass(frozen=True)
class Hospital:
    """The six source tables used to build a cohort."""

    notes: DataFrame
    admissions: DataFrame
    patients: DataFrame
    labs: DataFrame
    lab_items: DataFrame
    diagnoses: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "Hospital":
        """Load the tables from a folder of Parquet files."""
        return cls(*read_sources(spark, data_dir, *_HOSPITAL_TABLES))

    @classmethod
    def from_catalog(
        cls, spark: SparkSession, database: str, notes_database: str | None = None
    ) -> "Hospital":
        """Load the tables from a Spark catalog, optionally reading notes from a separate database."""

        def read_catalog_table(name: str) -> DataFrame:
            source_database = (
                notes_database if name == "noteevents" and notes_database else database
            )
            return spark.table(f"{source_database}.{name}").to(
                StructType.fromDDL(TABLE_SCHEMAS[name])
            )

        return cls(*map(read_catalog_table, _HOSPITAL_TABLES))


def spread(df: DataFrame, unique_key: str = "row_id") -> DataFrame:
    """Repartition across all cores before heavy text processing. Inputs with enough partitions are not shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, unique_key)
        if df.rdd.getNumPartitions() * 2 <= parallelism
        else df
    )


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a report. Uses Arrow so that Spark needs no Python worker to read the rows."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def broadcast_array(spark: SparkSession, values: pa.Array) -> Column:
    """Wrap an array in a scalar subquery, whose result Spark broadcasts with a stage's tasks.

    This avoids inlining the array in the query plan as a literal or copying it into rows with a join. The caller must
    check the array's size.
    """
    return spark.createDataFrame(
        pa.table({"values": pa.ListArray.from_arrays([0, len(values)], values)})
    ).scalar()
