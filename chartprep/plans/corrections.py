"""Apply corrections (updates, inserts and deletes) to patients, admissions and diagnoses.

The source tables are immutable. A corrections table per source holds the latest correction for each key, and every
subsequent merge applies those corrections when it reads the sources.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartprep.operators.cohort import get_admission_ids
from chartprep.operators.joins import join_lookup
from chartprep.sources import files
from chartprep.sources.keyed import KeyedTable, compute_content_digest
from chartprep.sources.tables import Hospital, read_source, get_source_path


class _CorrectionTarget(NamedTuple):
    """The ``Hospital`` table that corrections apply to, and the key used to match the rows they replace."""

    table: str
    key: str


_CORRECTION_TARGETS = {
    "patient_corrections": _CorrectionTarget("patients", "subject_id"),
    "admission_corrections": _CorrectionTarget("admissions", "hadm_id"),
    "diagnosis_corrections": _CorrectionTarget("diagnoses", "hadm_id"),
}


def latest_revisions(rows: DataFrame, key: str) -> DataFrame:
    """Return all rows with the highest ``revision`` for each key, ranking nulls last.

    If that revision arrived in several batches, only the rows from one batch are kept. The top rank is computed with
    an aggregate and joined back, so the rows of a skewed key, such as a catch-all admission, need not share a task.
    """
    rank = F.struct(
        F.isnull("revision").alias("unknown"),
        F.bitwise_not("revision").alias("age"),
        "delivery",
    )
    top_ranks = rows.groupBy(key).agg(F.min(rank).alias("_rank"))
    return join_lookup(
        rows.withColumn("_rank", rank), top_ranks, [key, "_rank"], "left_semi"
    ).select(rows.columns)


def _corrections_table(corrections_dir: str, name: str) -> KeyedTable:
    return KeyedTable(
        f"{corrections_dir}/{name}",
        partial(latest_revisions, key=_CORRECTION_TARGETS[name].key),
    )


def apply_stored_corrections(
    spark: SparkSession, hospital: Hospital, corrections_dir: str
) -> Hospital:
    """Return the source tables with all corrections stored in ``corrections_dir`` applied."""
    for name, (table, key) in _CORRECTION_TARGETS.items():
        if (corrections_table := _corrections_table(corrections_dir, name)).deliveries(
            spark
        ):
            source_df = getattr(hospital, table)
            corrections_df = corrections_table.read(spark)
            unchanged_df = join_lookup(
                source_df, corrections_df.select(key).distinct(), key, "left_anti"
            )
            upserts_df = corrections_df.filter("withdrawn IS NOT TRUE").select(
                source_df.columns
            )
            hospital = replace(
                hospital, **{table: unchanged_df.unionByName(upserts_df)}
            )
    return hospital


@dataclass(frozen=True)
class Corrections:
    """A batch of corrections whose ``name`` is derived from a digest of its rows."""

    tables: Mapping[str, DataFrame]
    name: str

    @classmethod
    def read(
        cls, spark: SparkSession, source: str | Mapping[str, DataFrame]
    ) -> "Corrections":
        """Read a directory or mapping with at least one of the three tables, dropping rows with a null key."""
        if isinstance(source, str):
            table_names = [
                name
                for name in _CORRECTION_TARGETS
                if files.exists(spark, get_source_path(source, name))
            ]
            source = {name: read_source(spark, source, name) for name in table_names}
        if not source:
            raise FileNotFoundError("found no corrections")
        if unknown_tables := source.keys() - _CORRECTION_TARGETS.keys():
            raise ValueError(
                f"unknown corrections {sorted(unknown_tables)}; the tables are {list(_CORRECTION_TARGETS)}"
            )
        tables = {
            name: df.dropna(subset=_CORRECTION_TARGETS[name].key)
            for name, df in source.items()
        }
        return cls(tables, f"corrections {compute_content_digest(tables.values())}")

    def record(self, corrections_dir: str) -> None:
        """Upsert this batch into the tables in ``corrections_dir``, unless it has already been recorded."""
        for name, df in self.tables.items():
            _corrections_table(corrections_dir, name).upsert(
                df.withColumn("delivery", F.lit(self.name)), self.name
            )

    def reached_admissions(self, hospital: Hospital) -> DataFrame:
        """Return the ids of admissions affected by this batch, either directly or through their patient.

        ``hospital`` should be the result of ``apply_stored_corrections``.
        """
        affected_dfs = [
            (
                df
                if _CORRECTION_TARGETS[name].key == "hadm_id"
                else hospital.admissions.join(df, "subject_id", "left_semi")
            )
            for name, df in self.tables.items()
        ]
        return get_admission_ids(*affected_dfs)
