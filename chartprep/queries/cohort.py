"""Queries for the cohort and its intermediate build steps."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartprep.operators import cohort
from chartprep.operators.linking import find_linked_patient_groups as link_patients
from chartprep.plans.acquire import acquire
from chartprep.plans.refresh import correct, refresh
from chartprep.presets import STUDY_EXTRACT_ADMISSIONS
from chartprep.sources.csv import read_csv, write_csv
from chartprep.sources.scratch import create_scratch_folder
from chartprep.sources.tables import Hospital, read_source, read_sources, spread


def acquire_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the raw cohort: one row per admission with its discharge note, demographics, labs and diagnoses."""
    return acquire(spark, data_dir, create_scratch_folder(spark, "cohort"))


def acquire_limited_cohort(
    spark: SparkSession, data_dir: str, limit: int = STUDY_EXTRACT_ADMISSIONS
) -> DataFrame:
    """Build a study extract: the raw cohort for the ``limit`` smallest admission ids that have a discharge note."""
    return acquire(spark, data_dir, create_scratch_folder(spark, "extract"), limit)


def split_at_date(hospital: Hospital, cutoff_date: str) -> list[Hospital]:
    """Split notes and labs into those charted before the cutoff date and the rest, including null chart times."""
    is_before_cutoff = (
        F.col("charttime") < F.lit(cutoff_date).cast("timestamp_ntz")
    ).eqNullSafe(True)
    return [
        replace(
            hospital,
            notes=hospital.notes.filter(condition),
            labs=hospital.labs.filter(condition),
        )
        for condition in (is_before_cutoff, ~is_before_cutoff)
    ]


def refresh_cohort(
    spark: SparkSession, data_dir: str, since: str = "2124-01-01"
) -> DataFrame:
    """Merge notes and labs that are undated or charted ``since`` a date, and return the cohort with its merge actions.

    The historical cohort is written first, and the remaining records are then merged into it as one delivery.
    """
    history, delivery = split_at_date(Hospital.from_folder(spark, data_dir), since)
    output_dir = create_scratch_folder(spark, "refresh")
    refresh(spark, history, output_dir, f"before {since}")
    return refresh(spark, delivery, output_dir, f"since {since}")


def refresh_cohort_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply patient, admission and diagnosis corrections, and return the cohort with each row's merge action."""
    output_dir = create_scratch_folder(spark, "corrections")
    refresh(spark, data_dir, output_dir, "before corrections")
    return correct(spark, data_dir, data_dir, output_dir)


def longest_discharge_note(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each admission's main discharge summary, and the number of ``candidates`` that it was chosen from."""
    notes = read_source(spark, data_dir, "noteevents")
    candidate_counts = (
        cohort.get_discharge_summaries(notes)
        .groupBy("hadm_id")
        .agg(F.count("*").alias("candidates"))
    )
    return (
        cohort.longest_summaries(notes)
        .drop("category")
        .join(candidate_counts, "hadm_id")
    )


def admission_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every admission with a matching patient record, adding gender and an age capped for privacy."""
    return cohort.demographics(*read_sources(spark, data_dir, "admissions", "patients"))


def cohort_lab_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled lab results of all admissions that have a discharge summary."""
    notes, labs, lab_items = read_sources(
        spark, data_dir, "noteevents", "labevents", "d_labitems"
    )
    cohort_labs = cohort.filter_to_admissions(
        labs, cohort.filter_discharge_summaries(notes)
    )
    labelled_labs = cohort.with_lab_labels(cohort_labs, lab_items)
    return labelled_labs.select(
        "hadm_id", "itemid", "label", "value", "valueuom", "flag", "charttime"
    )


def cohort_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The coded diagnoses of all admissions that have a discharge summary."""
    notes, diagnoses = read_sources(spark, data_dir, "noteevents", "diagnoses_icd")
    return cohort.filter_to_admissions(
        diagnoses, cohort.filter_discharge_summaries(notes)
    )


def summarize_labs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each admission's first ten distinct lab tests and its abnormal and total result counts."""
    return cohort.summarize_labs(
        *read_sources(spark, data_dir, "labevents", "d_labitems")
    )


def summarize_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each admission's first five distinct diagnosis codes and its diagnosis count."""
    return cohort.summarize_diagnoses(read_source(spark, data_dir, "diagnoses_icd"))


def cohort_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the notes and patients remaining after each selection and cleaning rule."""
    return cohort.compute_attrition(
        *read_sources(spark, data_dir, "noteevents", "admissions", "patients")
    )


def linked_patient_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group patient ids that share an admission id in admissions or notes, for review or to keep them in one split."""
    admissions, notes = read_sources(spark, data_dir, "admissions", "noteevents")
    return link_patients(
        admissions.select("subject_id", "hadm_id").union(
            notes.select("subject_id", "hadm_id")
        )
    )


def notes_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all notes to CSV and read them back. NUL characters are removed first because many tools reject them."""
    notes = spread(read_source(spark, data_dir, "noteevents"))
    path = f"{create_scratch_folder(spark, 'handover')}/notes"
    write_csv(
        notes.withColumns(
            {name: F.replace(name, F.lit("\0")) for name in ("category", "text")}
        ),
        path,
    )
    return read_csv(spark, path, notes.schema)
