"""Incrementally update a stored cohort with new notes and labs, and with patient, admission and diagnosis corrections.

Cohort rows alone cannot be updated incrementally: lab lists have no timestamps, and an admission may be absent only
because its longest note references another patient. Two state tables therefore track each admission's longest note
and its counts per lab test. Each delivery is upserted into them, and only the affected admissions are rebuilt. Earlier
notes and labs are never reread. Three more state tables hold the latest corrections, which the source tables lack.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartprep.operators import cohort
from chartprep.operators.cohort import COHORT_COLUMNS
from chartprep.operators.ordering import first_per_key
from chartprep.plans.corrections import Corrections, apply_stored_corrections
from chartprep.sources.keyed import KeyedTable
from chartprep.sources.tables import Hospital


def _resolve_hospital(spark: SparkSession, source: str | Hospital) -> Hospital:
    return (
        source if isinstance(source, Hospital) else Hospital.from_folder(spark, source)
    )


def _cohort_table(cohort_dir: str) -> KeyedTable:
    return KeyedTable(
        f"{cohort_dir}/cohort_rows",
        lambda df: first_per_key(df, "hadm_id", [F.desc("delivery_no")]),
    )


def _note_state_table(cohort_dir: str) -> KeyedTable:
    return KeyedTable(f"{cohort_dir}/longest_notes", cohort.keep_longest)


def _lab_state_table(cohort_dir: str) -> KeyedTable:
    return KeyedTable(f"{cohort_dir}/lab_tallies", cohort.add_lab_tallies)


def _compute_changes(existing_df: DataFrame, rebuilt_df: DataFrame) -> DataFrame:
    """Return the changed rows with their ``merge_action``. Deleted admissions are tombstones that keep only the ID."""
    values_expr = (
        f"struct({', '.join(name for name in COHORT_COLUMNS if name != 'hadm_id')})"
    )
    before_df = existing_df.filter("merge_action <> 'deleted'").selectExpr(
        "hadm_id", f"{values_expr} AS before"
    )
    after_df = rebuilt_df.selectExpr("hadm_id", f"{values_expr} AS after")
    action_expr = "CASE WHEN before IS NULL THEN 'inserted' WHEN after IS NULL THEN 'deleted' ELSE 'updated' END"
    changed_df = before_df.join(after_df, "hadm_id", "full").filter(
        "before IS DISTINCT FROM after"
    )
    return changed_df.selectExpr("hadm_id", "after.*", f"{action_expr} AS merge_action")


def _rebuild_admissions(
    spark: SparkSession,
    hospital: Hospital,
    cohort_dir: str,
    affected_ids_df: DataFrame | None,
    delivery: str,
) -> None:
    """Rebuild the affected admissions and upsert the changes. If ``affected_ids_df`` is None, run the initial load."""
    table = _cohort_table(cohort_dir)
    diagnoses_df = hospital.diagnoses
    if affected_ids_df is None:
        stays_df = cohort.unique_stays(hospital.admissions, hospital.patients)
    else:
        stays_df = cohort.get_unique_stays_for_ids(
            affected_ids_df, hospital.admissions, hospital.patients
        )
        diagnoses_df = diagnoses_df.join(affected_ids_df, "hadm_id", "left_semi")
    rebuilt_df = cohort.assemble_cohort(
        _note_state_table(cohort_dir).read(spark, affected_ids_df),
        stays_df,
        cohort.summarize_lab_test_counts(
            _lab_state_table(cohort_dir).read(spark, affected_ids_df),
            hospital.lab_items,
        ),
        cohort.summarize_diagnoses(diagnoses_df),
    )
    if affected_ids_df is None:
        changes_df = rebuilt_df.withColumn("merge_action", F.lit("inserted"))
    else:
        changes_df = _compute_changes(table.read(spark, affected_ids_df), rebuilt_df)
    table.upsert(
        changes_df.withColumn("delivery_no", F.lit(len(table.deliveries(spark)) + 1)),
        delivery,
    )


def read_refreshed_cohort(spark: SparkSession, cohort_dir: str) -> DataFrame:
    """Read the current cohort. ``merge_action`` marks rows as inserted, updated or unchanged by the latest delivery."""
    table = _cohort_table(cohort_dir)
    is_latest_delivery = F.col("delivery_no") == len(table.deliveries(spark))
    action_expr = F.when(is_latest_delivery, F.col("merge_action")).otherwise(
        "unchanged"
    )
    return (
        table.read(spark)
        .filter("merge_action <> 'deleted'")
        .select(*COHORT_COLUMNS, action_expr.alias("merge_action"))
    )


def refresh(
    spark: SparkSession, source: str | Hospital, output_dir: str, delivery: str
) -> DataFrame:
    """Merge a delivery of notes and labs into a stored cohort, inserting, updating and deleting by admission.

    The source contains the new notes and labs, plus full snapshots of the other four tables. Changes in those tables
    are applied to an admission when its next note or lab arrives. The first delivery creates the cohort.

    Labs have no primary key, so deliveries are deduplicated by name: merging the same name again is a no-op. An
    interrupted merge leaves the previous cohort readable and can be completed by rerunning it.
    """
    hospital = _resolve_hospital(spark, source)
    applied_deliveries = _cohort_table(output_dir).deliveries(spark)
    if delivery not in applied_deliveries:
        new_notes_df = cohort.get_discharge_summaries(hospital.notes).drop(
            "category", "charttime"
        )
        new_lab_counts_df = cohort.lab_tallies(hospital.labs)
        _note_state_table(output_dir).upsert(new_notes_df, delivery)
        _lab_state_table(output_dir).upsert(new_lab_counts_df, delivery)
        affected_ids_df = (
            cohort.get_admission_ids(new_notes_df, new_lab_counts_df)
            if applied_deliveries
            else None
        )
        _rebuild_admissions(
            spark,
            apply_stored_corrections(spark, hospital, output_dir),
            output_dir,
            affected_ids_df,
            delivery,
        )
    return read_refreshed_cohort(spark, output_dir)


def correct(
    spark: SparkSession,
    source: str | Hospital,
    corrections: str | Mapping[str, DataFrame],
    output_dir: str,
) -> DataFrame:
    """Merge updates, inserts and deletes of patients, admissions and diagnoses into a cohort written by ``refresh``.

    ``corrections`` contains any of ``patient_corrections``, ``admission_corrections`` and ``diagnosis_corrections``.
    For each key, the rows with the highest ``revision`` replace the source rows in this and all later merges.

    Merging the same corrections again is a no-op. An interrupted merge leaves the previous cohort readable and can be
    completed by rerunning it.
    """
    applied_deliveries = _cohort_table(output_dir).deliveries(spark)
    if not applied_deliveries:
        raise FileNotFoundError(f"no stored cohort in {output_dir}")
    correction_batch = Corrections.read(spark, corrections)
    if correction_batch.name not in applied_deliveries:
        correction_batch.record(output_dir)
        hospital = apply_stored_corrections(
            spark, _resolve_hospital(spark, source), output_dir
        )
        _rebuild_admissions(
            spark,
            hospital,
            output_dir,
            correction_batch.reached_admissions(hospital),
            correction_batch.name,
        )
    return read_refreshed_cohort(spark, output_dir)
