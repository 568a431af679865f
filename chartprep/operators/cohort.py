"""Build the cohort: one row per admission with its discharge note, demographics, labs and diagnoses.

Notes, labs and diagnoses are each reduced to one row per admission before they are joined, so a catch-all admission
cannot skew the joins and note text is shuffled only once.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartprep import presets
from chartprep.functions.demographics import capped_age
from chartprep.functions.text import (
    char_count,
    has_min_normalized_length,
    strip_markers,
)
from chartprep.operators.joins import find_duplicate_keys, require_unique
from chartprep.operators.ordering import first_per_key
from chartprep.operators.reshaping import union_all
from chartprep.sources.scratch import materialize
from chartprep.sources.tables import Hospital

DEMOGRAPHICS = (
    "gender",
    "ethnicity",
    "insurance",
    "language",
    "marital_status",
    "admission_type",
)
COHORT_COLUMNS = (
    "subject_id",
    "hadm_id",
    "cleaned_text",
    "original_length",
    "cleaned_length",
    *DEMOGRAPHICS,
    "admittime",
    "age_at_admission",
    "lab_summary",
    "abnormal_lab_count",
    "total_labs",
    "top_diagnoses",
    "diagnosis_count",
)
ATTRITION_STEPS = (
    "all_notes",
    "discharge",
    "has_admission_id",
    "longest",
    "admission_found",
    "patient_found",
    "long_enough",
)


def filter_discharge_summaries(
    notes: DataFrame, category: str = presets.DISCHARGE_CATEGORY
) -> DataFrame:
    """Return the notes whose category matches ``category`` exactly."""
    return notes.filter(F.col("category") == category)


def get_discharge_summaries(notes: DataFrame) -> DataFrame:
    """Return discharge summaries with a non-null ``hadm_id``, adding the text length as ``original_length``."""
    return (
        filter_discharge_summaries(notes)
        .filter("hadm_id IS NOT NULL")
        .withColumn("original_length", char_count("text"))
    )


def keep_longest(summaries: DataFrame) -> DataFrame:
    """Keep the row with the largest ``original_length`` per admission. Nulls sort last; lowest ``row_id`` wins ties."""
    return first_per_key(
        summaries, "hadm_id", [F.desc_nulls_last("original_length"), "row_id"]
    )


def longest_summaries(notes: DataFrame) -> DataFrame:
    """Each admission's main discharge summary, the longest among its addenda, rewrites and copies."""
    return keep_longest(get_discharge_summaries(notes))


def remove_deid_markers(notes: DataFrame) -> DataFrame:
    """Replace ``text`` with ``cleaned_text``, stripped of de-identification markers, and add the length of each."""
    return (
        notes.withColumns(
            {
                "cleaned_text": strip_markers("text"),
                "original_length": char_count("text"),
            }
        )
        .withColumn("cleaned_length", char_count("cleaned_text"))
        .drop("text")
    )


def with_gender(rows: DataFrame, patients: DataFrame) -> DataFrame:
    """Add the gender of each row's patient; null if the patient is unknown."""
    return rows.join(patients.select("subject_id", "gender"), "subject_id", "left")


def demographics(admissions: DataFrame, patients: DataFrame) -> DataFrame:
    """Inner join admissions to patients, adding gender and a privacy-capped ``age_at_admission``."""
    return admissions.join(patients, "subject_id").select(
        "subject_id",
        "hadm_id",
        *DEMOGRAPHICS,
        "admittime",
        capped_age("admittime", "dob").alias("age_at_admission"),
    )


def join_notes_to_admissions(summaries: DataFrame, stays: DataFrame) -> DataFrame:
    """Join one note per admission to its stay, dropping notes that were filed under another patient."""
    renamed_stays = stays.withColumnRenamed("subject_id", "_owner")
    # An equality predicate would make subject_id a second join key and shuffle the notes again, so use BETWEEN.
    return (
        summaries.join(renamed_stays, "hadm_id")
        .filter("subject_id BETWEEN _owner AND _owner")
        .drop("_owner")
    )


def get_admission_ids(*tables: DataFrame) -> DataFrame:
    """Return the distinct ``hadm_id`` values across the tables.

    Triggers a job to materialize them, so Spark knows their actual size and can broadcast them if small enough.
    """
    return materialize(
        union_all(table.select("hadm_id") for table in tables).distinct()
    )


def filter_to_admissions(events: DataFrame, cohort: DataFrame) -> DataFrame:
    """Keep the rows whose ``hadm_id`` is in ``cohort``, without fan-out from duplicate ids. Triggers a job."""
    return events.join(get_admission_ids(cohort), "hadm_id", "left_semi")


def with_lab_labels(labs: DataFrame, lab_items: DataFrame) -> DataFrame:
    """Add each test's ``label``, dropping tests that are missing from ``lab_items``."""
    return labs.join(lab_items, "itemid")


def lab_tallies(labs: DataFrame) -> DataFrame:
    """Map each lab result with non-null keys to a count of one, for aggregation by ``add_lab_tallies``."""
    return labs.filter("hadm_id IS NOT NULL AND itemid IS NOT NULL").select(
        "hadm_id",
        "itemid",
        F.col("charttime").alias("first_charttime"),
        F.col("flag")
        .eqNullSafe(presets.ABNORMAL_FLAG)
        .cast("long")
        .alias("abnormal_lab_count"),
        F.lit(1).cast("long").alias("total_labs"),
    )


def add_lab_tallies(tallies: DataFrame) -> DataFrame:
    """Aggregate lab counts to one row per admission and test."""
    return tallies.groupBy("hadm_id", "itemid").agg(
        F.min("first_charttime").alias("first_charttime"), *_lab_sum_exprs()
    )


def _lab_sum_exprs():
    return [F.sum(name).alias(name) for name in ("abnormal_lab_count", "total_labs")]


def lab_counts(labs: DataFrame, lab_items: DataFrame) -> DataFrame:
    """``abnormal_lab_count`` and ``total_labs`` for each admission that has results of known tests."""
    return (
        with_lab_labels(lab_tallies(labs), lab_items)
        .groupBy("hadm_id")
        .agg(*_lab_sum_exprs())
    )


def summarize_lab_test_counts(
    tallies: DataFrame, lab_items: DataFrame, listed: int = presets.LABS_IN_SUMMARY
) -> DataFrame:
    """Like ``summarize_labs``, but from counts per admission and test, so list size is bounded by ``lab_items``."""
    test_struct_sql = "struct(first_charttime IS NULL, first_charttime, itemid, label)"
    labels_sql = f"array_distinct(sort_array(collect_list({test_struct_sql}) FILTER (WHERE label IS NOT NULL)).label)"
    # Repartition first: an admission's rows span partitions, so partial lists or labels would only add to the shuffle.
    return (
        with_lab_labels(tallies.repartition("hadm_id"), lab_items)
        .groupBy("hadm_id")
        .agg(
            F.array_join(F.slice(F.expr(labels_sql), 1, listed), "; ").alias(
                "lab_summary"
            ),
            *_lab_sum_exprs(),
        )
    )


def summarize_labs(
    labs: DataFrame, lab_items: DataFrame, listed: int = presets.LABS_IN_SUMMARY
) -> DataFrame:
    """Compute ``lab_counts`` and a ``lab_summary`` of the first distinct labels, by time (nulls last), then test id."""
    return summarize_lab_test_counts(
        add_lab_tallies(lab_tallies(labs)), lab_items, listed
    )


def summarize_diagnoses(
    diagnoses: DataFrame, listed: int = presets.CODES_IN_SUMMARY
) -> DataFrame:
    """Per admission, list the top distinct codes by priority as ``top_diagnoses`` and count rows with a ``seq_num``."""
    code_stats = diagnoses.groupBy("hadm_id", "icd9_code").agg(
        F.min("seq_num").alias("first"), F.count("seq_num").alias("n")
    )
    window = Window.partitionBy("hadm_id").orderBy(
        F.isnull("icd9_code"), F.asc_nulls_last("first"), "icd9_code"
    )
    top_codes_sql = f"sort_array(collect_list(struct(place, icd9_code)) FILTER (WHERE place <= {listed})).icd9_code"
    return (
        code_stats.withColumn("place", F.row_number().over(window))
        .groupBy("hadm_id")
        .agg(
            F.expr(f"concat_ws(', ', {top_codes_sql}) AS top_diagnoses"),
            F.expr("sum(n) AS diagnosis_count"),
        )
    )


def limit_admissions(hospital: Hospital, limit: int) -> Hospital:
    """Cut the tables off after the ``limit`` smallest admission ids that have a discharge summary.

    Runs a job to find the last id. As a plain bound it reaches every scan, where a list of ids would need a join.
    """
    ids = get_discharge_summaries(hospital.notes).select("hadm_id").distinct()
    max_id = ids.orderBy("hadm_id").limit(limit).agg(F.max("hadm_id")).first()[0]
    within_limit = F.col("hadm_id") <= F.lit(max_id)
    return replace(
        hospital,
        notes=hospital.notes.filter(within_limit),
        admissions=hospital.admissions.filter(within_limit),
        labs=hospital.labs.filter(within_limit),
        diagnoses=hospital.diagnoses.filter(within_limit),
    )


def unique_stays(admissions: DataFrame, patients: DataFrame) -> DataFrame:
    """Return ``demographics``, after triggering a job that raises if the result would have duplicate keys.

    That job reads only the two id columns. The full join is validated only if a duplicate id is found.
    """
    ids = admissions.select("hadm_id").unionByName(
        patients.select("subject_id"), allowMissingColumns=True
    )
    stays = demographics(admissions, patients)
    if not find_duplicate_keys(ids, ids.columns).isEmpty():
        require_unique(
            stays, ["hadm_id", "subject_id"], "admissions joined to patients"
        )
    return stays


def get_unique_stays_for_ids(
    ids: DataFrame, admissions: DataFrame, patients: DataFrame
) -> DataFrame:
    """Return ``unique_stays`` for ids from ``get_admission_ids``. Unrelated rows are neither validated nor joined."""
    matched_admissions = materialize(admissions.join(ids, "hadm_id", "left_semi"))
    return unique_stays(
        matched_admissions, patients.join(matched_admissions, "subject_id", "left_semi")
    )


def assemble_cohort(
    summaries: DataFrame, stays: DataFrame, labs: DataFrame, diagnoses: DataFrame
) -> DataFrame:
    """Join the longest notes, the ``unique_stays`` and the lab and diagnosis aggregates one-to-one."""
    return (
        remove_deid_markers(join_notes_to_admissions(summaries, stays))
        .join(labs, "hadm_id", "left")
        .join(diagnoses, "hadm_id", "left")
        .select(*COHORT_COLUMNS)
    )


def build_cohort(hospital: Hospital, limit: int | None = None) -> DataFrame:
    """Build the raw cohort. ``limit`` applies before notes are joined to stays, so the result may have fewer rows."""
    if limit is not None:
        hospital = limit_admissions(hospital, limit)
    return assemble_cohort(
        longest_summaries(hospital.notes),
        unique_stays(hospital.admissions, hospital.patients),
        summarize_labs(hospital.labs, hospital.lab_items),
        summarize_diagnoses(hospital.diagnoses),
    )


def compute_attrition(
    notes: DataFrame, admissions: DataFrame, patients: DataFrame
) -> DataFrame:
    """Count remaining notes, remaining patients and dropped notes at each filter step up to the cleaned cohort."""
    # Validate text during the scan so only a flag is shuffled. Each row holds the range of steps its note counts in.
    is_summary = F.col("category") == presets.DISCHARGE_CATEGORY
    note_steps = notes.select(
        "subject_id",
        F.lit(1).alias("first_step"),
        F.when(is_summary & F.isnotnull("hadm_id"), 3)
        .when(is_summary, 2)
        .otherwise(1)
        .alias("last_step"),
    )
    has_min_length = has_min_normalized_length(
        strip_markers("text"), presets.MIN_NOTE_CHARS
    )
    patient_ids = patients.selectExpr("subject_id", "true AS known")
    stays = admissions.join(patient_ids, "subject_id", "left").selectExpr(
        "hadm_id", "subject_id AS owner", "known"
    )
    summary_steps = (
        keep_longest(
            get_discharge_summaries(notes).withColumn("usable", has_min_length)
        )
        .join(stays, "hadm_id", "left")
        .selectExpr(
            "subject_id",
            "4 AS first_step",
            """CASE WHEN (subject_id = owner) IS NOT TRUE THEN 4 WHEN known IS NULL THEN 5 WHEN NOT usable THEN 6
               ELSE 7 END AS last_step""",
        )
    )
    steps = dict(enumerate(ATTRITION_STEPS, start=1))
    per_patient = (
        note_steps.unionByName(summary_steps)
        .groupBy("subject_id")
        .agg(
            *[
                F.expr(
                    f"count_if({step_no} BETWEEN first_step AND last_step) AS notes_{step_no}"
                )
                for step_no in steps
            ]
        )
    )
    step_structs_sql = ", ".join(
        f"""struct({step_no}L AS step_no, '{name}' AS step_name, coalesce(sum(notes_{step_no}), 0) AS note_count,
            count(subject_id) FILTER (WHERE notes_{step_no} > 0) AS patient_count,
            coalesce(sum(notes_{max(step_no - 1, 1)} - notes_{step_no}), 0) AS dropped)"""
        for step_no, name in steps.items()
    )
    return per_patient.agg(F.expr(f"array({step_structs_sql}) AS steps")).select(
        F.inline("steps")
    )
