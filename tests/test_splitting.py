import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chartprep.errors import MissingColumnsError
from chartprep.operators import splitting
from chartprep.operators.splitting import SplitRatios
from chartprep.plans.split import extend_split, split, split_linked
from chartprep.presets import SPLITS
from chartprep.queries import splits
from chartprep.queries.features_sql import DECODED_CATEGORIES
from chartprep.sources.store import TableVersion, get_current_version
from chartprep.sources.tables import read_source
from tests.helpers import read_csv_records, collect_sorted_rows, run_sql, load_json


@pytest.fixture
def patients(spark):
    return lambda count: spark.range(count).toDF("subject_id")


def get_split_by_patient(df):
    """Map each patient to their split, asserting that no patient is in more than one."""
    pairs = set(collect_sorted_rows(df, "subject_id", "split"))
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def get_split_sizes(split_by_patient):
    counts = Counter(split_by_patient.values())
    return [counts[name] for name in SPLITS]


def reference_quotas(count):
    train = math.floor(count * 0.7)
    val = math.floor(count * 0.15)
    return [train, val, count - train - val]


@pytest.mark.parametrize(
    ("count", "expected"),
    [(4784, [3348, 717, 719]), (90, [62, 13, 15]), (1, [0, 0, 1]), (0, [0, 0, 0])],
)
def test_split_sizes_are_exact(patients, count, expected):
    assert (
        get_split_sizes(
            get_split_by_patient(splitting.split_by_patient(patients(count)))
        )
        == expected
    )


@pytest.mark.parametrize(
    ("ratios", "expected"),
    [
        (SplitRatios(1, 0, 0), [10, 0, 0]),
        (SplitRatios(0, 1, 0), [0, 10, 0]),
        (SplitRatios(0.6, 0.2, 0.2), [6, 2, 2]),
    ],
)
def test_custom_split_ratios(patients, ratios, expected):
    assert (
        get_split_sizes(
            get_split_by_patient(splitting.split_by_patient(patients(10), ratios))
        )
        == expected
    )
    assert (
        get_split_sizes(
            get_split_by_patient(
                splitting.split_stratified(patients(10), F.lit("one"), ratios)
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "shares", [(0.7, 0.2, 0.2), (1.2, -0.1, -0.1), (math.nan, 0.5, 0.5)]
)
def test_rejects_invalid_split_ratios(shares):
    with pytest.raises(ValueError, match="sum to 1"):
        SplitRatios(*shares)


def test_split_matches_global_sort_by_hash(patients):
    patients_df = patients(20_000)
    sorted_rows = patients_df.orderBy(
        F.xxhash64(F.lit("42"), F.col("subject_id").cast("string"))
    ).collect()
    split_names = ["train"] * 14_000 + ["val"] * 3_000 + ["test"] * 3_000
    assert get_split_by_patient(splitting.split_by_patient(patients_df)) == {
        row[0]: name for row, name in zip(sorted_rows, split_names, strict=True)
    }


def test_assignment_depends_on_seed_not_duplicates_or_partitioning(patients):
    patients_df = patients(2000)
    baseline = get_split_by_patient(splitting.split_by_patient(patients_df))
    skewed_df = (
        patients_df.union(patients_df.selectExpr("7L"))
        .repartition(5)
        .sortWithinPartitions(F.desc("subject_id"))
    )
    assert get_split_by_patient(splitting.split_by_patient(skewed_df)) == baseline
    reseeded = get_split_by_patient(splitting.split_by_patient(patients_df, seed=1))
    assert get_split_sizes(reseeded) == get_split_sizes(baseline)
    assert (
        0.45
        < sum(baseline[patient] == reseeded[patient] for patient in baseline) / 2000
        < 0.62
    )
    assert 650 < sum(baseline[patient] == "train" for patient in range(1000)) < 750


def test_stratified_split_is_proportional_with_exact_totals(patients):
    subject_id = F.col("subject_id")
    label = (
        F.when(subject_id < 3, "rare")
        .when(subject_id < 400, "some")
        .when(subject_id >= 900, "most")
    )
    split_df = splitting.split_stratified(patients(4784), label)
    totals = dict(
        zip(SPLITS, get_split_sizes(get_split_by_patient(split_df)), strict=True)
    )
    assert totals == {"train": 3350, "val": 717, "test": 717}
    counts = Counter(collect_sorted_rows(split_df, "stratum", "split"))
    for stratum, size in {"rare": 3, "some": 397, "UNKNOWN": 500, "most": 3884}.items():
        assert all(
            abs(counts[stratum, name] - size * totals[name] / 4784) < 2
            for name in SPLITS
        )
    assert get_split_by_patient(
        splitting.split_stratified(patients(4784).repartition(3), label)
    ) == get_split_by_patient(split_df)


def test_report_rounds_means_half_to_even(spark):
    split_df = spark.range(20_000).selectExpr(
        "id AS subject_id",
        "'val' AS split",
        "tinyint(id < 1) AS adm_a",
        "tinyint(id < 3) AS adm_b",
    )
    assert collect_sorted_rows(
        splitting.build_split_report(split_df), "split", "row_count", "adm_a", "adm_b"
    ) == [
        ("all", 20_000, 0.0, 0.0002),
        ("test", 0, None, None),
        ("train", 0, None, None),
        ("val", 20_000, 0.0, 0.0002),
    ]


def test_job_writes_each_split_and_reports_rejected_rows(spark, table, folder):
    features_df = table(
        "subject_id BIGINT, admission_type STRING",
        (None, "x"),
        *[(patient, "ab"[patient % 2]) for patient in range(40)],
    )
    split(spark, features_df, folder, stratify=True)
    version = get_current_version(spark, f"{folder}/splits")
    written_counts = {
        name: Counter(
            record["admission_type"]
            for record in read_csv_records(version.folder("csv", name))
        )
        for name in SPLITS
    }
    assert written_counts == {
        "train": {"a": 14, "b": 14},
        "val": {"a": 3, "b": 3},
        "test": {"a": 3, "b": 3},
    }
    report = load_json(f"{folder}/split_report.json")
    assert (
        report["rejected_rows"],
        report["stratified"],
        report["splits"]["all"]["patient_count"],
    ) == (1, True, 40)
    assert report["admission_types"] == written_counts


def test_job_warns_and_skips_stratification_without_labels(
    spark, patients, folder, caplog
):
    assert get_split_sizes(
        get_split_by_patient(split(spark, patients(90), folder, stratify=True))
    ) == [62, 13, 15]
    assert "without stratification" in caplog.text
    with pytest.raises(MissingColumnsError, match="subject_id"):
        split(spark, spark.range(3), folder)


def test_extend_split_preserves_assignments_and_is_idempotent(spark, patients, folder):
    table_path = f"{folder}/assignment"
    initial = get_split_by_patient(extend_split(spark, patients(20), table_path))
    extended = get_split_by_patient(extend_split(spark, patients(110), table_path))
    assert initial.items() <= extended.items()
    assert get_split_sizes(
        {patient: name for patient, name in extended.items() if patient not in initial}
    ) == [62, 13, 15]
    assert (
        get_split_by_patient(extend_split(spark, patients(110), table_path)) == extended
    )
    assert get_current_version(spark, table_path).name == "v00000002"


def test_splits_feature_extract_by_patient(spark, awkward_dir):
    split_df = splits.split_dataset(spark, awkward_dir)
    valid_df = read_source(spark, awkward_dir, "feature_extract").filter(
        "subject_id IS NOT NULL"
    )
    assert collect_sorted_rows(split_df.drop("split")) == collect_sorted_rows(
        valid_df, "row_id", "subject_id", "hadm_id"
    )
    assert get_split_sizes(get_split_by_patient(split_df)) == reference_quotas(
        len(get_split_by_patient(split_df))
    )


def test_stratifies_feature_extract_by_most_frequent_admission_type(spark, awkward_dir):
    sql = f"""SELECT subject_id, list(admission_type ORDER BY row_id) AS labels
              FROM ({DECODED_CATEGORIES}) JOIN feature_extract USING (row_id)
              WHERE subject_id IS NOT NULL GROUP BY ALL"""
    expected = [
        (row["subject_id"], max(row["labels"], key=row["labels"].count))
        for row in run_sql(sql, awkward_dir).to_pylist()
        for _ in row["labels"]
    ]
    split_df = splits.split_dataset_stratified(spark, awkward_dir)
    assert collect_sorted_rows(split_df, "subject_id", "stratum") == sorted(expected)
    assert (
        get_split_sizes(get_split_by_patient(split_df))[1:]
        == [math.floor(len(dict(expected)) * 0.15)] * 2
    )


def test_extend_frozen_split_assigns_only_new_patients(spark, awkward_dir):
    frozen = get_split_by_patient(read_source(spark, awkward_dir, "frozen_splits"))
    extract_patients = {
        row[0]
        for row in collect_sorted_rows(
            read_source(spark, awkward_dir, "feature_extract"), "subject_id"
        )
    } - {None}
    rows = collect_sorted_rows(splits.extend_frozen_split(spark, awkward_dir))
    assert [row[:2] for row in rows] == [
        (patient, frozen.get(patient))
        for patient in sorted(extract_patients | set(frozen))
    ]
    assert all(before == after for _, before, after in rows if before)
    new_assignments = {
        patient: after for patient, before, after in rows if before is None
    }
    assert new_assignments and get_split_sizes(new_assignments) == reference_quotas(
        len(new_assignments)
    )


def test_report_does_not_read_back_csv_output(spark, patients, folder, monkeypatch):
    monkeypatch.setattr(
        TableVersion,
        "read",
        lambda version, session: session.createDataFrame([], version.schema),
    )
    split(spark, patients(20), folder, formats=["csv"])
    assert (
        load_json(f"{folder}/split_report.json")["splits"]["train"]["patient_count"]
        == 14
    )


def test_linked_patients_share_a_split_and_sizes_approximate_ratios(
    spark, table, folder
):
    chained_rows = [
        (patient, 1_000 + patient + offset) for patient in range(6) for offset in (0, 1)
    ]
    paired_rows = [(patient, patient // 2) for patient in range(10, 70)]
    rows = [
        *chained_rows,
        *paired_rows,
        *[(patient, None) for patient in range(100, 234)],
        (None, 5),
    ]
    features_df = table("subject_id BIGINT, hadm_id BIGINT", *rows)
    split_df = split_linked(spark, features_df, folder)
    assert set(
        collect_sorted_rows(split_df.filter("subject_id < 6"), "group_id", "group_size")
    ) == {(0, 6)}
    assert (
        splitting.detect_leakage(
            features_df, split_df.select("subject_id", "split").distinct()
        )
        .filter("leaks")
        .isEmpty()
    )
    assert all(
        abs(size - target) < 6
        for size, target in zip(
            get_split_sizes(get_split_by_patient(split_df)), [140, 30, 30], strict=True
        )
    )
    assert load_json(f"{folder}/split_report.json")["rejected_rows"] == 1
    assert get_split_by_patient(
        splitting.split_linked(features_df.union(features_df).repartition(3))
    ) == get_split_by_patient(split_df)
    with pytest.raises(MissingColumnsError, match="hadm_id"):
        split_linked(spark, features_df.drop("hadm_id"), folder)
