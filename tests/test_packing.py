import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartprep.errors import MissingColumnsError
from chartprep.operators.baseline import BaselineModel, fit_baseline
from chartprep.operators.scaling import Scaler, fit_scaler, standardize
from chartprep.plans.pack import (
    load_scaler,
    pack,
    read_pack_history,
    publish,
    read_pack,
)
from chartprep.queries.packing import baseline_emergency_model
from chartprep.queries.shared_sql import ASSIGNED_FEATURES, MEASURES
from chartprep.sources import files
from chartprep.sources.store import get_current_version
from tests.helpers import read_csv_records, collect_sorted_rows, run_sql, load_json

INPUT_CSV_FILES = {
    "train.csv": "subject_id,hadm_id,total_labs,top_diagnoses,ins_Self Pay\n1,10,,0401,1\n2,20,4.0,0401,1\n",
    "val.csv": "hadm_id,subject_id,ins_Self Pay,total_labs\n30,3,0,6\n",
    "test.csv": "subject_id,hadm_id,total_labs,ins_Self Pay\n",
    "cleaned.csv": 'hadm_id,cleaned_text\n10,"first, note"\n30,third note\n',
}


def write_input_csvs(tmp_path, **overrides):
    for name, content in {
        **INPUT_CSV_FILES,
        **{f"{name}.csv": content for name, content in overrides.items()},
    }.items():
        if content:
            (tmp_path / name).write_text(content)


def test_scaler_statistics_round_trip_through_save_and_load(spark, table, folder):
    schema = "hadm_id BIGINT, missing BIGINT, nan DOUBLE, constant DOUBLE, infinite DOUBLE, note STRING"
    train = table(
        schema, (1, None, math.nan, 0.1, math.inf, "a"), (2, 4, 4.0, 0.1, 1.0, "b")
    )
    fit_scaler(train).save(spark, folder)
    scaler = Scaler.load(spark, folder)
    assert scaler.mean == {
        "missing": 2,
        "nan": 2,
        "constant": 0.1,
        "infinite": math.inf,
    }
    assert scaler.std == pytest.approx(
        {"missing": 2, "nan": 2, "constant": 0, "infinite": math.nan}, nan_ok=True
    )
    held_out = table(schema, (3, 6, None, 9.0, 9.0, "c"))
    assert collect_sorted_rows(standardize(held_out, scaler)) == [
        (3, 2.0, -1.0, 0.0, 0.0, "c")
    ]


def test_constant_feature_has_zero_std_despite_rounding_error(spark):
    assert fit_scaler(spark.range(0, 4900, 1, 7).select(F.lit(0.1).alias("x"))).std == {
        "x": 0.0
    }


def test_empty_training_set_scales_all_values_to_zero(table):
    scaler = fit_scaler(table("x BIGINT"))
    assert (scaler.train_rows, scaler.mean, scaler.std) == (0, {"x": None}, {"x": None})
    assert collect_sorted_rows(standardize(table("x BIGINT", (5,)), scaler)) == [(0.0,)]


def test_pack_accepts_splits_as_plain_csv_files(spark, tmp_path, folder):
    write_input_csvs(tmp_path)
    packed = pack(spark, folder, f"{folder}/model", parquet=True)
    assert collect_sorted_rows(packed) == [
        (1, 10, "train", "first, note", -1.0, 0.0),
        (2, 20, "train", None, 1.0, 0.0),
        (3, 30, "val", "third note", 2.0, 0.0),
    ]
    version = get_current_version(spark, f"{folder}/model/pack")
    [record] = read_csv_records(version.folder("csv", "val"))
    assert list(record) == [
        "subject_id",
        "hadm_id",
        "cleaned_text",
        "total_labs",
        "ins_Self Pay",
    ]
    assert spark.read.parquet(version.folder("parquet", "test")).columns == list(record)
    assert load_json(f"{version.root}/feature_order.json") == {
        "feature_order": ["total_labs", "ins_Self Pay"]
    }
    assert load_json(f"{version.root}/scaler.json")["std"] == {
        "total_labs": 2,
        "ins_Self Pay": 0,
    }


@pytest.mark.parametrize("stop_at", ["scaler.json", "_manifest.json", "_current.json"])
def test_pack_and_scaler_are_committed_atomically(
    spark, tmp_path, folder, monkeypatch, stop_at
):
    def read_value_and_mean(version=None):
        df, scaler = read_pack(spark, f"{folder}/model", version)
        return df.where("split = 'val'").first().total_labs, scaler.mean["total_labs"]

    write_input_csvs(tmp_path)
    pack(spark, folder, f"{folder}/model")
    write_input_csvs(tmp_path, train=INPUT_CSV_FILES["train.csv"].replace("4.0", "12"))
    original_write = files.write_bytes
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            files,
            "write_bytes",
            lambda *args: 1 / 0 if args[1].endswith(stop_at) else original_write(*args),
        )
        pack(spark, folder, f"{folder}/model")
    assert (
        read_value_and_mean() == (2.0, 2)
        and load_scaler(spark, f"{folder}/model").mean["total_labs"] == 2
    )
    pack(spark, folder, f"{folder}/model")
    assert (read_value_and_mean(), read_value_and_mean(1)) == ((0.0, 6), (2.0, 2))
    assert load_json(f"{folder}/model/pack/_current.json")["folder"] == "v00000003"


def test_pack_exports_splits_and_scaler_to_stable_paths(spark, tmp_path, folder):
    for max_labs, expected_scaled, expected_mean in [("4.0", 2, 2), ("12", 0, 6)]:
        write_input_csvs(
            tmp_path, train=INPUT_CSV_FILES["train.csv"].replace("4.0", max_labs)
        )
        pack(spark, folder, f"{folder}/model", parquet=True)
        assert [
            float(record["total_labs"])
            for record in read_csv_records(f"{folder}/model/val.csv")
        ] == [expected_scaled]
        assert collect_sorted_rows(
            spark.read.parquet(f"{folder}/model/val.parquet"), "total_labs"
        ) == [(expected_scaled,)]
        assert (
            load_json(f"{folder}/model/scaler.json")["mean"]["total_labs"]
            == expected_mean
        )
    with pytest.raises(FileExistsError, match="train.csv"):
        pack(spark, folder, folder)


def test_pack_history_includes_all_published_versions(spark, table, folder):
    features = table(
        "row_id BIGINT, subject_id BIGINT, hadm_id BIGINT, x BIGINT",
        (1, 1, 10, 1),
        (2, 2, 20, 5),
    )
    stays = table(
        "row_id BIGINT, hadm_id BIGINT, cleaned_text STRING", (7, 10, f" {'é' * 60} ")
    )
    for second_patient_split in ("val", "train"):
        assignment = table(
            "subject_id BIGINT, split STRING", (1, "train"), (2, second_patient_split)
        )
        publish(spark, features, assignment, stays, folder)
    assert collect_sorted_rows(
        read_pack_history(spark, folder).drop("subject_id", "hadm_id")
    ) == [
        (1, 1, "train", 60, "x", 0.0, 1.0, 0.0, False),
        (1, 2, "val", None, "x", 0.0, 1.0, 0.0, False),
        (2, 1, "train", 60, "x", -1.0, 3.0, 2.0, True),
        (2, 2, "train", None, "x", 1.0, 3.0, 2.0, True),
    ]


@pytest.mark.parametrize(
    ("changes", "error", "message"),
    [
        ({"val": None}, FileNotFoundError, "val"),
        ({"cleaned": None}, FileNotFoundError, "cleaned"),
        (
            {"test": "subject_id,hadm_id,total_labs\n"},
            MissingColumnsError,
            "test split lacks .* ins_Self Pay",
        ),
        ({"train": "subject_id,total_labs\n1,2\n"}, MissingColumnsError, "hadm_id"),
        ({"train": "subject_id,hadm_id\n1,2\n"}, ValueError, "no numeric feature"),
    ],
)
def test_pack_rejects_incomplete_input(
    spark, tmp_path, folder, changes, error, message
):
    write_input_csvs(tmp_path, **changes)
    with pytest.raises(error, match=message):
        pack(spark, folder, f"{folder}/model")


def compute_auc(labels, scores):
    differences = scores[labels == 1, None] - scores[labels == 0]
    return (np.sign(differences).mean() + 1) / 2


def test_baseline_held_out_auc_is_comparable_to_newtons_method(spark, either_dir):
    predicate = "adm_emergency IN (0, 1) AND split IN ('train', 'val', 'test')"
    features_pdf = run_sql(
        f"SELECT * FROM {ASSIGNED_FEATURES} WHERE {predicate} ORDER BY row_id",
        either_dir,
    ).to_pandas()
    is_train = (features_pdf.split == "train").to_numpy()
    labels = features_pdf.adm_emergency.to_numpy()
    x = np.nan_to_num(features_pdf[list(MEASURES)].to_numpy(float), posinf=0, neginf=0)
    x = np.column_stack(
        [
            np.ones(len(x)),
            (x - x[is_train].mean(0)) / np.maximum(x[is_train].std(0), 1e-12),
        ]
    )
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = (1 + np.tanh(x[is_train] @ weights / 2)) / 2
        weights += (
            np.linalg.pinv((x[is_train].T * p * (1 - p)) @ x[is_train])
            @ x[is_train].T
            @ (labels[is_train] - p)
        )

    ids, _, held_out_labels, probabilities = map(
        np.array,
        zip(
            *collect_sorted_rows(baseline_emergency_model(spark, either_dir)),
            strict=True,
        ),
    )
    assert (
        list(ids) == list(features_pdf.row_id[~is_train])
        and ((probabilities >= 0) & (probabilities <= 1)).all()
    )
    reference_auc = compute_auc(labels[~is_train], x[~is_train] @ weights)
    assert compute_auc(held_out_labels, probabilities) > max(reference_auc - 0.02, 0.5)


def test_baseline_handles_null_and_non_finite_values_and_ignores_held_out_labels(
    spark, table, folder
):
    edge_cases = [(None, 0), (math.nan, 0), (math.inf, 1)]
    train = table(
        "x DOUBLE, y TINYINT",
        *edge_cases,
        *[(float(x), int(x % 7 + x > 22)) for x in range(40)],
    )
    fit_baseline(train, "y", ["x"]).save(spark, folder)
    scored = BaselineModel.load(spark, folder).score(
        table("x DOUBLE, y TINYINT", (None, 1), (39.0, 0), (39.0, 1))
    )
    low_prob, high_prob, flipped_label_prob = [
        row.probability for row in scored.collect()
    ]
    assert low_prob < 0.2 < 0.8 < high_prob == flipped_label_prob
    refit_scored = fit_baseline(train.repartition(3), "y", ["x"]).score(
        table("x DOUBLE", (39.0,))
    )
    assert refit_scored.first().probability == pytest.approx(high_prob, abs=1e-4)
    assert (
        fit_baseline(train.limit(0), "y", ["x"]).score(train).first().probability == 0.5
    )
