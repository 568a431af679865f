import json
import math
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from chartprep.cli import UNUSABLE_INPUT, VALIDATION_FAILED, main
from chartprep.errors import ValidationError
from chartprep.plans.chain import STAGES, ChainSettings, run_pipeline
from chartprep.plans.pack import load_scaler
from chartprep.queries.cohort_sql import RAW_COHORT
from chartprep.queries.features_sql import SECTION_FEATURE_TABLE
from chartprep.queries.packing import sources_to_model_pack
from chartprep.queries.shared_sql import MEASURES, TYPED_EXTRACT
from chartprep.sources.store import read_table, write_table
from tests.helpers import (
    assert_same_rows,
    read_csv_records,
    collect_sorted_rows,
    run_sql,
    load_json,
)


def get_executed_stages(skipped_by_stage):
    return [stage for stage, skipped in skipped_by_stage.items() if not skipped]


def test_pipeline_matches_sql_and_numpy_references(spark, either_dir):
    reference_sql = SECTION_FEATURE_TABLE.replace(
        TYPED_EXTRACT, f"(SELECT hadm_id AS row_id, * FROM ({RAW_COHORT}))"
    )
    stays = run_sql(reference_sql, either_dir).to_pylist()
    indicators = {name for stay in stays for name in stay["indicators"]}
    expected = [
        (
            stay["hadm_id"],
            stay["subject_id"],
            name,
            float(stay[name] or 0 if name in MEASURES else name in stay["indicators"]),
        )
        for stay in stays
        for name in (*MEASURES, *indicators)
    ]
    packed_df = sources_to_model_pack(spark, either_dir)
    assert_same_rows(
        collect_sorted_rows(packed_df, "hadm_id", "subject_id", "feature", "raw_value"),
        sorted(expected),
    )

    packed_pdf = packed_df.toArrow().to_pandas()
    patients = packed_pdf[["subject_id", "split"]].drop_duplicates()
    assert patients.subject_id.is_unique
    assert [(patients.split == name).sum() for name in ("train", "val")] == [
        math.floor(len(patients) * ratio) for ratio in (0.7, 0.15)
    ]
    for _, feature in packed_pdf.groupby("feature"):
        train = feature.raw_value[feature.split == "train"]
        z_scores = (
            (feature.raw_value - train.mean()) / train.std(ddof=0)
            if train.nunique() > 1
            else 0
        )
        assert np.allclose(feature.scaled_value, z_scores)


def test_resume_reruns_only_incomplete_or_stale_stages(spark, tiny_dir, folder):
    settings = ChainSettings.under(tiny_dir, folder)
    run_pipeline(spark, settings, stages=["raw", "cleaned"])
    cleaned_df = read_table(spark, settings.tables["cleaned"])
    # Simulate an interrupted feature stage: data files exist, but the manifest is missing.
    cleaned_df.limit(5).write.parquet(
        f"{settings.tables['features']}/v00000001/parquet"
    )
    with pytest.raises(FileNotFoundError):
        run_pipeline(spark, settings, stages=["splits"])

    assert get_executed_stages(run_pipeline(spark, settings, resume=True)) == list(
        STAGES[2:]
    )
    assert collect_sorted_rows(
        read_table(spark, settings.tables["pack"]), "hadm_id", "cleaned_text"
    ) == collect_sorted_rows(cleaned_df, "hadm_id", "cleaned_text")
    assert get_executed_stages(run_pipeline(spark, settings, resume=True)) == []
    assert get_executed_stages(
        run_pipeline(spark, replace(settings, seed=7), resume=True)
    ) == ["splits", "pack"]

    features = read_table(spark, settings.tables["features"])
    write_table(features.union(features), settings.tables["features"])
    with pytest.raises(ValidationError):
        run_pipeline(spark, settings, resume=True, stages=["validation", "splits"])
    assert get_executed_stages(
        run_pipeline(spark, settings, resume=True, stages=STAGES[:4])
    ) == ["features", "validation"]
    with pytest.raises(ValueError, match="unknown stages"):
        run_pipeline(spark, settings, stages=["train"])


def test_cli_runs_pipeline_with_csv_stage_format(spark, tiny_dir, tmp_path, folder):
    settings = {
        "source_dir": tiny_dir,
        "output_dir": folder,
        "ratios": [0.5, 0.25, 0.25],
        "stage_formats": ["csv"],
        "stratify": True,
        "one_hot_sizes": {"language": 1},
    }
    (tmp_path / "settings.json").write_text(json.dumps(settings))
    assert main(["chain", f"{folder}/settings.json"]) == 0
    report = load_json(f"{folder}/processed/split_report.json")
    assert report["stratified"] and report["ratios"]["val"] == 0.25
    assert (
        read_table(spark, f"{folder}/model/pack").count()
        == report["splits"]["all"]["row_count"]
        > 0
    )
    for stage in ("raw/cohort", "processed/cleaned", "processed/features"):
        assert (
            len(read_csv_records(f"{folder}/{stage}.csv"))
            == read_table(spark, f"{folder}/{stage}").count()
            > 0
        )
    assert Path(f"{folder}/report/validation_report.json").exists()
    assert (
        sum(
            name.startswith("lang_")
            for name in load_scaler(spark, f"{folder}/model").features
        )
        == 2
    )


def test_cli_exits_nonzero_on_failure(spark, tiny_dir, folder, capsys):
    args = [
        "validate",
        f"{tiny_dir}/feature_extract.parquet",
        f"{folder}/report.json",
        f"{folder}/issues",
    ]
    assert (main(args), main([*args, "--strict"])) == (0, VALIDATION_FAILED)
    assert main(["pack", f"{folder}/absent", folder]) == UNUSABLE_INPUT
    with pytest.raises(SystemExit):
        main(["split", "in", "out", "--ratios", "0.7,0.2"])
    assert "three shares" in capsys.readouterr().err
