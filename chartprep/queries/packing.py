"""Queries for model-ready data and a baseline model. Pass ``output_dir`` to persist artifacts for later runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartprep.functions.names import quoted
from chartprep.operators import scaling
from chartprep.operators.baseline import BaselineModel, fit_baseline
from chartprep.operators.encoding import Vocabulary
from chartprep.operators.reshaping import (
    get_numeric_features,
    column_name_for_slot,
    union_all,
)
from chartprep.plans.chain import ChainSettings, run_pipeline
from chartprep.plans.featurize import VOCABULARY_FILE
from chartprep.plans.pack import publish, read_pack
from chartprep.plans.prepare import UNSCALED_TABLE, fit_preparation, prepare_stays
from chartprep.plans.update import Delivery, correct_run, update_run
from chartprep.presets import INDICATOR_PREFIXES
from chartprep.queries.cohort import split_at_date
from chartprep.queries.splits import load_assigned_features
from chartprep.sources.scratch import create_scratch_folder
from chartprep.sources.store import read_table, require_version
from chartprep.sources.tables import Hospital, read_sources, create_small_dataframe


def fit_scaler(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a scaler on the frozen train split, returning each feature's ordinal, mean and standard deviation."""
    scaler = scaling.fit_scaler(
        load_assigned_features(spark, data_dir).filter("split = 'train'")
    )
    scaler.save(spark, output_dir or create_scratch_folder(spark, "scaler"))
    rows = [
        (name, ordinal, scaler.train_rows, scaler.mean[name], scaler.std[name])
        for ordinal, name in enumerate(scaler.features, start=1)
    ]
    return create_small_dataframe(
        spark,
        rows,
        "feature STRING, ordinal BIGINT, train_rows BIGINT, mean DOUBLE, std DOUBLE",
    )


def pack_model_data(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardize the feature extract using the frozen train split, join the cleaned notes and publish the result."""
    inputs = read_sources(
        spark, data_dir, "feature_extract", "frozen_splits", "cohort_extract"
    )
    return publish(
        spark, *inputs, output_dir or create_scratch_folder(spark, "pack"), export=True
    )


def _melt_raw_and_scaled(
    raw: DataFrame, scaled: DataFrame, features: Sequence[str], vocabulary: Vocabulary
) -> DataFrame:
    """Unpivot to one row per stay and ``feature``, with ``ordinal``, ``raw_value`` and ``scaled_value`` columns."""
    labels = {indicator.name: indicator.label for indicator in vocabulary.indicators}
    values = F.array(*map(quoted, features))
    join_key = F.struct("hadm_id").alias("stay")
    raw_values = scaling.fill_missing_with_zero(raw, features).select(
        join_key, values.alias("raw_value")
    )
    return (
        scaled.select("*", join_key, values.alias("scaled_value"))
        .join(raw_values, "stay")
        .selectExpr(
            "*", "posexplode(arrays_zip(raw_value, scaled_value)) AS (slot, pair)"
        )
        .drop("raw_value", "scaled_value")
        .withColumn(
            "feature",
            column_name_for_slot([labels.get(name, name) for name in features]),
        )
        .selectExpr("*", "slot + 1L AS ordinal", "pair.*")
    )


def _read_melted_features(
    spark: SparkSession, settings: ChainSettings, version: int | None = None
) -> DataFrame:
    """Read the pipeline's raw and scaled features in long format at ``version``, defaulting to the current one."""
    features = require_version(spark, settings.tables["features"], version)
    model_pack, scaler = read_pack(spark, settings.model_dir, version)
    vocabulary = Vocabulary.load(spark, features.locate(VOCABULARY_FILE))
    melted = _melt_raw_and_scaled(
        features.read(spark), model_pack, scaler.features, vocabulary
    )
    return melted.select(
        "subject_id", "hadm_id", "split", "feature", "raw_value", "scaled_value"
    )


def _union_initial_and_updated_runs(
    spark: SparkSession, settings: ChainSettings
) -> DataFrame:
    """Union ``_read_melted_features`` for the initial run and its first update, labelled by ``run_no``."""
    return union_all(
        _read_melted_features(spark, settings, run).selectExpr(f"{run}L AS run_no", "*")
        for run in (1, 2)
    )


def sources_to_model_pack(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline and return each admission's split and raw and scaled features in long format."""
    settings = ChainSettings.under(
        data_dir, output_dir or create_scratch_folder(spark, "chain")
    )
    run_pipeline(spark, settings)
    return _read_melted_features(spark, settings)


def refresh_model_pack(
    spark: SparkSession, data_dir: str, since: str = "2124-01-01"
) -> DataFrame:
    """Return the ``sources_to_model_pack`` output before and after merging notes and labs from ``since`` onward."""
    history, increment = split_at_date(Hospital.from_folder(spark, data_dir), since)
    folder = create_scratch_folder(spark, "update")
    settings = ChainSettings.under(history, folder)
    run_pipeline(spark, settings)
    update_run(spark, history, Delivery(increment.notes, increment.labs), folder)
    return _union_initial_and_updated_runs(spark, settings)


def refresh_pack_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``sources_to_model_pack`` output before and after patient, admission and diagnosis corrections."""
    settings = ChainSettings.under(data_dir, create_scratch_folder(spark, "corrected"))
    run_pipeline(spark, settings)
    correct_run(spark, data_dir, data_dir, settings)
    return _union_initial_and_updated_runs(spark, settings)


def prepare_new_stays(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save preprocessing state on the frozen train split, then apply it to stays of unassigned patients."""
    stays, frozen_splits = read_sources(
        spark, data_dir, "cohort_extract", "frozen_splits"
    )
    folder = output_dir or create_scratch_folder(spark, "prepared")
    state = fit_preparation(
        spark,
        stays,
        frozen_splits,
        f"{folder}/state",
        {"ethnicity": 5},
        with_sections=True,
    )
    new_stays = stays.filter("subject_id IS NOT NULL").join(
        frozen_splits, "subject_id", "left_anti"
    )
    prepared = prepare_stays(spark, new_stays, f"{folder}/state", folder)
    raw = read_table(spark, f"{folder}/{UNSCALED_TABLE}")
    melted = _melt_raw_and_scaled(
        raw, prepared, state.scaler.features, state.vocabulary
    )
    return melted.select(
        "subject_id", "hadm_id", "feature", "ordinal", "raw_value", "scaled_value"
    )


def baseline_emergency_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a baseline model on the train split, then predict each held-out admission's emergency probability."""
    labelled = load_assigned_features(spark, data_dir).filter("adm_emergency IN (0, 1)")
    feature_columns = [
        name
        for name in get_numeric_features(labelled)
        if not name.startswith(INDICATOR_PREFIXES)
    ]
    folder = output_dir or create_scratch_folder(spark, "model")
    fit_baseline(
        labelled.filter("split = 'train'"), "adm_emergency", feature_columns
    ).save(spark, folder)
    scored = BaselineModel.load(spark, folder).score(
        labelled.filter("split IN ('val', 'test')")
    )
    return scored.selectExpr("row_id", "split", "adm_emergency AS label", "probability")
