"""Prepare new patients' stays for inference with the same transformations as the training data."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartprep.errors import require_columns
from chartprep.operators.cleaning import CLEANED_COLUMNS, clean_notes
from chartprep.operators.encoding import Vocabulary, fit_vocabulary, build_one_hot_specs
from chartprep.operators.features import build_features
from chartprep.operators.reshaping import select_existing
from chartprep.operators.scaling import Scaler, fit_scaler, standardize
from chartprep.plans.featurize import VOCABULARY_FILE
from chartprep.presets import ID_COLUMNS, MIN_NOTE_CHARS
from chartprep.sources.files import read_json, write_json
from chartprep.sources.store import (
    STAGE_FORMATS,
    Exports,
    commit,
    read_table,
    require_version,
    stage_empty_version,
    write_table,
)

UNSCALED_TABLE = "unscaled"
PREPARED_TABLE = "prepared"

# Columns of the cleaned table that no feature depends on, or that are derived during cleaning.
_OPTIONAL_COLUMNS = (
    *ID_COLUMNS,
    "marital_status",
    "lab_summary",
    "text_chars",
    "text_tokens",
)


@dataclass(frozen=True)
class Preparation:
    """Preprocessing settings, with the vocabulary and scaler fitted on the training data."""

    settings: Mapping
    vocabulary: Vocabulary
    scaler: Scaler

    def save(self, spark: SparkSession, directory: str) -> None:
        """Write the settings, vocabulary, feature order and scaler as JSON."""
        write_json(spark, f"{directory}/settings.json", self.settings)
        self.vocabulary.save(spark, f"{directory}/{VOCABULARY_FILE}")
        self.scaler.save(spark, directory)

    @classmethod
    def current(cls, spark: SparkSession, state_dir: str) -> "Preparation":
        """Load the latest state saved by ``fit_preparation``. Raises if any state file is missing."""
        version_dir = require_version(spark, state_dir).root
        vocabulary = Vocabulary.load(spark, f"{version_dir}/{VOCABULARY_FILE}")
        return cls(
            read_json(spark, f"{version_dir}/settings.json"),
            vocabulary,
            Scaler.load(spark, version_dir),
        )


def fit_preparation(
    spark: SparkSession,
    source: str | DataFrame,
    assignment: str | DataFrame,
    state_dir: str,
    one_hot_sizes: Mapping[str, int] | None = None,
    with_sections: bool = False,
    min_chars: int = MIN_NOTE_CHARS,
) -> Preparation:
    """Fit a vocabulary and a scaler on the train patients' raw stays, and save them with the settings.

    Any previously saved state is replaced atomically.
    """
    raw_df = read_table(spark, source)
    specs = build_one_hot_specs(one_hot_sizes)
    require_columns(raw_df, ["subject_id"], "the raw cohort")
    train_patients_df = read_table(spark, assignment).filter("split = 'train'")
    cleaned_df = clean_notes(
        raw_df.join(train_patients_df, "subject_id", "left_semi"), min_chars
    )
    vocabulary = fit_vocabulary(cleaned_df, specs)
    settings = {
        "input_columns": [
            name
            for name in CLEANED_COLUMNS
            if name in raw_df.columns and name not in _OPTIONAL_COLUMNS
        ],
        "min_chars": min_chars,
        "with_sections": with_sections,
        "one_hot_sizes": {spec.column: spec.top for spec in specs},
    }
    preparation = Preparation(
        settings,
        vocabulary,
        fit_scaler(build_features(cleaned_df, vocabulary, with_sections)),
    )
    version = stage_empty_version(spark, state_dir)
    preparation.save(spark, version.root)
    commit(spark, version)
    return preparation


def prepare_stays(
    spark: SparkSession,
    source: str | DataFrame,
    state_dir: str,
    output_dir: str,
    formats: Sequence[str] = STAGE_FORMATS,
) -> DataFrame:
    """Transform raw stays into model-ready rows, using only the state fitted on the train split.

    Writes ``prepared`` (IDs, text and scaled features in their saved order) and ``unscaled`` (the same rows before
    scaling). Raises if the input is missing a column that a saved feature depends on.
    """
    state = Preparation.current(spark, state_dir)
    raw_df = read_table(spark, source)
    require_columns(raw_df, state.settings["input_columns"], "the raw cohort")
    cleaned_df = clean_notes(raw_df, state.settings["min_chars"]).withColumn(
        "_text", F.col("cleaned_text")
    )
    features_df = build_features(
        cleaned_df, state.vocabulary, state.settings["with_sections"]
    )
    output_columns = [*ID_COLUMNS, "cleaned_text", *state.scaler.features]
    selected_df = select_existing(
        features_df.withColumnRenamed("_text", "cleaned_text"), output_columns
    )
    unscaled_df = write_table(selected_df, f"{output_dir}/{UNSCALED_TABLE}")
    prepared_df = standardize(unscaled_df, state.scaler)
    return write_table(
        prepared_df,
        f"{output_dir}/{PREPARED_TABLE}",
        formats,
        quote_all=False,
        exports=Exports(["csv"]),
    )
