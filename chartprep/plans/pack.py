"""Packing stage: build standardized, model-ready datasets from the splits and the cleaned text."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartprep.errors import require_columns
from chartprep.functions.text import char_count
from chartprep.operators.cleaning import with_first_note
from chartprep.operators.reshaping import (
    melt_numeric,
    get_numeric_features,
    select_existing,
    column_name_for_slot,
    union_with_label,
    union_all,
)
from chartprep.operators.scaling import (
    Scaler,
    fit_scaler,
    standardize,
    fill_missing_with_zero,
)
from chartprep.operators.splitting import validate_assignment, with_split
from chartprep.plans.preprocess import CLEANED_TABLE
from chartprep.plans.split import SPLIT_PARTITIONING, SPLITS_TABLE
from chartprep.presets import ID_COLUMNS, SPLITS
from chartprep.sources import files
from chartprep.sources.store import (
    NO_EXPORTS,
    Exports,
    TableVersion,
    commit,
    get_current_version,
    iter_completed_versions,
    read_table,
    require_version,
    stage_table,
)

PACK_TABLE = "pack"
# Export a second copy of the scaler so that the original stays in the version directory.
_EXPORTED_STATE_FILES = ("exported/feature_order.json", "exported/scaler.json")


def _read_named_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    for path in (
        f"{input_dir}/{name}",
        f"{input_dir}/{name}.parquet",
        f"{input_dir}/{name}.csv",
    ):
        if files.exists(spark, path):
            return read_table(spark, path)
    raise FileNotFoundError(f"{input_dir} holds no table named {name}")


def read_splits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all rows with their ``split`` from the splits table, falling back to files named train, val and test."""
    if version := get_current_version(spark, f"{input_dir}/{SPLITS_TABLE}"):
        for name in SPLITS:
            if not files.exists(spark, version.folder(part=name)):
                raise FileNotFoundError(
                    f"the {name} split is missing: {version.folder(part=name)}"
                )
        return version.read(spark).drop("group_id", "group_size")

    split_dfs = {name: _read_named_table(spark, input_dir, name) for name in SPLITS}
    feature_columns = get_numeric_features(split_dfs["train"])
    required_columns = [
        name for name in ID_COLUMNS if name in split_dfs["train"].columns
    ] + feature_columns
    for name, df in split_dfs.items():
        require_columns(df, required_columns, f"the {name} split")
    return union_with_label(
        {
            name: fill_missing_with_zero(
                select_existing(df, required_columns), feature_columns
            )
            for name, df in split_dfs.items()
        },
        "split",
    )


def build_pack_rows(
    rows: DataFrame, add_text: Callable[[DataFrame], DataFrame], scaler: Scaler
) -> DataFrame:
    """Return the IDs, the split, the text joined by ``add_text``, and the scaled features in their saved order."""
    with_text_df = add_text(
        select_existing(rows, [*ID_COLUMNS, "split", *scaler.features])
    )
    return select_existing(
        standardize(with_text_df, scaler),
        [*ID_COLUMNS, "split", "cleaned_text", *scaler.features],
    )


def with_cleaned_text(rows: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Left join each admission's ``cleaned_text``, leaving it null for unmatched rows."""
    # Force a sort-merge join: Spark estimates these two columns as a small fraction of the compressed table
    # and would otherwise broadcast all notes through the driver.
    return rows.join(
        cleaned.select("hadm_id", "cleaned_text").hint("merge"), "hadm_id", "left"
    )


def save_scaler(spark: SparkSession, version: TableVersion, scaler: Scaler) -> None:
    """Write the feature order and the scaler to the directory of a staged pack version."""
    scaler.save(spark, version.root)
    if version.exports:
        scaler.save(spark, f"{version.root}/exported")


def _write_pack(
    rows: DataFrame, add_text: Callable, output_dir: str, parquet: bool, export: bool
) -> DataFrame:
    require_columns(rows, ["hadm_id", "split"], "the splits")
    spark = rows.sparkSession
    scaler = fit_scaler(rows.filter("split = 'train'"))
    formats = ["parquet", "csv"] if parquet else ["csv"]
    exports = (
        Exports.into(output_dir, *_EXPORTED_STATE_FILES, formats=formats)
        if export
        else NO_EXPORTS
    )
    pack_df = build_pack_rows(rows, add_text, scaler)
    version = stage_table(
        pack_df,
        f"{output_dir}/{PACK_TABLE}",
        formats,
        SPLIT_PARTITIONING,
        quote_all=False,
        exports=exports,
    )
    save_scaler(spark, version, scaler)
    return commit(spark, version).read(spark)


def pack(
    spark: SparkSession, input_dir: str, output_dir: str, parquet: bool = False
) -> DataFrame:
    """Join note text to each split and standardize the features with a scaler fitted on the train split only.

    Reads ``splits`` and ``cleaned`` from ``input_dir`` and writes a new version of ``pack`` to ``output_dir``. Exports
    ``train.csv``, ``val.csv`` and ``test.csv`` (plus Parquet equivalents if ``parquet`` is set), along with
    ``feature_order.json`` and ``scaler.json``. A rerun replaces all outputs together.
    """
    splits_df = read_splits(spark, input_dir)
    cleaned_df = _read_named_table(spark, input_dir, CLEANED_TABLE)
    require_columns(cleaned_df, ["hadm_id", "cleaned_text"], "the cleaned table")
    return _write_pack(
        splits_df,
        partial(with_cleaned_text, cleaned=cleaned_df),
        output_dir,
        parquet,
        export=True,
    )


def publish(
    spark: SparkSession,
    features: str | DataFrame,
    assignment: str | DataFrame,
    cohort: str | DataFrame,
    output_dir: str,
    parquet: bool = False,
    export: bool = False,
) -> DataFrame:
    """Publish the given features, joined with their split assignment and cleaned notes, as a new pack version.

    The rows, feature order and scaler are committed atomically. ``pack/_current.json`` always points to the current
    version, and earlier versions are immutable, so a model can keep training on one. With ``export``, the current
    files are placed at the fixed paths used by ``pack`` instead, and are moved when superseded. The assignment may
    contain duplicate patients, but must not assign a patient to more than one split.
    """
    assigned_df = with_split(
        read_table(spark, features), validate_assignment(read_table(spark, assignment))
    )
    return _write_pack(
        assigned_df,
        partial(with_first_note, raw=read_table(spark, cohort)),
        output_dir,
        parquet,
        export,
    )


def read_pack(
    spark: SparkSession, output_dir: str, version: int | None = None
) -> tuple[DataFrame, Scaler]:
    """Return the rows and the scaler of a pack version, defaulting to the current version."""
    pack_version = require_version(spark, f"{output_dir}/{PACK_TABLE}", version)
    return pack_version.read(spark), Scaler.load(spark, pack_version.root)


def load_scaler(spark: SparkSession, model_dir: str) -> Scaler:
    """Load the current pack's scaler from ``model_dir``, or a standalone scaler if there is no pack."""
    current_version = get_current_version(spark, f"{model_dir}/{PACK_TABLE}")
    return Scaler.load(spark, current_version.root if current_version else model_dir)


def read_pack_history(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return every version's scaled values with the mean and standard deviation used, for comparing releases."""
    table_path = f"{output_dir}/{PACK_TABLE}"
    current_version_number = require_version(spark, table_path).number

    def unpivot_version(version_number: int) -> DataFrame:
        pack_df, scaler = read_pack(spark, output_dir, version_number)
        passthrough_columns = [
            name for name in ID_COLUMNS if name in pack_df.columns
        ] + ["split", "text_length"]
        mean, std = (
            F.get(
                F.lit([statistic[name] for name in scaler.features]).cast(
                    "array<double>"
                ),
                "slot",
            )
            for statistic in (scaler.mean, scaler.std)
        )
        return melt_numeric(
            pack_df.withColumn("text_length", char_count("cleaned_text")),
            scaler.features,
            passthrough_columns,
        ).select(
            F.lit(version_number).cast("long").alias("version"),
            *passthrough_columns,
            column_name_for_slot(scaler.features).alias("feature"),
            F.col("value").alias("scaled_value"),
            mean.alias("mean"),
            std.alias("std"),
            F.lit(version_number == current_version_number).alias("is_current"),
        )

    return union_all(
        unpivot_version(version.number)
        for version in iter_completed_versions(spark, table_path)
        if version.number <= current_version_number
    )
