"""Splitting stage: split the feature table into train, val and test sets."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chartprep.errors import ValidationError, require_columns
from chartprep.functions.names import named
from chartprep.operators import handover, splitting
from chartprep.operators.reshaping import select_existing, union_with_label
from chartprep.operators.splitting import DEFAULT_RATIOS, SplitRatios
from chartprep.presets import SEED, SPLITS
from chartprep.sources.csv import read_csv_as_text, read_external_csv
from chartprep.sources.files import holds, is_file, literal, read_json
from chartprep.sources.reports import JsonObjectRows, write_report
from chartprep.sources.scratch import materialize
from chartprep.sources.store import (
    STAGE_FORMATS,
    Exports,
    PartitionSpec,
    TableVersion,
    commit,
    get_current_version,
    read_table,
    stage_table,
    write_table,
)
from chartprep.sources.tables import create_small_dataframe

SPLITS_TABLE = "splits"
REPORT_FILE = "split_report.json"
SPLIT_PARTITIONING = PartitionSpec("split", SPLITS)

logger = logging.getLogger(__name__)


def _read_row_fingerprints(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read each split's CSV file or directory as text and return its row fingerprints, labeled by ``split``."""

    def read_fingerprints(path: str) -> DataFrame:
        if not (is_file(spark, path) or holds(spark, path, "*.{csv,csv.gz}")):
            raise FileNotFoundError(f"no CSV at {path}")
        df = read_csv_as_text(spark, literal(path), keep_malformed=True)
        return handover.compute_row_fingerprints(df, malformed=df.columns[-1])

    return union_with_label(
        {name: read_fingerprints(path) for name, path in paths.items()}, "split"
    )


def save_split_report(
    spark: SparkSession,
    version: TableVersion,
    splits_df: DataFrame,
    rejected_count: int = 0,
) -> None:
    """Build the split report from ``splits_df`` and write it to the staged version's directory."""
    context = {**version.details["settings"], "rejected_rows": rejected_count}
    if context.get("checksums"):
        fingerprints_df = _read_row_fingerprints(
            spark, {name: version.folder("csv", name) for name in SPLITS}
        )
        checksums = dict(
            fingerprints_df.groupBy("split").agg(handover.checksum()).collect()
        )
        context["checksums"] = {name: checksums.get(name, "0") for name in SPLITS}
    if "admission_type" in splits_df.columns:
        label_counts_df = splitting.count_labels_by_split(splits_df)
        context["admission_types"] = {
            name: JsonObjectRows(
                label_counts_df.filter(F.col("split") == name),
                "admission_type",
                "row_count",
            )
            for name in SPLITS
        }
    write_split_report(
        spark,
        splitting.build_split_report(splits_df).toArrow(),
        version.root,
        **context,
    )


def _write_splits(
    assigned_df: DataFrame, output_dir: str, formats: Sequence[str], **settings
) -> DataFrame:
    if settings["checksums"] and "csv" not in formats:
        raise ValueError(
            "checksums are those of the CSV, so the formats must include it"
        )
    spark = assigned_df.sparkSession
    rejection_metrics = Observation()
    valid_df = assigned_df.observe(
        rejection_metrics, F.count_if(F.isnull("split")).alias("rows")
    ).filter("split IS NOT NULL")
    version = stage_table(
        valid_df,
        f"{output_dir}/{SPLITS_TABLE}",
        formats,
        SPLIT_PARTITIONING,
        quote_all=False,
        details={"settings": settings},
        exports=Exports.into(output_dir, REPORT_FILE, formats=["csv"]),
    )
    if rejected_count := rejection_metrics.get["rows"]:
        logger.warning(
            "Rejected %d rows without a subject_id or a split", rejected_count
        )
    # The report needs only a few narrow columns, so avoid parsing the CSV that was just written.
    save_split_report(
        spark,
        version,
        version.read(spark) if "parquet" in formats else assigned_df,
        rejected_count,
    )
    return commit(spark, version).read(spark)


def _resolve_stratum(
    features_df: DataFrame, stratify: bool | str
) -> tuple[str | None, Column | None]:
    """Return the stratification column name and label expression, or ``(None, None)`` if not stratifying."""
    if not stratify:
        return None, None
    stratify_column = "admission_type" if stratify is True else stratify
    if (
        label := splitting.resolve_label_column(features_df, stratify_column)
    ) is not None:
        return stratify_column, label
    if stratify is not True:
        require_columns(features_df, [stratify_column], "the table to stratify")
    logger.warning(
        "Found neither admission_type nor its indicators; splitting without stratification"
    )
    return None, None


def split(
    spark: SparkSession,
    source: str | DataFrame,
    output_dir: str,
    ratios: SplitRatios = DEFAULT_RATIOS,
    seed: int = SEED,
    stratify: bool | str = False,
    formats: Sequence[str] = STAGE_FORMATS,
    checksums: bool = False,
) -> DataFrame:
    """Split a table into train, val and test sets by patient.

    Writes ``splits`` and exports it to ``output_dir`` as ``train.csv``, ``val.csv`` and ``test.csv`` (directories of
    part files with all input columns), alongside ``split_report.json``. A rerun replaces all four together, and an
    interrupted write leaves them unchanged. With ``checksums``, the CSV is read back before the commit, and the report
    includes a checksum per split for ``verify_handover``.

    ``stratify`` names a column whose distribution is preserved across the splits, and adds each patient's most frequent
    value as ``stratum``. A one-hot encoded column, such as ``gender`` in a feature table, is decoded from its indicator
    columns. Pass True to stratify by admission type, if available. Rows without a ``subject_id`` are dropped and counted
    in the report. If the input has an ``admission_type`` column, the report also includes its value counts.
    """
    features_df = read_table(spark, source)
    require_columns(features_df, ["subject_id"], "the feature table")
    stratify_column, label = _resolve_stratum(features_df, stratify)
    if stratify_column:
        assigned_df = splitting.split_stratified(
            features_df, label, ratios, seed, keep_rejected=True
        )
    else:
        assigned_df = splitting.split_by_patient(
            features_df, ratios, seed, keep_rejected=True
        )
    settings = {
        "ratios": asdict(ratios),
        "seed": seed,
        "stratified": bool(stratify_column),
        "stratified_by": stratify_column,
    }
    return _write_splits(
        assigned_df, output_dir, formats, **settings, checksums=checksums
    )


def split_linked(
    spark: SparkSession,
    source: str | DataFrame,
    output_dir: str,
    ratios: SplitRatios = DEFAULT_RATIOS,
    seed: int = SEED,
    formats: Sequence[str] = STAGE_FORMATS,
    checksums: bool = False,
) -> DataFrame:
    """Split a feature table, keeping patients linked directly or transitively by shared admissions in the same split.

    An admission recorded under two patients could otherwise leak across splits. Writes the same outputs as ``split``,
    with each patient's ``group_id`` and ``group_size`` as additional columns.
    """
    features_df = read_table(spark, source)
    require_columns(features_df, ["subject_id", "hadm_id"], "the feature table")
    assigned_df = splitting.split_linked(features_df, ratios, seed, keep_rejected=True)
    return _write_splits(
        assigned_df,
        output_dir,
        formats,
        ratios=asdict(ratios),
        seed=seed,
        checksums=checksums,
    )


def split_as_assigned(
    spark: SparkSession,
    source: str | DataFrame,
    assignment: str | DataFrame,
    output_dir: str,
    formats: Sequence[str] = STAGE_FORMATS,
    checksums: bool = False,
) -> DataFrame:
    """Split a table using a saved assignment, so that patients keep their split when the data grows or changes.

    Writes the same outputs as ``split``. The assignment can be any table with ``subject_id`` and ``split``, such as a
    previous ``splits`` table, and must not assign a patient to more than one split. Rows whose patient is not assigned
    to train, val or test are counted as rejected.
    """
    source_df = read_table(spark, source)
    require_columns(source_df, ["subject_id"], "the table to split")
    valid_assignment_df = splitting.validate_assignment(
        read_table(spark, assignment)
    ).filter(F.col("split").isin(*SPLITS))
    assigned_df = splitting.with_split(
        source_df.drop("split"), valid_assignment_df, "left"
    )
    return _write_splits(
        assigned_df, output_dir, formats, preassigned=True, checksums=checksums
    )


def write_split_report(
    spark: SparkSession, report: pa.Table, output_dir: str, **context
) -> None:
    """Store the four rows of a ``split_report``, and any ``context``, as ``split_report.json``."""
    stats_by_split = {row.pop("split"): row for row in report.to_pylist()}
    write_report(
        spark, f"{output_dir}/{REPORT_FILE}", {**context, "splits": stats_by_split}
    )


def read_exported_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Read the splits as a downstream consumer would, using only the three CSV exports and the report.

    Each row includes its ``split`` and that split's reported counts, as ``report_rows`` and ``report_patients``.
    """
    stats_by_split = read_json(spark, f"{folder}/{REPORT_FILE}")["splits"]
    report_key_by_column = {
        "report_rows": "row_count",
        "report_patients": "patient_count",
    }

    def read_split(name: str) -> DataFrame:
        df = read_external_csv(spark, literal(f"{folder}/{name}.csv"))
        return df.withColumns(
            {
                column: F.lit(stats_by_split[name][key]).cast("long")
                for column, key in report_key_by_column.items()
            }
        )

    return union_with_label({name: read_split(name) for name in SPLITS}, "split")


def verify_handover(spark: SparkSession, folder: str, strict: bool = True) -> DataFrame:
    """Verify that train, val and test are complete and have no patient overlap, for example after a transfer.

    Requires only the report and the three CSV exports, which are read once. The directory is not modified.
    The counts detect missing or truncated part files. Checksums, if written, also detect modified values, and are
    unaffected by merging part files or reordering rows. Returns one result row per split. In ``strict`` mode, raises
    ``ValidationError`` if any split fails verification.
    """
    report = read_json(spark, f"{folder}/{REPORT_FILE}")
    stats_by_split = report["splits"]
    checksums = report.get("checksums") or {}
    expected_stats = [
        (
            name,
            stats_by_split[name]["row_count"],
            stats_by_split[name]["patient_count"],
            checksums.get(name),
        )
        for name in SPLITS
    ]
    expected_df = create_small_dataframe(
        spark,
        expected_stats,
        "split STRING, report_rows BIGINT, report_patients BIGINT, report_sum STRING",
    )
    fingerprints_df = materialize(
        _read_row_fingerprints(spark, {name: f"{folder}/{name}.csv" for name in SPLITS})
    )
    results = handover.verify_splits(fingerprints_df, expected_df).toArrow()
    failed_splits = [row for row in results.to_pylist() if not row["is_intact"]]
    if failed_splits and strict:
        raise ValidationError(
            f"the splits in {folder} differ from their report: {failed_splits}",
            results.to_pylist(),
        )
    logger.log(
        logging.WARNING if failed_splits else logging.INFO,
        "Hand-over: %s",
        results.to_pylist(),
    )
    return spark.createDataFrame(results)


def extend_split(
    spark: SparkSession,
    source: str | DataFrame,
    assignment_table: str,
    ratios: SplitRatios = DEFAULT_RATIOS,
    seed: int = SEED,
    start_from: str | DataFrame | None = None,
) -> DataFrame:
    """Add new patients to a stored ``subject_id`` to ``split`` mapping without reassigning existing patients.

    The first run creates the assignment table, initializing it from ``start_from`` if given. Later runs skip the write
    if there are no new patients.
    """
    source_df = read_table(spark, source)
    require_columns(source_df, ["subject_id"], "the feature table")
    if current_version := get_current_version(spark, assignment_table):
        assignment_df = current_version.read(spark)
    elif start_from is not None:
        assignment_df = select_existing(
            read_table(spark, start_from), ["subject_id", "stratum", "split"]
        ).distinct()
    else:
        assignment_df = source_df.selectExpr("subject_id", "'' AS split").limit(0)
    new_assignments_df = splitting.assign_new_patients(
        assignment_df, source_df, ratios, seed
    )
    if current_version and new_assignments_df.isEmpty():
        return assignment_df
    return write_table(
        assignment_df.unionByName(new_assignments_df, allowMissingColumns=True),
        assignment_table,
    )
