"""Incrementally apply a delivery of notes and labs, or of corrections, to every stored stage up to the model pack.

Only the admissions affected by the delivery are reassembled, cleaned, featurized and scaled. Each stage replaces their
rows with rows recomputed from the upstream stage, so an admission may be inserted, updated or deleted. The vocabulary,
the scaler and existing split assignments are unchanged, so a model trained on the previous pack remains compatible.

Each table version records the deliveries applied to it, which makes retries idempotent: a stage that already has the
delivery is skipped, and the pack is updated last.
"""

import logging
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from chartprep.operators import cohort
from chartprep.operators.cleaning import standardize_columns, select_valid_stays
from chartprep.operators.features import SECTION_FEATURES, build_features
from chartprep.operators.reshaping import union_all
from chartprep.operators.scaling import Scaler
from chartprep.operators.splitting import SplitRatios, with_split
from chartprep.plans.acquire import save_ingest_report
from chartprep.plans.chain import ChainSettings, run_pipeline
from chartprep.plans.corrections import Corrections, apply_stored_corrections
from chartprep.plans.featurize import VOCABULARY_FILE, load_vocabulary
from chartprep.plans.pack import build_pack_rows, save_scaler, with_cleaned_text
from chartprep.plans.preprocess import save_cleaning_report
from chartprep.plans.split import extend_split, save_split_report
from chartprep.sources.keyed import (
    KeyedTable,
    compute_content_digest,
    stage_replacement,
)
from chartprep.sources.store import TableVersion, commit, read_table, require_version
from chartprep.sources.tables import Hospital, read_sources

_UPDATED_STAGES = ("raw", "cleaned", "features", "splits", "pack")

logger = logging.getLogger(__name__)


class Delivery(NamedTuple):
    """A batch of new notes and labs, with the same schemas as the source tables."""

    notes: DataFrame
    labs: DataFrame


def _get_applied_deliveries(version: TableVersion) -> list[str]:
    return version.details.get("deliveries", [])


def _state_folder(version: TableVersion) -> str:
    """Return the folder for a table's incremental update state. A full rerun of the stage uses a new folder."""
    return f"{version.table}_updates/{version.origin}"


class _PipelineRun:
    """A stored pipeline run, with its source tables and the state tables that aggregate all later deliveries."""

    def __init__(
        self, spark: SparkSession, source: str | Hospital, run: str | ChainSettings
    ):
        self.settings = (
            run if isinstance(run, ChainSettings) else ChainSettings.under(source, run)
        )
        self.stored = {
            stage: require_version(spark, self.settings.tables[stage])
            for stage in _UPDATED_STAGES
        }
        if self.stored["raw"].details.get("limit") is not None:
            raise ValueError(
                "a run with an admission limit is a fixed extract, and cannot be updated"
            )
        self.sources = (
            source
            if isinstance(source, Hospital)
            else Hospital.from_folder(spark, source)
        )
        self.ledger_folder = _state_folder(self.stored["raw"])
        self.notes = KeyedTable(
            f"{self.ledger_folder}/longest_notes", cohort.keep_longest
        )
        self.labs = KeyedTable(
            f"{self.ledger_folder}/lab_tallies", cohort.add_lab_tallies
        )

    def has_merged(self, name: str) -> bool:
        return all(
            name in _get_applied_deliveries(version) for version in self.stored.values()
        )


class _IncrementalUpdate:
    """Applies one delivery to each stage. The delivery must already be recorded in the run's state tables."""

    def __init__(
        self, spark: SparkSession, run: _PipelineRun, admissions: DataFrame, name: str
    ):
        self._spark = spark
        self._run = run
        self._admissions = admissions
        self._name = name
        self._settings = run.settings
        self._stored = run.stored
        self._written: dict[str, TableVersion] = {}

    def carry_through(self, hospital: Hospital) -> None:
        self.raw(hospital)
        self.cleaned()
        self.features()
        run_pipeline(self._spark, self._settings, stages=["validation", "bias"])
        self.splits()
        self.pack()

    def _touched(self, source: str | DataFrame) -> DataFrame:
        """Filter a DataFrame, or a stage's current table, to the admissions affected by the delivery."""
        df = self._stage_rows(source) if isinstance(source, str) else source
        return df.join(self._admissions, "hadm_id", "left_semi")

    def _stage_rows(self, stage: str) -> DataFrame:
        """Read the patch this update wrote for a stage, or the full table if it wrote none.

        A newly written patch has all of the delivery's rows, which avoids reading and shuffling the base table. A patch
        from before a retry may belong to a later delivery, so the full table is needed in that case.
        """
        if stage in self._written:
            return self._written[stage].own_rows(self._spark)
        return read_table(self._spark, self._settings.tables[stage])

    def _replace(
        self,
        stage: str,
        updates: DataFrame,
        save_artifacts: Callable[[TableVersion], None],
    ) -> None:
        base_version = self._stored[stage]
        if self._name in _get_applied_deliveries(base_version):
            return
        logger.info("Stage %s: merging delivery %s", stage, self._name)
        version = stage_replacement(
            base_version,
            self._admissions,
            updates,
            {"deliveries": [*_get_applied_deliveries(base_version), self._name]},
        )
        save_artifacts(version)
        self._written[stage] = commit(self._spark, version)

    def raw(self, hospital: Hospital) -> None:
        """Rebuild the affected admissions from the corrected sources and all delivered notes and labs."""
        spark = self._spark
        notes = self._run.notes
        labs = self._run.labs

        def merge_with_source(
            state_table: KeyedTable, source_df: DataFrame
        ) -> DataFrame:
            delivered = (
                [state_table.read(spark, self._admissions)]
                if state_table.deliveries(spark)
                else []
            )
            return state_table.combine(
                union_all([self._touched(source_df), *delivered])
            )

        updates = cohort.assemble_cohort(
            merge_with_source(notes, cohort.get_discharge_summaries(hospital.notes)),
            cohort.get_unique_stays_for_ids(
                self._admissions, hospital.admissions, hospital.patients
            ),
            cohort.summarize_lab_test_counts(
                merge_with_source(labs, cohort.lab_tallies(hospital.labs)),
                hospital.lab_items,
            ),
            cohort.summarize_diagnoses(self._touched(hospital.diagnoses)),
        )
        self._replace(
            "raw", updates, lambda version: save_ingest_report(spark, version)
        )

    def cleaned(self) -> None:
        def save_report(version: TableVersion) -> None:
            cleaned = version.read(self._spark)
            rows_in = read_table(self._spark, self._settings.tables["raw"]).count()
            rows_out = cleaned.count()
            drop_counts = {"dropped_short": rows_in - rows_out, "dropped_duplicates": 0}
            save_cleaning_report(
                self._spark,
                version,
                cleaned,
                {"rows_in": rows_in, **drop_counts, "rows_out": rows_out},
            )

        stays = select_valid_stays(
            self._touched("raw"),
            self._stored["cleaned"].details["min_chars"],
            deduplicate=False,
        )
        self._replace("cleaned", standardize_columns(stays), save_report)

    def features(self) -> None:
        vocabulary = load_vocabulary(self._spark, self._settings.processed_dir)
        with_sections = set(SECTION_FEATURES) <= set(
            self._stored["features"].schema.names
        )
        updates = build_features(self._touched("cleaned"), vocabulary, with_sections)
        self._replace(
            "features",
            updates,
            lambda version: vocabulary.save(
                self._spark, version.locate(VOCABULARY_FILE)
            ),
        )

    def splits(self) -> None:
        """Update the splits. Assignments persist after deletion, so a reinstated patient returns to the same split."""
        spark = self._spark
        base_version = self._stored["splits"]
        features = self._touched("features")
        split_settings = base_version.details["settings"]
        assignment_table = f"{_state_folder(base_version)}/assignment"
        ratios = SplitRatios(**split_settings["ratios"])
        assignment = extend_split(
            spark,
            features,
            assignment_table,
            ratios,
            split_settings["seed"],
            start_from=base_version.read(spark),
        )
        updates = with_split(features, assignment)
        self._replace(
            "splits",
            updates,
            lambda version: save_split_report(spark, version, version.read(spark)),
        )

    def pack(self) -> None:
        scaler = Scaler.load(self._spark, self._stored["pack"].root)
        texts = self._touched("cleaned")
        updates = build_pack_rows(
            self._touched("splits"),
            lambda scaled: with_cleaned_text(scaled, texts),
            scaler,
        )
        self._replace(
            "pack", updates, lambda version: save_scaler(self._spark, version, scaler)
        )


def update_run(
    spark: SparkSession,
    source: str | Hospital,
    delivered: str | Delivery,
    run: str | ChainSettings,
) -> DataFrame:
    """Merge a delivery of notes and labs into every stored stage of a pipeline run, and return the updated pack.

    ``run`` is the run's output folder or its settings. ``source`` holds the run's original source tables; earlier
    deliveries are stored with the run and must not be added to those tables. ``delivered`` holds ``noteevents`` and
    ``labevents``. New patients are assigned to splits using the run's ratios and seed.

    A delivery is identified by its content digest, so the merge is idempotent. The updated features must pass strict
    validation before the pack changes. An interrupted update leaves the previous pack in place, and a retry
    completes it.
    """
    pipeline_run = _PipelineRun(spark, source, run)
    if isinstance(delivered, str):
        delivered = Delivery(*read_sources(spark, delivered, "noteevents", "labevents"))
    delivery_id = compute_content_digest(delivered)
    if not pipeline_run.has_merged(delivery_id):
        summaries = cohort.get_discharge_summaries(delivered.notes)
        lab_counts = cohort.lab_tallies(delivered.labs)
        pipeline_run.notes.upsert(summaries, delivery_id)
        pipeline_run.labs.upsert(lab_counts, delivery_id)
        hospital = apply_stored_corrections(
            spark, pipeline_run.sources, pipeline_run.ledger_folder
        )
        _IncrementalUpdate(
            spark,
            pipeline_run,
            cohort.get_admission_ids(summaries, lab_counts),
            delivery_id,
        ).carry_through(hospital)
    return read_table(spark, pipeline_run.settings.tables["pack"])


def correct_run(
    spark: SparkSession,
    source: str | Hospital,
    corrections: str | Mapping[str, DataFrame],
    run: str | ChainSettings,
) -> DataFrame:
    """Merge corrected, added and withdrawn records into every stored stage of a run, and return the updated pack.

    ``corrections`` holds any of ``patient_corrections``, ``admission_corrections`` and ``diagnosis_corrections``. For
    each key, the rows with the highest ``revision`` replace the source rows, regardless of arrival order, and apply to
    all later updates. A withdrawn patient's admissions are therefore removed from train, val and test, and later notes
    do not restore them. A reinstated patient returns to their original split. Withdrawal is a soft delete: earlier
    table versions and the state tables still hold the patient's rows.

    See ``update_run`` for ``source``, ``run``, idempotency, validation and retries.
    """
    pipeline_run = _PipelineRun(spark, source, run)
    correction_batch = Corrections.read(spark, corrections)
    if not pipeline_run.has_merged(correction_batch.name):
        correction_batch.record(pipeline_run.ledger_folder)
        hospital = apply_stored_corrections(
            spark, pipeline_run.sources, pipeline_run.ledger_folder
        )
        _IncrementalUpdate(
            spark,
            pipeline_run,
            correction_batch.reached_admissions(hospital),
            correction_batch.name,
        ).carry_through(hospital)
    return read_table(spark, pipeline_run.settings.tables["pack"])
