"""Resumable end-to-end pipeline from the source tables to model-ready datasets."""

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import SparkSession

from chartprep.operators.splitting import DEFAULT_RATIOS, SplitRatios
from chartprep.plans.acquire import COHORT_TABLE, acquire
from chartprep.plans.bias import BIAS_TABLE, analyze_bias
from chartprep.plans.featurize import FEATURE_TABLE, featurize
from chartprep.plans.pack import PACK_TABLE, pack
from chartprep.plans.preprocess import CLEANED_TABLE, preprocess
from chartprep.plans.split import SPLITS_TABLE, split
from chartprep.plans.validate import validate
from chartprep.presets import SEED
from chartprep.sources.files import read_json, read_marker, write_json
from chartprep.sources.store import get_current_version
from chartprep.sources.tables import Hospital

STAGES = ("raw", "cleaned", "features", "validation", "bias", "splits", "pack")

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ChainSettings:
    """Input and output locations and stage options for the pipeline.

    Stages exchange data as Parquet. Add ``"csv"`` to ``stage_formats`` to also write each stage table as CSV.
    """

    source_dir: str | Hospital
    raw_dir: str
    processed_dir: str
    model_dir: str
    report_dir: str
    admission_limit: int | None = None
    with_sections: bool = True
    ratios: SplitRatios = DEFAULT_RATIOS
    seed: int = SEED
    stratify: bool | str = False
    stage_formats: Sequence[str] = ("parquet",)
    pack_parquet: bool = True
    one_hot_sizes: Mapping[str, int] | None = None

    @classmethod
    def under(
        cls, source_dir: str | Hospital, output_dir: str, **options
    ) -> "ChainSettings":
        """Create settings with all output under ``output_dir``, except for paths overridden in ``options``."""
        default_dirs = {
            f"{name}_dir": f"{output_dir}/{name}"
            for name in ("raw", "processed", "model", "report")
        }
        return cls(source_dir, **{**default_dirs, **options})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ChainSettings":
        """Load settings from a JSON object of arguments to ``under``, with ``ratios`` as a list of three numbers."""
        options = read_json(spark, path)
        return cls.under(
            **{**options, "ratios": SplitRatios(*options.get("ratios", ()))}
        )

    @property
    def tables(self) -> dict[str, str]:
        """Output table path for each stage."""
        return {
            "raw": f"{self.raw_dir}/{COHORT_TABLE}",
            "cleaned": f"{self.processed_dir}/{CLEANED_TABLE}",
            "features": f"{self.processed_dir}/{FEATURE_TABLE}",
            "validation": f"{self.report_dir}/validation_issues",
            "bias": f"{self.report_dir}/{BIAS_TABLE}",
            "splits": f"{self.processed_dir}/{SPLITS_TABLE}",
            "pack": f"{self.model_dir}/{PACK_TABLE}",
        }


class _Stage(NamedTuple):
    """A job with all arguments bound except the Spark session, and the upstream stages it reads from."""

    job: partial
    reads: Sequence[str] = ()


def _build_stages(settings: ChainSettings) -> dict[str, _Stage]:
    tables = settings.tables
    formats = list(settings.stage_formats)
    raw_args = {
        "output_dir": settings.raw_dir,
        "formats": formats,
        "limit": settings.admission_limit,
    }
    common_args = {"output_dir": settings.processed_dir, "formats": formats}
    feature_args = {
        **common_args,
        "with_sections": settings.with_sections,
        "one_hot_sizes": settings.one_hot_sizes,
    }
    report_args = {
        "report_path": f"{settings.report_dir}/validation_report.json",
        "issues_table": tables["validation"],
    }
    split_args = {
        **common_args,
        "ratios": settings.ratios,
        "seed": settings.seed,
        "stratify": settings.stratify,
    }
    pack_args = {
        "input_dir": settings.processed_dir,
        "output_dir": settings.model_dir,
        "parquet": settings.pack_parquet,
    }
    return {
        "raw": _Stage(partial(acquire, source=settings.source_dir, **raw_args)),
        "cleaned": _Stage(
            partial(
                preprocess, source=tables["raw"], keep_intermediate=False, **common_args
            ),
            ["raw"],
        ),
        "features": _Stage(
            partial(featurize, source=tables["cleaned"], **feature_args), ["cleaned"]
        ),
        "validation": _Stage(
            partial(validate, source=tables["features"], strict=True, **report_args),
            ["features"],
        ),
        "bias": _Stage(
            partial(
                analyze_bias, source=tables["cleaned"], output_dir=settings.report_dir
            ),
            ["cleaned"],
        ),
        "splits": _Stage(
            partial(split, source=tables["features"], **split_args), ["features"]
        ),
        "pack": _Stage(partial(pack, **pack_args), ["splits", "cleaned"]),
    }


def _build_completion_record(
    spark: SparkSession, settings: ChainSettings, name: str, stage: _Stage
) -> dict:
    """Return the arguments and input and output versions that must be unchanged for a completed stage to stay valid."""
    versions = {
        table: get_current_version(spark, settings.tables[table])
        for table in (*stage.reads, name)
    }
    return {
        "arguments": {
            argument: repr(value) for argument, value in stage.job.keywords.items()
        },
        "versions": {
            table: version.origin if version else None
            for table, version in versions.items()
        },
    }


def run_pipeline(
    spark: SparkSession,
    settings: ChainSettings,
    resume: bool = False,
    stages: Collection[str] = STAGES,
) -> dict[str, bool]:
    """Run ingestion, cleaning, feature engineering, strict validation, bias analysis, splitting and packing in order.

    Each stage reads the stored output of its upstream stages, so ``stages`` can select any subset. With ``resume``, a
    stage is skipped if it already completed with the same settings and input versions; the source tables are assumed
    to be unchanged, and incremental updates are preserved. Returns whether each stage was skipped.
    """
    if unknown_stages := set(stages) - set(STAGES):
        raise ValueError(
            f"unknown stages {sorted(unknown_stages)}; the stages are {STAGES}"
        )
    skipped = {}
    for name, stage in _build_stages(settings).items():
        if name not in stages:
            continue
        marker_path = f"{settings.tables[name]}.done.json"
        skipped[name] = resume and read_marker(
            spark, marker_path
        ) == _build_completion_record(spark, settings, name, stage)
        logger.info(
            "Stage %s: %s", name, "already finished" if skipped[name] else "running"
        )
        if not skipped[name]:
            stage.job(spark)
            write_json(
                spark,
                marker_path,
                _build_completion_record(spark, settings, name, stage),
            )
    return skipped
