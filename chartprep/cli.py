"""Run a batch job from the command line: ``python -m chartprep JOB ...``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from chartprep.errors import MissingColumnsError, DuplicateKeyError, ValidationError
from chartprep.operators.encoding import build_one_hot_specs
from chartprep.operators.splitting import SplitRatios
from chartprep.plans import (
    acquire,
    bias,
    chain,
    featurize,
    pack,
    prepare,
    preprocess,
    refresh,
    split,
    structure,
    terms,
    update,
    validate,
)
from chartprep.session import build_session
from chartprep.sources.store import FORMATS, restore_exports

# Exit codes.
UNUSABLE_INPUT = 1
VALIDATION_FAILED = 2

logger = logging.getLogger(__name__)


def _parse_ratios(text: str) -> SplitRatios:
    try:
        train, val, test = map(float, text.split(","))
        return SplitRatios(train, val, test)
    except ValueError as error:
        raise argparse.ArgumentTypeError(
            f"expected three shares that sum to 1, got {text}"
        ) from error


def _parse_one_hot_sizes(text: str) -> dict[str, int]:
    try:
        sizes = {
            column: int(size)
            for column, size in (entry.split("=") for entry in text.split(","))
        }
        build_one_hot_specs(sizes)
        return sizes
    except ValueError as error:
        raise argparse.ArgumentTypeError(
            f"expected sizes such as ethnicity=5,language=3, got {text}"
        ) from error


def _run_pipeline(spark: SparkSession, settings: str, **options) -> None:
    """Run the full pipeline, from the source tables to model-ready datasets."""
    chain.run_pipeline(spark, chain.ChainSettings.load(spark, settings), **options)


# Each argument is passed to the job parameter of the same name. Omitted arguments use the job's defaults.
_ARGUMENTS = {
    "source": {
        "help": "the input: a stored table, a CSV or Parquet file, or a folder of source tables"
    },
    "input_dir": {"help": "folder that holds the splits and the cleaned table"},
    "output_dir": {"help": "folder for the job's tables and reports"},
    "settings": {
        "help": "JSON file with source_dir, output_dir and any other chain settings"
    },
    "abbreviations": {"help": "table of abbreviation and expansion"},
    "lexicon": {"help": "table of term and family"},
    "folder": {
        "help": "folder that holds train.csv, val.csv, test.csv and split_report.json"
    },
    "assignment_table": {"help": "stored table of subject_id and split"},
    "assignment": {"help": "table of subject_id and split"},
    "features": {"help": "a delivered feature table"},
    "cohort": {"help": "the delivered raw cohort that holds the notes"},
    "state_dir": {
        "help": "folder for the settings, vocabulary and scaler learned from train"
    },
    "corrections": {"help": "folder of patient, admission and diagnosis corrections"},
    "delivery": {
        "help": "a name for this delivery; merging the same name again changes nothing"
    },
    "delivered": {"help": "folder of new noteevents and labevents"},
    "run": {"help": "the output folder of an earlier run of the chain"},
    "report_path": {"help": "JSON file for the findings"},
    "issues_table": {"help": "location for the failing rows"},
    "table": {"help": "a stored table, such as out/splits"},
    "--limit": {
        "type": int,
        "help": "keep only this many of the smallest admission ids",
    },
    "--min-chars": {"type": int, "help": "drop notes shorter than this"},
    "--with-sections": {
        "action": "store_true",
        "help": "add section flags and negation density",
    },
    "--vocabulary-path": {
        "help": "reuse the vocabulary in this JSON file, or in this earlier output folder"
    },
    "--one-hot-sizes": {
        "type": _parse_one_hot_sizes,
        "help": "values to keep per column, such as ethnicity=5,language=3",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail for missing critical columns or repeated admissions",
    },
    "--ratios": {
        "type": _parse_ratios,
        "help": "shares of train, val and test, such as 0.7,0.15,0.15",
    },
    "--seed": {"type": int, "help": "seed of the shuffle"},
    "--stratify": {
        "nargs": "?",
        "const": True,
        "metavar": "COLUMN",
        "help": "keep the mix of this column alike in all splits; by default that of the admission types",
    },
    "--checksums": {
        "action": "store_true",
        "help": "add a checksum of each split's CSV to the report",
    },
    "--export": {
        "action": "store_true",
        "help": "keep the current files at train.csv, val.csv and test.csv",
    },
    "--start-from": {"help": "an earlier assignment for the first run to take over"},
    "--parquet": {"action": "store_true", "help": "write Parquet as well as CSV"},
    "--formats": {
        "nargs": "+",
        "choices": FORMATS,
        "help": "formats of the stored table",
    },
    "--resume": {
        "action": "store_true",
        "help": "skip the stages that an earlier attempt finished",
    },
    "--stages": {
        "nargs": "+",
        "choices": chain.STAGES,
        "help": "run only these stages",
    },
}

_FEATURE_OPTIONS = ("--with-sections", "--one-hot-sizes")
_SPLIT_OPTIONS = ("--formats", "--checksums")
_JOBS: dict[str, tuple[Callable, Sequence[str]]] = {
    "chain": (_run_pipeline, ["settings", "--resume", "--stages"]),
    "acquire": (acquire.acquire, ["source", "output_dir", "--limit", "--formats"]),
    "preprocess": (
        preprocess.preprocess,
        ["source", "output_dir", "--min-chars", "--formats"],
    ),
    "featurize": (
        featurize.featurize,
        ["source", "output_dir", *_FEATURE_OPTIONS, "--vocabulary-path", "--formats"],
    ),
    "validate": (
        validate.validate,
        ["source", "report_path", "issues_table", "--strict"],
    ),
    "split": (
        split.split,
        ["source", "output_dir", "--ratios", "--seed", "--stratify", *_SPLIT_OPTIONS],
    ),
    "split-linked": (
        split.split_linked,
        ["source", "output_dir", "--ratios", "--seed", *_SPLIT_OPTIONS],
    ),
    "split-as-assigned": (
        split.split_as_assigned,
        ["source", "assignment", "output_dir", *_SPLIT_OPTIONS],
    ),
    "verify-handover": (split.verify_handover, ["folder"]),
    "pack": (pack.pack, ["input_dir", "output_dir", "--parquet"]),
    "publish": (
        pack.publish,
        ["features", "assignment", "cohort", "output_dir", "--parquet", "--export"],
    ),
    "fit-preparation": (
        prepare.fit_preparation,
        ["source", "assignment", "state_dir", *_FEATURE_OPTIONS],
    ),
    "prepare": (
        prepare.prepare_stays,
        ["source", "state_dir", "output_dir", "--formats"],
    ),
    "analyze-bias": (bias.analyze_bias, ["source", "output_dir"]),
    "report-bias": (bias.report_bias, ["source", "output_dir"]),
    "dashboard": (bias.build_dashboard, ["source", "output_dir"]),
    "audit": (validate.audit, ["source", "output_dir"]),
    "structure": (
        structure.structure,
        ["source", "abbreviations", "output_dir", "--formats"],
    ),
    "count-terms": (
        terms.count_terms,
        ["source", "lexicon", "output_dir", "--formats"],
    ),
    "count-abbreviations": (
        terms.count_abbreviations,
        ["source", "abbreviations", "output_dir"],
    ),
    "refresh": (refresh.refresh, ["source", "output_dir", "delivery"]),
    "update": (update.update_run, ["source", "delivered", "run"]),
    "correct": (refresh.correct, ["source", "corrections", "output_dir"]),
    "correct-run": (update.correct_run, ["source", "corrections", "run"]),
    "extend-split": (
        split.extend_split,
        ["source", "assignment_table", "--ratios", "--seed", "--start-from"],
    ),
    "restore-exports": (restore_exports, ["table"]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "chartprep", description="Prepare hospital notes for modelling."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, (job, arguments) in _JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(job=job)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments, run the selected job and return the exit code."""
    arguments = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("chartprep").setLevel(logging.INFO)
    job = arguments.pop("job")
    try:
        job(build_session(), **arguments)
    except (
        FileExistsError,
        FileNotFoundError,
        MissingColumnsError,
        DuplicateKeyError,
        ValidationError,
    ) as error:
        logger.error("%s", error)
        return (
            VALIDATION_FAILED if isinstance(error, ValidationError) else UNUSABLE_INPUT
        )
    return 0
