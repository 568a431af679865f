"""Feature engineering: build the feature table from the cleaned table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from chartprep.errors import require_columns
from chartprep.operators.encoding import Vocabulary, fit_vocabulary, build_one_hot_specs
from chartprep.operators.features import build_features
from chartprep.sources.store import (
    STAGE_FORMATS,
    Exports,
    read_table,
    require_version,
    write_table,
)

FEATURE_TABLE = "features"
VOCABULARY_FILE = "vocabulary.json"


def load_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Load a vocabulary from a JSON file, or from the current feature table in a ``featurize`` output directory."""
    if not path.endswith(".json"):
        path = f"{require_version(spark, f'{path}/{FEATURE_TABLE}').root}/{VOCABULARY_FILE}"
    return Vocabulary.load(spark, path)


def featurize(
    spark: SparkSession,
    source: str | DataFrame,
    output_dir: str,
    with_sections: bool = False,
    vocabulary_path: str | None = None,
    formats: Sequence[str] = STAGE_FORMATS,
    one_hot_sizes: Mapping[str, int] | None = None,
) -> DataFrame:
    """Derive text statistics, keyword counts, severity measures and one-hot demographics from the cleaned table.

    Writes ``features`` with its ``vocabulary.json``. ``with_sections`` adds section flags and negation density, and
    ``one_hot_sizes`` sets the number of categories kept per column. Pass an earlier run's output directory or
    vocabulary file as ``vocabulary_path`` to reuse its indicator columns instead of fitting a new vocabulary.
    """
    cleaned_df = read_table(spark, source)
    require_columns(cleaned_df, ["cleaned_text"], "the cleaned table")
    specs = build_one_hot_specs(one_hot_sizes)
    vocabulary = (
        load_vocabulary(spark, vocabulary_path)
        if vocabulary_path
        else fit_vocabulary(cleaned_df, specs)
    )
    return write_table(
        build_features(cleaned_df, vocabulary, with_sections),
        f"{output_dir}/{FEATURE_TABLE}",
        formats,
        save_state=lambda session, version_dir: vocabulary.save(
            session, f"{version_dir}/{VOCABULARY_FILE}"
        ),
        exports=Exports(["csv"]),
    )
