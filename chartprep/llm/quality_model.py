"""Train a text quality classifier on labelled documents and use it to score a corpus.

The model uses only surface-level text features. It is a sum of small lookup tables, so a saved model can be inspected
and plotted.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartprep.llm.additive_model import AdditiveModel, Term, fit_additive_model
from chartprep.llm.batches import arrow_function
from chartprep.llm.corpus import alias_passthrough_columns, sanitize_text
from chartprep.llm.measures import text_measures
from chartprep.operators.joins import join_lookup
from chartprep.sources import files

# Maps each feature name to a SQL expression over ``measures.MEASURES``. Nulls are treated as 0.
FEATURES = {
    "log_words": "ln(1 + n_words)",
    "word_length": "try_divide(word_chars, n_words)",
    "line_length": "try_divide(n_words, n_lines)",
    "repeated_line_share": "try_divide(n_dup_lines, n_lines)",
    "repeated_phrase_share": "try_divide(n_repeat_words, n_words)",
    "distinct_word_share": "try_divide(n_distinct_words, n_words)",
    "echo_word_share": "try_divide(n_echo_words, n_words)",
    "short_word_share": "try_divide(n_short_words, n_words)",
    "symbols_per_word": "try_divide(n_symbols, n_words)",
    "stops_per_word": "try_divide(n_stops, n_words)",
    "commas_per_word": "try_divide(n_commas, n_words)",
    "exclaims_per_word": "try_divide(n_exclaims, n_words)",
    "upper_share": "try_divide(n_upper, word_chars)",
    "lower_share": "try_divide(n_lower, word_chars)",
    "digit_share": "try_divide(n_digits, word_chars)",
}


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(FEATURES))


def quality_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``features`` for each row. Materialize the result to fit and score with one text scan.

    Null and empty texts get all-zero features, and long texts are not truncated. Each input row produces one output
    row, regardless of its id or duplicates. Other columns are ignored, and empty input produces empty output.
    """
    measures_df = alias_passthrough_columns(docs, "doc_id", "text").select(
        "doc_id", text_measures(sanitize_text()).alias("measures")
    )
    features = F.array(
        *[F.coalesce(F.expr(sql), F.lit(0.0)) for sql in FEATURES.values()]
    )
    return measures_df.select("doc_id", "measures.*").select(
        "doc_id", features.alias("features")
    )


def fit_quality_model(
    features: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_train_rows: int = 50_000,
) -> AdditiveModel:
    """Fit on at most ``max_train_rows`` labelled rows, sampled by ``doc_id`` hash. Only the sample is collected.

    Labels other than 0 and 1, and labels with null or unmatched ids, are ignored. Multiple labels for a document are
    averaged. If there are no labels, every score is 0.5. Other columns in either table are ignored.
    """
    valid_labels = alias_passthrough_columns(labels, "doc_id", label).filter(
        F.col(label).isin(0, 1)
    )
    targets = valid_labels.groupBy("doc_id").agg(F.avg(label).alias("target"))
    # Downsample the labels first so the join and final limit stay cheap regardless of label count.
    targets = targets.filter(
        F.pmod(F.xxhash64("doc_id"), max(targets.count(), 1)) < max_train_rows
    )
    labelled_df = join_lookup(
        alias_passthrough_columns(features, "doc_id", "features"), targets, "doc_id"
    )
    sample_df = labelled_df.orderBy(F.xxhash64("doc_id"), "features").limit(
        max_train_rows
    )
    values, targets = (
        column.combine_chunks()
        for column in sample_df.select("features", "target").toArrow().columns
    )
    return fit_additive_model(_to_feature_matrix(values), targets.to_numpy())


def score_quality(features: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` (the probability of label 1) for each row. Identical texts score the same."""

    def score_batch(values: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(_to_feature_matrix(values)))

    return features.select(
        "doc_id", arrow_function(score_batch, pa.float64())("features").alias("score")
    )


def save_model(spark: SparkSession, path: str, model: AdditiveModel) -> None:
    """Write the model's lookup tables as JSON, with bin edges keyed by feature name."""
    names = list(FEATURES)
    terms = [
        {
            "edges": {
                names[feature]: edges.tolist()
                for feature, edges in zip(term.features, term.edges, strict=True)
            },
            "log_odds": term.table.tolist(),
        }
        for term in model.terms
    ]
    files.write_json(spark, path, {"intercept": model.intercept, "terms": terms})


def load_model(spark: SparkSession, path: str) -> AdditiveModel:
    """Load a model written by ``save_model``."""
    payload = files.read_json(spark, path)
    feature_index = list(FEATURES).index

    def parse_term(edges: dict[str, list], log_odds: list) -> Term:
        return Term(
            tuple(map(feature_index, edges)),
            tuple(map(np.array, edges.values())),
            np.array(log_odds),
        )

    return AdditiveModel(
        payload["intercept"], tuple(parse_term(**term) for term in payload["terms"])
    )
