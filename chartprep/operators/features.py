"""Build the feature table from the cleaned table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartprep.errors import require_columns
from chartprep.functions.numbers import bounded_ratio
from chartprep.functions.text import distinct_item_count
from chartprep.operators import text_features
from chartprep.operators.cleaning import NUMBER_COLUMNS, coerce_numbers
from chartprep.operators.encoding import Vocabulary, encode
from chartprep.operators.reshaping import select_existing
from chartprep.presets import ID_COLUMNS, KEYWORD_LEXICONS, SECTION_CUES

BASE_FEATURES = (
    "text_chars",
    "text_tokens",
    "sentences",
    "chars_per_token",
    "long_note_flag",
    *KEYWORD_LEXICONS,
    "kw_med_suffix_hits",
    "total_labs",
    "abnormal_lab_count",
    "abnormal_lab_ratio",
    "diagnosis_count",
    "diagnosis_unique_count",
    "comorbidity_score",
)
SECTION_FEATURES = (*SECTION_CUES, "negation_density")


def with_severity(df: DataFrame) -> DataFrame:
    """Add ``abnormal_lab_ratio``, ``diagnosis_unique_count`` and ``comorbidity_score``; fill null lab counts with 0.

    The score is ``diagnosis_count``, even when null. The distinct code count is used only if that column is absent.
    """
    columns = set(df.columns)
    stays = coerce_numbers(df)
    if columns >= {"total_labs", "abnormal_lab_count"}:
        stays = stays.fillna({"total_labs": 0, "abnormal_lab_count": 0})
        ratio = bounded_ratio("abnormal_lab_count", "total_labs")
    else:
        ratio = F.lit(0.0)
    n_codes = (
        distinct_item_count("top_diagnoses")
        if "top_diagnoses" in columns
        else F.lit(None).cast("long")
    )
    score = F.col("diagnosis_count") if "diagnosis_count" in columns else n_codes
    return stays.withColumns(
        {
            "abnormal_lab_ratio": ratio,
            "diagnosis_unique_count": n_codes,
            "comorbidity_score": score,
        }
    )


def build_features(
    cleaned: DataFrame, vocabulary: Vocabulary, with_sections: bool = False
) -> DataFrame:
    """Build the feature table without the text: ids, base features, section features, other columns, then indicators.

    With a fitted vocabulary all transformations are row-wise, so this needs no shuffle and supports streaming.
    """
    require_columns(
        cleaned, ["cleaned_text", *vocabulary.prefixes], "the cleaned table"
    )
    features = (
        coerce_numbers(cleaned, ["text_chars", "text_tokens", *NUMBER_COLUMNS])
        .transform(text_features.with_shape, "cleaned_text")
        .transform(text_features.with_keyword_counts, "cleaned_text")
        .transform(text_features.with_suffix_hits, "cleaned_text")
        .transform(with_severity)
    )
    if with_sections:
        features = text_features.with_section_flags(features, "cleaned_text")
        features = text_features.with_negation_density(features, "cleaned_text").drop(
            "negations"
        )
    leading_columns = (*ID_COLUMNS, *BASE_FEATURES, *SECTION_FEATURES)
    passthrough_columns = [
        name
        for name in features.columns
        if name not in leading_columns and name != "cleaned_text"
    ]
    return encode(
        select_existing(features, [*leading_columns, *passthrough_columns]), vocabulary
    )
