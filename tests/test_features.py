"""Tests for the featurization job and one-hot encoding. All notes are synthetic."""

import pytest

from chartprep.errors import MissingColumnsError
from chartprep.operators.encoding import Vocabulary, decode, encode, fit_vocabulary
from chartprep.operators.features import BASE_FEATURES, SECTION_FEATURES, with_severity
from chartprep.plans.featurize import featurize, load_vocabulary
from chartprep.presets import OneHot
from chartprep.queries.cleaning import load_cleaned_extract
from chartprep.sources.store import get_current_version, write_table
from tests.helpers import read_csv_records, collect_sorted_rows


@pytest.fixture
def kinds(table):
    return lambda *values: table("id BIGINT, kind STRING", *enumerate(values))


def get_indicator_counts(vocabulary):
    return {indicator.name: indicator.row_count for indicator in vocabulary.indicators}


def test_null_is_ranked_as_unknown_and_rare_categories_map_to_other(kinds):
    df = kinds("a", "a", "a", None, None, "b")
    vocabulary = fit_vocabulary(df, [OneHot("kind", 2, "p"), OneHot("absent", 2, "q")])
    assert list(get_indicator_counts(vocabulary).items()) == [
        ("p_OTHER", 1),
        ("p_UNKNOWN", 2),
        ("p_a", 3),
    ]
    assert collect_sorted_rows(encode(df, vocabulary))[2:] == [
        (2, 0, 0, 1),
        (3, 0, 1, 0),
        (4, 0, 1, 0),
        (5, 1, 0, 0),
    ]


def test_other_indicator_is_added_only_when_needed_and_merges_with_literal_other(kinds):
    specs = [OneHot("kind", 2, "p")]
    assert get_indicator_counts(fit_vocabulary(kinds("a", "b"), specs)) == {
        "p_a": 1,
        "p_b": 1,
    }
    assert get_indicator_counts(
        fit_vocabulary(kinds("a"), specs, always_other=True)
    ) == {"p_OTHER": 0, "p_a": 1}
    assert get_indicator_counts(
        fit_vocabulary(kinds("OTHER", "OTHER", "c", "b"), specs)
    ) == {"p_OTHER": 3, "p_b": 1}


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_edge_case_categories_get_unique_column_names(
    spark, kinds, folder, file_format
):
    values = ["a", "A", "a__2", "a ", "", "N.A.", "`q`", "${env:HOME}", 'x/y, "z"']
    df = kinds(*values)
    fit_vocabulary(df, [OneHot("kind", 9, "p")]).save(
        spark, f"{folder}/vocabulary.json"
    )
    vocabulary = Vocabulary.load(spark, f"{folder}/vocabulary.json")
    stored = write_table(encode(df, vocabulary), f"{folder}/encoded", [file_format])
    assert len({name.lower() for name in stored.columns}) == 1 + len(values)
    assert collect_sorted_rows(stored.select("id", vocabulary.encoded_labels())) == [
        (i, [f"p_{v}"]) for i, v in enumerate(values)
    ]


def test_decode_handles_invalid_indicators(table):
    df = table(
        "adm_a TINYINT, adm_b TINYINT", (0, 1), (0, 0), (1, 2), (None, -1), (None, None)
    )
    assert [row[0] for row in df.select(decode(df, "adm_")).collect()] == [
        "adm_b",
        "adm_a",
        "adm_b",
        "adm_b",
        "adm_OTHER",
    ]


def test_comorbidity_score_falls_back_to_distinct_codes_only_without_count_column(
    table,
):
    stays = table("top_diagnoses STRING, diagnosis_count BIGINT", ("a, b", None))
    columns = ["abnormal_lab_ratio", "diagnosis_unique_count", "comorbidity_score"]
    assert collect_sorted_rows(with_severity(stays), *columns) == [(0.0, 2, None)]
    assert collect_sorted_rows(
        with_severity(stays.drop("diagnosis_count")), *columns
    ) == [(0.0, 2, 2)]
    assert collect_sorted_rows(
        with_severity(stays.drop("top_diagnoses")), *columns
    ) == [(0.0, None, None)]


def test_featurize_writes_columns_in_order_and_sets_five_indicators_per_row(
    spark, tiny_dir, folder
):
    featurize(spark, load_cleaned_extract(spark, tiny_dir), folder, with_sections=True)
    records = read_csv_records(
        get_current_version(spark, f"{folder}/features").folder("csv")
    )
    indicators = list(get_indicator_counts(load_vocabulary(spark, folder)))
    passthrough_columns = [
        "marital_status",
        "age_at_admission",
        "lab_summary",
        "top_diagnoses",
    ]
    assert list(records[0]) == [
        "subject_id",
        "hadm_id",
        *BASE_FEATURES,
        *SECTION_FEATURES,
        *passthrough_columns,
        *indicators,
    ]
    assert {sum(int(record[name]) for name in indicators) for record in records} == {5}


def test_featurize_derives_text_lengths_and_saved_vocabulary_preserves_columns(
    spark, table, folder
):
    schema = "cleaned_text STRING, gender STRING"
    first = featurize(
        spark, table(schema, ("No fever.", "F"), (None, "M")), f"{folder}/first"
    )
    assert collect_sorted_rows(
        first, "text_chars", "text_tokens", "kw_symptoms", "gender_F"
    ) == [(0, 0, 0, 0), (9, 2, 1, 1)]
    second = featurize(
        spark,
        table(schema, ("x", "M")),
        f"{folder}/second",
        vocabulary_path=f"{folder}/first",
    )
    assert second.columns == first.columns


def test_featurize_raises_on_missing_input_or_text_column(spark, table, folder):
    with pytest.raises(FileNotFoundError):
        featurize(spark, f"{folder}/absent", folder)
    with pytest.raises(MissingColumnsError, match="cleaned_text"):
        featurize(spark, table("hadm_id BIGINT", (1,)), folder)
