"""Check that each query with a SQL equivalent returns the same columns, types and rows as that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from chartprep.queries import (
    bias,
    bias_sql,
    cleaning,
    cleaning_sql,
    cohort,
    cohort_sql,
    features,
    features_sql,
    packing,
    packing_sql,
    profiling,
    profiling_sql,
    quality,
    quality_sql,
    splits,
    splits_sql,
    streams,
    streams_sql,
    text,
    text_sql,
)
from tests.helpers import assert_matches_sql

CASES = [
    (cohort.acquire_cohort, cohort_sql.RAW_COHORT),
    (cohort.acquire_limited_cohort, cohort_sql.LIMITED_COHORT),
    (cohort.refresh_cohort, cohort_sql.REFRESHED_COHORT),
    (cohort.refresh_cohort_demographics, cohort_sql.CORRECTED_COHORT),
    (cohort.longest_discharge_note, cohort_sql.LONGEST_DISCHARGE_NOTE),
    (cohort.admission_demographics, cohort_sql.ADMISSION_DEMOGRAPHICS),
    (cohort.cohort_lab_results, cohort_sql.COHORT_LAB_RESULTS),
    (cohort.cohort_diagnoses, cohort_sql.COHORT_DIAGNOSES),
    (cohort.summarize_labs, cohort_sql.LAB_SUMMARIES),
    (cohort.summarize_diagnoses, cohort_sql.DIAGNOSIS_SUMMARIES),
    (cohort.cohort_attrition, cohort_sql.COHORT_ATTRITION),
    (cohort.linked_patient_groups, cohort_sql.LINKED_PATIENT_GROUPS),
    (cohort.notes_csv_round_trip, cohort_sql.NOTES_AFTER_CSV),
    (cleaning.preprocess_notes, cleaning_sql.CLEANED_NOTES),
    (cleaning.coerce_extract_numbers, cleaning_sql.COERCED_NUMBERS),
    (cleaning.cleaning_summary, cleaning_sql.CLEANING_SUMMARY),
    (text.strip_markers, text_sql.CLEANED_NOTES),
    (text.normalize_text, text_sql.NORMALIZED_NOTES),
    (text.text_shape, text_sql.TEXT_STATS),
    (text.lexicon_counts, text_sql.KEYWORD_COUNTS),
    (text.drug_suffix_count, text_sql.DRUG_SUFFIX_COUNTS),
    (text.section_flags, text_sql.SECTION_FLAGS),
    (text.negation_density, text_sql.NEGATION_DENSITY),
    (text.text_quality_features, text_sql.READABILITY_SCORES),
    (text.custom_lexicon_counts, text_sql.FAMILY_HITS),
    (text.term_frequencies, text_sql.TERM_FREQUENCIES),
    (text.lexicon_coverage, text_sql.FAMILY_COVERAGE),
    (text.extract_sections, text_sql.SECTIONS),
    (text.expand_abbreviations, text_sql.EXPANDED_NOTES),
    (text.abbreviation_usage, text_sql.ABBREVIATION_USAGE),
    (text.structure_discharge_notes, text_sql.STRUCTURED_NOTES),
    (features.engineer_features, features_sql.FEATURE_TABLE),
    (features.engineer_section_features, features_sql.SECTION_FEATURE_TABLE),
    (features.severity_features, features_sql.SEVERITY_FEATURES),
    (features.one_hot_vocabulary, features_sql.ONE_HOT_VOCABULARY),
    (features.one_hot_encode, features_sql.ONE_HOT_ADMISSIONS),
    (features.one_hot_from_train, features_sql.ONE_HOT_FROM_TRAIN),
    (features.decode_one_hot, features_sql.DECODED_CATEGORIES),
    (quality.validate_features, quality_sql.VALIDATION_METRICS),
    (quality.row_issues, quality_sql.ROW_ISSUES),
    (quality.ingest_checks, quality_sql.INGEST_CHECKS),
    (quality.health_checks, quality_sql.HEALTH_CHECKS),
    (quality.one_to_one_violations, quality_sql.ONE_TO_ONE_VIOLATIONS),
    (quality.record_integrity, quality_sql.RECORD_INTEGRITY),
    (quality.overall_quality_score, quality_sql.QUALITY_SCORE),
    (quality.identifier_integrity, quality_sql.IDENTIFIER_INTEGRITY),
    (quality.note_length_outliers, quality_sql.NOTE_LENGTH_OUTLIERS),
    (splits.export_frozen_splits, splits_sql.FROZEN_EXPORT),
    (splits.verify_split_export, splits_sql.HANDOVER_FINDINGS),
    (splits.patient_main_admission_type, splits_sql.MAIN_ADMISSION_TYPES),
    (splits.split_report, splits_sql.SPLIT_REPORT),
    (splits.split_admission_types, splits_sql.SPLIT_ADMISSION_TYPES),
    (splits.split_leakage, splits_sql.SPLIT_LEAKAGE),
    (splits.split_feature_balance, splits_sql.FEATURE_BALANCE),
    (packing.fit_scaler, packing_sql.TRAIN_SCALER),
    (packing.pack_model_data, packing_sql.MODEL_PACK),
    (packing.prepare_new_stays, features_sql.PREPARED_NEW_STAYS),
    (profiling.category_counts, profiling_sql.CATEGORY_COUNTS),
    (profiling.top_categories, profiling_sql.TOP_CATEGORIES),
    (profiling.describe_numeric, profiling_sql.FEATURE_STATISTICS),
    (profiling.describe_cohort, profiling_sql.COHORT_STATISTICS),
    (profiling.null_profile, profiling_sql.NULL_PROFILE),
    (profiling.key_profile, profiling_sql.KEY_PROFILE),
    (profiling.approx_frequent_diagnoses, profiling_sql.FREQUENT_DIAGNOSES),
    (bias.bias_analysis, bias_sql.PLOT_STATISTICS),
    (bias.length_outliers_by_group, bias_sql.LENGTH_OUTLIERS_BY_GROUP),
    (bias.age_lab_trend, bias_sql.AGE_LAB_TREND),
    (bias.age_lab_density, bias_sql.AGE_LAB_DENSITY),
    (bias.group_profile, bias_sql.GROUP_PROFILE),
    (bias.bias_dashboard, bias_sql.INTERSECTION_PROFILE),
    (bias.group_variation, bias_sql.GROUP_VARIATION),
    (bias.overall_bias_score, bias_sql.BIAS_SCORE),
    (bias.lab_testing_by_group, bias_sql.LAB_TESTING_BY_GROUP),
    (bias.keyword_rates_by_group, bias_sql.KEYWORD_RATES_BY_GROUP),
    (streams.stream_clean_notes, streams_sql.CLEANED_SUMMARIES),
    (streams.stream_longest_note, streams_sql.LONGEST_SUMMARIES),
    (streams.stream_merge_deliveries, streams_sql.MERGED_DELIVERIES),
    (streams.stream_new_admissions, streams_sql.PAIRED_SUMMARIES),
    (streams.stream_lab_counts, streams_sql.LAB_COUNTS),
    (streams.stream_bias_monitor, streams_sql.MONTHLY_LENGTHS),
    (streams.stream_validate_features, streams_sql.FEATURE_RANGE_CHECKS),
    (streams.stream_scale_new_patients, streams_sql.SCALED_NEW_PATIENTS),
]


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, awkward_dir):
    """Run the selected comparisons in a thread pool, since a single query on small tables leaves most cores idle."""
    data_dirs = {"sample": data_dir, "awkward": awkward_dir}

    def compare(query, sql, tables):
        return assert_matches_sql(
            query(spark, data_dirs[tables]), sql, data_dirs[tables]
        )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        item.name: pool.submit(compare, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize(
    ("query", "sql"), CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_matches_sql(request, comparisons, query, sql, tables):
    assert (
        comparisons[request.node.name].result() > 0
    ), "two empty results prove nothing"
