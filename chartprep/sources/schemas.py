"""Schemas for the input tables."""

from chartprep.presets import INDICATOR_PREFIXES, KEYWORD_LEXICONS, SECTION_CUES

TABLE_SCHEMAS = {
    "patients": "subject_id BIGINT, gender STRING, dob TIMESTAMP_NTZ",
    "admissions": """hadm_id BIGINT, subject_id BIGINT, ethnicity STRING, insurance STRING, language STRING,
        marital_status STRING, admission_type STRING, admittime TIMESTAMP_NTZ""",
    "noteevents": """row_id BIGINT, subject_id BIGINT, hadm_id BIGINT, charttime TIMESTAMP_NTZ, category STRING,
        text STRING""",
    "labevents": "hadm_id BIGINT, itemid BIGINT, value STRING, valueuom STRING, flag STRING, charttime TIMESTAMP_NTZ",
    "d_labitems": "itemid BIGINT, label STRING",
    "diagnoses_icd": "hadm_id BIGINT, icd9_code STRING, seq_num BIGINT",
    "frozen_splits": "subject_id BIGINT, split STRING",
    "term_lexicon": "term STRING, family STRING",
    "abbreviations": "abbreviation STRING, expansion STRING",
}
# Each correction contains a full record of its target table.
TABLE_SCHEMAS |= {
    f"{entity}_corrections": f"revision BIGINT, {TABLE_SCHEMAS[table]}, withdrawn BOOLEAN"
    for entity, table in {
        "patient": "patients",
        "admission": "admissions",
        "diagnosis": "diagnoses_icd",
    }.items()
}

# Stage table columns by data type, excluding indicator and string columns.
_STAGE_COLUMNS = {
    "bigint": (
        "row_id",
        "subject_id",
        "hadm_id",
        "original_length",
        "cleaned_length",
        "age_at_admission",
        "total_labs",
        "abnormal_lab_count",
        "diagnosis_count",
        "text_chars",
        "text_tokens",
        "sentences",
        *KEYWORD_LEXICONS,
        "kw_med_suffix_hits",
        "diagnosis_unique_count",
        "comorbidity_score",
    ),
    "double": ("chars_per_token", "abnormal_lab_ratio", "negation_density"),
    "smallint": ("long_note_flag",),
    "tinyint": tuple(SECTION_CUES),
    "timestamp_ntz": ("admittime", "charttime", "dob"),
}


def get_stage_column_type(name: str) -> str:
    """Return the declared data type of a column in a raw, cleaned or feature table."""
    if name.startswith(INDICATOR_PREFIXES):
        return "tinyint"
    return next(
        (data_type for data_type, columns in _STAGE_COLUMNS.items() if name in columns),
        "string",
    )
