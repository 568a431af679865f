"""Shared DuckDB SQL fragments, written for clarity rather than performance."""

from collections.abc import Iterable

from chartprep import presets

WHITESPACE_CHARS = r"\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
WORD_CHAR = r"[\p{L}\p{N}_]"

DISCHARGE_SUMMARIES = "(SELECT * FROM noteevents WHERE category = 'Discharge summary')"
ADMISSIONS_WITH_GENDER = (
    "(SELECT * FROM admissions LEFT JOIN patients USING (subject_id))"
)
ASSIGNED_FEATURES = (
    "(SELECT * FROM feature_extract JOIN frozen_splits USING (subject_id))"
)

# Numeric columns of the feature extract, in schema order.
MEASURES = (
    "text_chars",
    "text_tokens",
    "sentences",
    "chars_per_token",
    "long_note_flag",
    "kw_chronic_disease",
    "kw_symptoms",
    "kw_medications",
    "kw_med_suffix_hits",
    "total_labs",
    "abnormal_lab_count",
    "abnormal_lab_ratio",
    "diagnosis_count",
    "diagnosis_unique_count",
    "comorbidity_score",
    "has_allergies_section",
    "has_medications_section",
    "has_brief_hospital_course",
    "negation_density",
    "age_at_admission",
)
INDICATORS = (
    "gender_f",
    "gender_m",
    "eth_asian",
    "eth_black",
    "eth_hispanic",
    "eth_other",
    "eth_unknown",
    "eth_white",
    "ins_private",
    "ins_public_staff",
    "ins_self_pay",
    "ins_senior_plan",
    "ins_state_aid",
    "adm_elective",
    "adm_emergency",
    "adm_newborn",
    "adm_urgent",
    "lang_english",
    "lang_french",
    "lang_other",
    "lang_spanish",
    "lang_unknown",
)
FEATURES = MEASURES + INDICATORS


def union_all(statements: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({statement})" for statement in statements)


def remove_deid_markers(text: str) -> str:
    return rf"regexp_replace({text}, '\[\*\*[^\]]*\*\*\]', '', 'g')"


def normalize_whitespace(text: str) -> str:
    return f"trim(regexp_replace(replace(coalesce({text}, ''), chr(0), ''), '[{WHITESPACE_CHARS}]+', ' ', 'g'), ' ')"


def trim_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def lowercase(text: str) -> str:
    return f"lower(coalesce({text}, ''))"


def token_count(text: str) -> str:
    return f"len(regexp_extract_all(coalesce({text}, ''), '[^{WHITESPACE_CHARS}]+'))"


def sentence_count(text: str) -> str:
    segments = f"string_split_regex(coalesce({text}, ''), '[.!?]')"
    return f"len(list_filter({segments}, lambda piece: regexp_matches(piece, '[^{WHITESPACE_CHARS}]')))"


def substring_count(text: str, substring: str) -> str:
    return f"(len(string_split({text}, {substring})) - 1)"


def term_count(text: str, terms: Iterable[str]) -> str:
    """Build SQL to count all occurrences of ``terms``, which may be single words or phrases."""
    words = [term for term in terms if " " not in term]
    word_matches = f"list_filter(regexp_extract_all({lowercase(text)}, '{WORD_CHAR}+'), lambda word: list_contains({words}, word))"
    phrase_counts = [
        substring_count(lowercase(text), f"'{term}'") for term in terms if " " in term
    ]
    return f"({' + '.join([f'len({word_matches})', *phrase_counts])})"


def keyword_columns(text: str) -> str:
    return ", ".join(
        f"{term_count(text, terms)} AS {name}"
        for name, terms in presets.KEYWORD_LEXICONS.items()
    )


def drug_suffix_count(text: str) -> str:
    tokens = f"regexp_extract_all({lowercase(text)}, '[a-z][a-z-]*')"
    return f"len(list_filter({tokens}, lambda token: regexp_matches(token, '({'|'.join(presets.DRUG_SUFFIXES)})$')))"


def section_flag_columns(text: str) -> str:
    non_word_char = r"[^\p{L}\p{N}_]"
    return ", ".join(
        f"regexp_matches({lowercase(text)}, '(^|{non_word_char})({'|'.join(cues)})({non_word_char}|$)')::TINYINT AS {flag}"
        for flag, cues in presets.SECTION_CUES.items()
    )


def negation_count(text: str) -> str:
    padded = f"' ' || {lowercase(text)} || ' '"
    return (
        "("
        + " + ".join(
            substring_count(padded, f"' {cue} '") for cue in presets.NEGATION_CUES
        )
        + ")"
    )


def ratio_or_zero(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)::DOUBLE"


def parse_integer(text: str) -> str:
    decimal_pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"try_cast(trunc(try_cast({text} AS DECIMAL(38, 18))) AS BIGINT)"
    return f"CASE WHEN regexp_full_match({text}, '{decimal_pattern}') THEN {value} END"


def count_where(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"


def duplicate_count(key: str) -> str:
    return f"(count(*) - count(DISTINCT [{key}]))"


def null_or_nan(value: str) -> str:
    """Build a null-or-NaN predicate.

    NaN is matched as text because DuckDB may evaluate ``isnan`` from Parquet statistics, which exclude NaN.
    """
    return f"({value} IS NULL OR {value}::VARCHAR LIKE '%nan')"


def zero_filled(value: str) -> str:
    return f"CASE WHEN {null_or_nan(value)} THEN 0 ELSE {value}::DOUBLE END"


def cells(table: str, columns: Iterable[str], id_columns: str) -> str:
    """Build SQL to unpivot numeric columns into rows of ``feature``, ``ordinal`` and ``value``."""
    names = list(columns)
    values = ", ".join(f"{name}::DOUBLE" for name in names)
    return f"""(SELECT {id_columns}, unnest({names}) AS feature, unnest(range(1, {len(names) + 1})) AS ordinal,
                       unnest([{values}]) AS value FROM {table})"""


def out_of_range(column: str) -> str:
    bounds = presets.FEATURE_BOUNDS[column]
    return f"({null_or_nan(column)} OR {column} NOT BETWEEN {bounds.low} AND {bounds.high})"


def non_binary(column: str) -> str:
    return f"({column} IS NULL OR {column} NOT IN (0, 1))"


TYPED_EXTRACT = f"""(
SELECT * REPLACE (
    {parse_integer("age_at_admission")} AS age_at_admission,
    {parse_integer("total_labs")} AS total_labs,
    {parse_integer("abnormal_lab_count")} AS abnormal_lab_count,
    {parse_integer("diagnosis_count")} AS diagnosis_count
) FROM cohort_extract
)"""
