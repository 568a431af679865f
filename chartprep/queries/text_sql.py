"""DuckDB SQL for the queries in ``text``."""

from chartprep.presets import SECTION_CUES, SECTION_HEADINGS, URGENCY_CUES
from chartprep.queries import shared_sql as sql

CLEANED_NOTES = f"""
SELECT row_id, {sql.remove_deid_markers("text")} AS cleaned_text, length(text) AS original_length,
       length(cleaned_text) AS cleaned_length
FROM noteevents
"""

NORMALIZED_NOTES = f"""
SELECT row_id, {sql.normalize_whitespace("text")} AS normalized_text, length(normalized_text) AS text_chars,
       text_chars >= 50 AS long_enough
FROM noteevents
"""

TEXT_STATS = f"""
SELECT row_id, length(coalesce(text, '')) AS text_chars, {sql.token_count("text")} AS text_tokens,
       {sql.sentence_count("text")} AS sentences, {sql.ratio_or_zero("text_chars", "text_tokens")} AS chars_per_token,
       (text_tokens >= 512)::SMALLINT AS long_note_flag
FROM noteevents
"""

KEYWORD_COUNTS = f"SELECT row_id, {sql.keyword_columns('text')} FROM noteevents"

DRUG_SUFFIX_COUNTS = f"SELECT row_id, {sql.drug_suffix_count('text')} AS kw_med_suffix_hits FROM noteevents"

SECTION_FLAGS = f"SELECT row_id, {sql.section_flag_columns('text')} FROM noteevents"

NEGATION_DENSITY = f"""
SELECT row_id, {sql.negation_count("text")} AS negations,
       {sql.ratio_or_zero("negations", sql.token_count("text"))} AS negation_density
FROM noteevents
"""

READABILITY_SCORES = f"""
WITH measured AS (
    SELECT row_id, {sql.token_count("text")} AS word_count, {sql.sentence_count("text")} AS sentences,
           length(regexp_replace(text, '[{sql.WHITESPACE_CHARS}]', '', 'g')) AS word_chars, {sql.section_flag_columns("text")},
           {sql.term_count("text", URGENCY_CUES)} AS urgency_hits
    FROM noteevents
)
SELECT row_id, word_count, {sql.ratio_or_zero("word_chars", "word_count")} AS mean_word_length,
       {sql.ratio_or_zero("word_count", "sentences")} AS words_per_sentence,
       ({" + ".join(SECTION_CUES)}) / 3 AS section_share, urgency_hits
FROM measured
"""


def _mark_word_boundaries(text: str) -> str:
    """Mark word boundaries so whole-word matching becomes a substring search. Empty words get a separate marker."""
    marked = rf"chr(2) || regexp_replace({text}, '[^\p{{L}}\p{{N}}_]', chr(1) || '\0' || chr(2), 'g') || chr(1)"
    return f"replace({marked}, chr(2) || chr(1), chr(3) || chr(3))"


# Two adjacent matches of a term such as "*" each consume one of the two empty-word markers between them.
_BOUNDARY_MARKED_TERM = (
    rf"regexp_replace({_mark_word_boundaries('term')}, '^\x03|\x03$', '', 'g')"
)


def _build_term_hits_sql(notes: str) -> str:
    return f"""
    WITH texts AS MATERIALIZED (
        SELECT row_id, subject_id, lower(text) AS plain, {_mark_word_boundaries("lower(text)")} AS edged FROM {notes}
    )
    SELECT row_id, subject_id, term,
           CASE WHEN contains(term, ' ') THEN {sql.substring_count("plain", "term")}
                ELSE {sql.substring_count("edged", _BOUNDARY_MARKED_TERM)} END AS hits
    FROM texts JOIN (SELECT DISTINCT term FROM term_lexicon WHERE term <> '') ON contains(plain, term)
    """


FAMILY_HITS = f"""
SELECT row_id, family, sum(hits)::BIGINT AS hits
FROM ({_build_term_hits_sql("noteevents")}) AS found JOIN term_lexicon USING (term)
WHERE found.hits > 0
GROUP BY ALL
"""

TERM_FREQUENCIES = f"""
SELECT family, term, coalesce(sum(hits), 0)::BIGINT AS occurrences, count(row_id) AS note_count,
       count(DISTINCT subject_id) AS patient_count
FROM (SELECT DISTINCT family, term FROM term_lexicon)
LEFT JOIN (SELECT * FROM ({_build_term_hits_sql(sql.DISCHARGE_SUMMARIES)}) WHERE hits > 0) USING (term)
GROUP BY ALL
"""

FAMILY_COVERAGE = f"""
SELECT family, count(DISTINCT term) AS listed_terms, count(DISTINCT term) FILTER (hits > 0) AS matched_terms,
       coalesce(sum(hits), 0)::BIGINT AS occurrences, count(DISTINCT row_id) AS note_count,
       count(DISTINCT subject_id) AS patient_count
FROM (SELECT DISTINCT family, term FROM term_lexicon)
LEFT JOIN (SELECT * FROM ({_build_term_hits_sql("noteevents")}) WHERE hits > 0) USING (term)
GROUP BY family
"""


def _build_sections_sql(notes: str) -> str:
    heading_pattern = "|".join(
        "".join(f"[{c}{c.upper()}]" for c in heading) for heading in SECTION_HEADINGS
    )
    return rf"""
    WITH lines AS (
        SELECT row_id, unnest(pieces) AS line, unnest(range(len(pieces))) AS line_no
        FROM (SELECT row_id, string_split(text, chr(10)) AS pieces FROM {notes})
    ),
    titled AS (SELECT *, nullif(lower(regexp_extract(line, '^[ \t]*({heading_pattern}):', 1)), '') AS heading FROM lines),
    numbered AS (SELECT *, count(heading) OVER (PARTITION BY row_id ORDER BY line_no) AS part FROM titled),
    parts AS (
        SELECT row_id, part, max(heading) AS section, string_agg(line, chr(10) ORDER BY line_no) AS whole
        FROM numbered WHERE part > 0 GROUP BY ALL
    )
    SELECT row_id, section, {sql.trim_whitespace("substr(whole, strpos(whole, ':') + 1)")} AS body
    FROM parts
    QUALIFY row_number() OVER (PARTITION BY row_id, section ORDER BY part) = 1
    """


def _build_abbreviation_expansion_sql(table: str, key_cols: str, text_col: str) -> str:
    return rf"""
    WITH cut AS (SELECT {key_cols}, regexp_extract_all({text_col}, '{sql.WORD_CHAR}+|[^\p{{L}}\p{{N}}_]+') AS pieces FROM {table}),
    pieces AS (SELECT {key_cols}, unnest(pieces) AS piece, unnest(range(len(pieces))) AS piece_no FROM cut),
    joined AS (
        SELECT {key_cols}, string_agg(coalesce(expansion, piece), '' ORDER BY piece_no) AS spelled, count(expansion) AS n
        FROM pieces
        LEFT JOIN abbreviations ON abbreviation = lower(piece) AND regexp_full_match(abbreviation, '{sql.WORD_CHAR}+')
        GROUP BY ALL
    )
    SELECT {key_cols}, coalesce(spelled, {text_col}) AS expanded_text, coalesce(n, 0) AS replacements
    FROM {table} LEFT JOIN joined USING ({key_cols})
    """


SECTIONS = _build_sections_sql(sql.DISCHARGE_SUMMARIES)

EXPANDED_NOTES = _build_abbreviation_expansion_sql("noteevents", "row_id", "text")

ABBREVIATION_USAGE = f"""
WITH listed AS (
    SELECT *, (regexp_full_match(abbreviation, '{sql.WORD_CHAR}+') AND abbreviation = lower(abbreviation)
               AND expansion IS NOT NULL) IS TRUE AS usable
    FROM abbreviations
),
words AS (SELECT row_id, unnest(regexp_extract_all(text, '{sql.WORD_CHAR}+')) AS word FROM noteevents)
SELECT abbreviation, expansion, usable, count(word) AS replacements,
       count(word) FILTER (word = upper(word) AND word <> abbreviation) AS in_capitals,
       count(DISTINCT row_id) AS note_count
FROM listed LEFT JOIN words ON CASE WHEN usable THEN abbreviation END = lower(word)
GROUP BY abbreviation, expansion, usable
"""

_SECTION_COLUMNS = ", ".join(
    f"max(body) FILTER (WHERE section = '{heading}') AS {heading.replace(' ', '_')}"
    for heading in SECTION_HEADINGS
)

STRUCTURED_NOTES = f"""
WITH found AS MATERIALIZED ({_build_sections_sql(f"(SELECT row_id, {sql.remove_deid_markers('text')} AS text FROM {sql.DISCHARGE_SUMMARIES})")}),
cleaned AS (
    SELECT row_id, section, {sql.normalize_whitespace("expanded_text")} AS body
    FROM ({_build_abbreviation_expansion_sql("found", "row_id, section", "body")})
)
SELECT row_id, subject_id, hadm_id, {_SECTION_COLUMNS}, {sql.count_where("body <> ''")} / 9 AS completeness,
       sum({sql.token_count("body")})::BIGINT AS word_count
FROM {sql.DISCHARGE_SUMMARIES} LEFT JOIN cleaned USING (row_id)
GROUP BY row_id, subject_id, hadm_id
"""
