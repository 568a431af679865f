"""Split notes into sections and expand their abbreviations."""

import re
import zlib
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartprep.functions.terms import WORD_CHARACTER, split_before_words
from chartprep.functions.text import (
    normalize,
    normalized_token_count,
    strip_markers,
    trim_space,
)
from chartprep.operators.joins import join_lookup
from chartprep.operators.reshaping import column_name_for_slot
from chartprep.operators.sketch import MaxSketch
from chartprep.presets import SECTION_HEADINGS
from chartprep.sources.tables import broadcast_array

# Abbreviation tables up to this size, including per-entry overhead, are broadcast. That is about half a million
# abbreviations. Larger tables are joined to the words in the notes instead.
MAX_BROADCAST_BYTES = 32 * 2**20
_BYTES_PER_ENTRY = 40
# Up to this many short forms are matched with a single regex, which is faster than looking up every word.
_MAX_SEARCH_TERMS = 1_000


def section_column(heading: str) -> str:
    """Return the column name for a section heading."""
    return re.sub(r"\W+", "_", heading)


def _split_at_headings(
    notes: DataFrame, headings: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Return the notes with helper columns, and an array expression of section bodies.

    Each element is the untrimmed text after the first occurrence of a heading, or null if the heading is absent.
    """
    split_pattern = rf"\n[ \t]*+(?=(?i:{'|'.join(map(re.escape, headings))}):)"
    # Prepend two newlines so that a heading at the start of the text matches and the preamble is not mistaken for one.
    segments = F.split(F.concat(F.lit("\n\n"), "text"), split_pattern)
    titles = F.transform(
        "_pieces", lambda segment: F.lower(F.substring_index(segment, ":", 1))
    )

    def extract_body(heading: Column) -> Column:
        segment = F.get(
            "_pieces", (F.array_position("_titles", F.lower(heading)) - 1).cast("int")
        )
        return F.substr(segment, F.length(heading) + 2)

    return notes.withColumn("_pieces", segments).withColumn(
        "_titles", titles
    ), F.transform(F.lit(list(headings)), extract_body)


def extract_sections(
    notes: DataFrame, headings: Sequence[str] = SECTION_HEADINGS
) -> DataFrame:
    """Return one row per note and ``section`` found in its text, with the trimmed ``body``.

    Headings match case-insensitively (ASCII only) at the start of a line, directly before a colon. A body extends to
    the next matching heading. A repeated heading ends the previous body but does not produce a second row.
    """
    split_df, bodies = _split_at_headings(notes, headings)
    return (
        split_df.select("row_id", F.posexplode(bodies).alias("slot", "body"))
        .filter("body IS NOT NULL")
        .select(
            "row_id",
            column_name_for_slot(headings).alias("section"),
            trim_space("body").alias("body"),
        )
    )


class _AbbreviationExpander(NamedTuple):
    """Expands abbreviations using maps from short to long forms. Setting ``short_forms`` avoids looking up every word.

    Map lookups in Spark are linear scans, so ``long_forms`` is an array of ``n_maps`` small maps, bucketed by the
    CRC-32 of the short form.
    """

    long_forms: Column
    n_maps: int = 1
    short_forms: Sequence[str] = ()

    def stretches(self, text: Column | str) -> Column:
        """Return the expanded text as an array of segments, each with its ``text`` and a ``replaced`` flag."""

        def extract_leading_word(segment: Column) -> Column:
            return F.struct(
                segment.alias("text"),
                F.regexp_extract(segment, f"^{WORD_CHARACTER}*", 0).alias("word"),
            )

        def look_up_expansion(segment: Column) -> Column:
            short_form = F.lower(segment.word)
            bucket = F.get(
                self.long_forms,
                (F.crc32(short_form.cast("binary")) % self.n_maps).cast("int"),
            )
            remainder = F.substr(segment.text, F.length(segment.word) + 1)
            expanded = F.concat(F.try_element_at(bucket, short_form), remainder)
            return F.struct(segment.text.alias("text"), expanded.alias("spelled"))

        def apply_expansion(segment: Column) -> Column:
            replaced = F.isnotnull(segment.spelled).alias("replaced")
            return F.struct(
                F.coalesce(segment.spelled, segment.text).alias("text"), replaced
            )

        return reduce(
            F.transform,
            [extract_leading_word, look_up_expansion, apply_expansion],
            split_before_words(text, self.short_forms),
        )


def _broadcast_expander(
    notes: DataFrame, entries: pa.Table
) -> tuple[DataFrame, _AbbreviationExpander]:
    short_forms, long_forms = (column.to_pylist() for column in entries.columns)
    buckets = [{} for _ in range(len(entries) // 4 + 1)]
    for short_form, long_form in zip(short_forms, long_forms, strict=True):
        buckets[zlib.crc32(short_form.encode()) % len(buckets)][short_form] = long_form
    broadcast_buckets = broadcast_array(
        notes.sparkSession, pa.array(buckets, pa.map_(pa.string(), pa.string()))
    )
    expander = _AbbreviationExpander(
        F.col("_long_forms"),
        len(buckets),
        short_forms if len(entries) <= _MAX_SEARCH_TERMS else (),
    )
    # A lambda cannot reference a subquery, so the maps go in a column that Spark inlines at its only use in the next
    # step. The explode stops that column from collapsing into earlier steps, where it would be copied into every row.
    return (
        notes.withColumn("_once", F.explode(F.array(F.lit(0)))).withColumn(
            "_long_forms", broadcast_buckets
        ),
        expander,
    )


def _is_valid_abbreviation() -> Column:
    """Return whether an abbreviation row has an expansion and a single-word short form."""
    return F.rlike("abbreviation", F.lit(rf"^{WORD_CHARACTER}+\z")) & F.isnotnull(
        "expansion"
    )


def _with_expander(
    notes: DataFrame, abbreviations: DataFrame, max_bytes: int
) -> tuple[DataFrame, _AbbreviationExpander]:
    """Return the notes and an expander for their ``text``, which must be used in the very next transformation.

    Triggers a Spark job to measure the size of the abbreviation table.
    """
    valid_df = abbreviations.filter(_is_valid_abbreviation()).select(
        "abbreviation", "expansion"
    )
    [size_bytes] = valid_df.agg(
        F.sum(F.octet_length(F.concat(*valid_df.columns)) + _BYTES_PER_ENTRY)
    ).first()
    if (size_bytes or 0) <= max_bytes:
        return _broadcast_expander(notes, valid_df.toArrow())

    hashed_notes = notes.withColumn("_digest", F.sha2("text", 256))
    words = F.transform(
        F.regexp_extract_all("text", F.lit(f"{WORD_CHARACTER}+"), 0), F.lower
    )
    expansions_by_digest = (
        hashed_notes.select(
            "_digest", F.explode(F.array_distinct(words)).alias("abbreviation")
        )
        .join(valid_df, "abbreviation")
        .groupBy("_digest")
        .agg(
            F.expr(
                "array(map_from_entries(collect_set(struct(abbreviation, expansion)))) AS _long_forms"
            )
        )
    )
    return join_lookup(
        hashed_notes, expansions_by_digest, "_digest", "left"
    ), _AbbreviationExpander(F.col("_long_forms"))


def expand_abbreviations(
    notes: DataFrame, abbreviations: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add ``expanded_text`` and the number of ``replacements`` made in it.

    Each whole word whose lowercase form is in ``abbreviations`` is replaced. Expansion is not recursive.
    """
    prepared_df, expander = _with_expander(notes, abbreviations, max_bytes)
    replaced_flags = F.array_remove("_stretches.replaced", False)
    return prepared_df.withColumn("_stretches", expander.stretches("text")).select(
        *notes.columns,
        F.array_join("_stretches.text", "").alias("expanded_text"),
        F.zeroifnull(F.array_size(replaced_flags)).cast("long").alias("replacements"),
    )


def compute_abbreviation_usage(notes: DataFrame, abbreviations: DataFrame) -> DataFrame:
    """Return each abbreviation row with the ``replacements`` it would make and the ``note_count`` it would affect.

    ``in_capitals`` counts the uppercase matches. A frequent short form that is rarely uppercase is probably also an
    ordinary word, like "or". A row that is not ``usable`` can never match, because it has no expansion or is not a
    single lowercase word. A sketch filters out nearly all unlisted words before the shuffle, and the note text is
    never shuffled, regardless of the number of abbreviations. Triggers Spark jobs on the abbreviation table.
    """
    can_match = (
        _is_valid_abbreviation() & (F.col("abbreviation") == F.lower("abbreviation"))
    ).eqNullSafe(True)
    flagged_df = abbreviations.select(
        "abbreviation", "expansion", can_match.alias("usable")
    )
    hashes = flagged_df.filter("usable").selectExpr(
        "xxhash64(abbreviation) AS hash", "1 AS value"
    )
    sketch = MaxSketch.of(hashes, hashes.count())
    words = F.explode_outer(
        F.regexp_extract_all("text", F.lit(f"{WORD_CHARACTER}+"), 0)
    )
    counts = (
        notes.select("row_id", words.alias("word"))
        .withColumn("abbreviation", F.lower("word"))
        .filter(F.zeroifnull(sketch.at_most(F.xxhash64("abbreviation"))) > 0)
        .groupBy("abbreviation", F.lit(True).alias("usable"))
        .agg(
            F.count("*").alias("replacements"),
            F.expr(
                "count_if(word = upper(word) AND word <> abbreviation) AS in_capitals"
            ),
            F.count_distinct("row_id").alias("note_count"),
        )
    )
    usage_df = flagged_df.join(counts, ["abbreviation", "usable"], "left")
    return usage_df.fillna(0).select(*flagged_df.columns, *counts.columns[2:])


def structure_notes(
    notes: DataFrame,
    abbreviations: DataFrame,
    headings: Sequence[str] = SECTION_HEADINGS,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return one column per section, with markers stripped, abbreviations expanded and text normalized.

    A section is null if its heading is absent. ``completeness`` is the fraction of sections that are non-empty, and
    ``word_count`` is the total across all sections.
    """
    split_df, bodies = _split_at_headings(
        notes.withColumn("text", strip_markers("text")), headings
    )
    prepared_df, expander = _with_expander(split_df, abbreviations, max_bytes)
    sections = F.transform(
        bodies,
        lambda body: normalize(F.array_join(expander.stretches(body)["text"], "")),
    )
    non_empty_sections = F.filter("_sections", lambda section: section != "")
    return prepared_df.withColumn("_sections", sections).select(
        "row_id",
        "subject_id",
        "hadm_id",
        *[
            F.get("_sections", index).alias(section_column(heading))
            for index, heading in enumerate(headings)
        ],
        (F.size(non_empty_sections) / len(headings)).alias("completeness"),
        normalized_token_count(F.array_join(non_empty_sections, " ")).alias(
            "word_count"
        ),
    )
