"""Match notes against a lexicon table of any size. See ``functions.terms`` for the matching rules.

A moderately sized lexicon is inlined as a few searches per note. A larger one is matched with an equi-join, whose cost
scales with the text and is nearly independent of lexicon size. For the join, a note is split before every non-word
character, so each token (``cell``) holds one separator and a possibly empty ``word``. A term is likewise split into its
first word, the ``head``, and the remaining tokens, the ``tail``.

The blocking key of a single-word term is the word itself. A phrase may start and end mid-word, so the key of a longer
term is a few characters on either side of the head/tail boundary. Matches are then extended incrementally. A token is
kept only if it has some term's key, along with the one token ``following`` it. More tokens are read only if a longer
term with that key continues with that exact token, and only as many as that term needs. A bounded-size sketch answers
both lookups within the task, so a long term adds cost only where its prefix occurs, and only likely matches are
shuffled.

A first join on the blocking key gives the substring lengths to extract at each token, and a second looks up each
substring. This avoids join fan-out, however many terms share a key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartprep.functions.terms import (
    SEPARATOR,
    WORD_CHARACTER,
    lowercase_text,
    term_searches,
)
from chartprep.operators.joins import join_lookup
from chartprep.operators.sketch import MaxSketch
from chartprep.sources.scratch import materialize

# Maximum number of terms and searches for a lexicon to be inlined in the query plan.
MAX_INLINE_TERMS = 5_000
_MAX_SEARCHES = 100

# A multi-token term's blocking key uses the largest of these character widths that fit its head and the first token
# of its tail. For example, "vitamin d" joins on "amin d", and "c diff" on the whole term.
_HEAD_WIDTHS = (4, 2, 1, 0)
_TAIL_WIDTHS = (5, 3, 2, 1)
_LENGTH_COLUMNS = ("head_length", "tail_length")
_KEY_COLUMNS = ("head_width", "tail_width", "key")
_PREFIX_HASH_SQL = "xxhash64(key, next_cell)"


def _tokenize(text: Column | str) -> Column:
    return F.regexp_extract_all(
        F.concat(F.lit(" "), text), F.lit(f"{SEPARATOR}{WORD_CHARACTER}*"), 0
    )


def _blocking_key(word_column: str) -> Column:
    boundary_sql = f"substr({word_column}, -head_width, head_width) || substr(next_cell, 1, tail_width)"
    return F.expr(
        f"xxhash64(head_width, tail_width, if(tail_width = 0, {word_column}, {boundary_sql}))"
    )


def parse_terms(lexicon: DataFrame) -> DataFrame:
    """Materialize the distinct terms with their key, lengths and ``reach`` (tail token count). Triggers a job."""

    def get_key_width(column: str, widths: Sequence[int]) -> Column:
        return F.coalesce(
            *[
                F.when((F.col("reach") > 0) & (F.length(column) >= n), n)
                for n in widths
            ],
            F.lit(0),
        )

    return materialize(
        lexicon.select("term")
        .filter("term <> ''")
        .distinct()
        .withColumn("cells", _tokenize("term"))
        .selectExpr(
            "term",
            "substr(cells[0], 2) AS head",
            "get(cells, 1) AS next_cell",
            "size(cells) - 1 AS reach",
            "length(element_at(cells, -1)) - 1 AS last_word_length",
            "contains(term, ' ') AS is_phrase",
        )
        .withColumns(
            {
                "head_length": F.length("head"),
                "tail_length": F.length("term") - F.length("head"),
            }
        )
        .withColumns(
            {
                "head_width": get_key_width("head", _HEAD_WIDTHS),
                "tail_width": get_key_width("next_cell", _TAIL_WIDTHS),
            }
        )
        .withColumn("key", _blocking_key("head"))
    )


def build_keyed_tokens(
    notes: DataFrame, terms: DataFrame, ids: Sequence[str], text: str
) -> DataFrame:
    """Return the tokens that may match a key from ``parse_terms``, with the ``following`` text needed to verify it."""
    n_terms, width_pairs = terms.agg(
        F.count("*"), F.collect_set(F.struct("head_width", "tail_width"))
    ).first()
    long_term_prefixes = terms.filter("reach > 1").selectExpr(_PREFIX_HASH_SQL, "reach")
    sketch = MaxSketch.of(
        terms.selectExpr("key AS hash", "1 AS value").union(long_term_prefixes), n_terms
    )
    lookahead = F.slice(
        "cells",
        F.col("cell_no") + 2,
        F.greatest(sketch.at_most(F.expr(_PREFIX_HASH_SQL)), F.lit(1)),
    )
    widths = [
        f"struct({head} AS head_width, {tail} AS tail_width)"
        for head, tail in sorted(width_pairs) or [(0, 0)]
    ]
    # Codegen fuses these steps into one loop that reads tokens in place. Keep it short or the JVM won't JIT-compile it.
    return (
        notes.select(*ids, _tokenize(lowercase_text(text)).alias("cells"))
        # Every note has a token. With an inner explode, Spark would tokenize again to check for an empty array.
        .selectExpr("*", "posexplode_outer(cells) AS (cell_no, cell)")
        .selectExpr(
            "*",
            "ifnull(substr(cell, 2), '') AS word",
            "ifnull(get(cells, cell_no + 1), '') AS next_cell",
        )
        .selectExpr("*", f"inline(array({', '.join(widths)}))")
        .withColumn("key", _blocking_key("word"))
        .filter(F.zeroifnull(sketch.at_most(F.col("key"))) > 0)
        .select(
            *ids,
            "cell_no",
            "word",
            *_KEY_COLUMNS,
            F.array_join(lookahead, "").alias("following"),
        )
    )


def find_candidate_terms(
    notes: DataFrame, terms: DataFrame, ids: Sequence[str], text: str
) -> DataFrame:
    """Extract substrings that match a key and lengths from ``parse_terms``. Each is a candidate ``term`` to look up."""
    lengths = terms.select(*_KEY_COLUMNS, *_LENGTH_COLUMNS).distinct()
    tokens = join_lookup(
        build_keyed_tokens(notes, terms, ids, text), lengths, list(_KEY_COLUMNS)
    ).drop(*_KEY_COLUMNS)
    substring_sql = "ifnull(substr(word, -head_length, head_length) || substr(following, 1, tail_length), '')"
    return tokens.filter("(tail_length <= length(following)) IS TRUE").withColumn(
        "term", F.expr(substring_sql)
    )


def _count_hits_via_join(
    notes: DataFrame, lexicon: DataFrame, ids: Sequence[str], text: str
) -> DataFrame:
    terms = parse_terms(lexicon)
    matches = find_candidate_terms(notes, terms, ids, text).join(
        terms.drop(*_KEY_COLUMNS), ["term", *_LENGTH_COLUMNS]
    )
    matches = matches.filter(
        f"is_phrase OR word = head AND substr(following, tail_length + 1, 1) NOT RLIKE r'{WORD_CHARACTER}'"
    )
    # A term such as "no no" can overlap itself, so count only non-overlapping matches, from left to right.
    # Each position packs a token index and an offset into that token's word into one bigint.
    span_sql = """struct(shiftleft(bigint(cell_no), 32) + length(word) - length(head) AS start,
                     shiftleft(bigint(cell_no + reach), 32) + last_word_length AS stop)"""
    hits_sql = f"""aggregate(
        sort_array(collect_list({span_sql})),
        struct(0L AS hits, 0L AS stop),
        (seen, span) -> if(span.start >= seen.stop, struct(seen.hits + 1 AS hits, span.stop AS stop), seen)
    ).hits"""
    return matches.groupBy(*ids, "term").agg(F.expr(hits_sql).alias("hits"))


def count_term_hits(
    notes: DataFrame,
    lexicon: DataFrame,
    ids: Sequence[str] = ("row_id",),
    text: str = "text",
    max_inline: int = MAX_INLINE_TERMS,
) -> DataFrame:
    """Count ``hits`` for each note, identified by the ``ids`` columns, and each lexicon ``term`` that occurs in it.

    Triggers a job over the lexicon to choose the matching strategy.
    """
    first_terms = [row.term for row in lexicon.select("term").take(max_inline + 1)]
    searches = (
        term_searches("lowered", first_terms) if len(first_terms) <= max_inline else []
    )
    if not 0 < len(searches) <= _MAX_SEARCHES:
        return _count_hits_via_join(notes, lexicon, ids, text)
    return (
        notes.select(*ids, lowercase_text(text).alias("lowered"))
        .select(*ids, F.explode(F.concat(*searches)).alias("term"))
        .groupBy(*ids, "term")
        .agg(F.count("*").alias("hits"))
    )


def count_family_hits(notes: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Sum ``hits`` per note and term ``family``. A term counts once for every lexicon row that lists it."""
    entry_counts = lexicon.groupBy("term", "family").agg(F.count("*").alias("listings"))
    return (
        join_lookup(count_term_hits(notes, lexicon), entry_counts, "term")
        .groupBy("row_id", "family")
        .agg(F.expr("sum(hits * listings) AS hits"))
    )


def aggregate_term_hits(hits: DataFrame, terms: DataFrame) -> DataFrame:
    """Return each distinct row of ``terms`` with its ``occurrences`` and counts of matching notes and patients."""
    per_term = hits.groupBy("term").agg(
        F.sum("hits").alias("occurrences"),
        F.count("*").alias("note_count"),
        F.count_distinct("subject_id").alias("patient_count"),
    )
    return (
        terms.distinct()
        .join(per_term, "term", "left")
        .fillna(0)
        .select(*terms.columns, *per_term.columns[1:])
    )


def compute_term_frequencies(notes: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Count ``occurrences`` and matching notes and patients for each family and term, including unmatched terms."""
    return aggregate_term_hits(
        count_term_hits(notes, lexicon, ["row_id", "subject_id"]),
        lexicon.select("family", "term"),
    )


def compute_family_coverage(hits: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Count ``listed_terms``, ``matched_terms``, ``occurrences``, and matching notes and patients per family.

    ``hits`` is materialized ``count_term_hits`` output by ``row_id`` and ``subject_id``. A term counts once in each
    family that lists it.
    """
    # Wrap the family in a struct to make the join null-safe.
    family_terms = lexicon.select("term", F.struct("family").alias("group")).distinct()
    stats = (
        join_lookup(hits, family_terms, "term")
        .groupBy("group")
        .agg(
            F.count_distinct("term").alias("matched_terms"),
            F.sum("hits").alias("occurrences"),
            F.count_distinct("row_id").alias("note_count"),
            F.count_distinct("subject_id").alias("patient_count"),
        )
    )
    families = family_terms.groupBy("group").agg(F.count("term").alias("listed_terms"))
    return (
        families.join(stats, "group", "left")
        .fillna(0)
        .select("group.family", "listed_terms", *stats.columns[1:])
    )
