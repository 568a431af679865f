"""Clean note text and compute text statistics.

Whitespace means Unicode whitespace plus the separators U+001C to U+001F, 29 code points in total. Lengths are
measured in code points.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE = r"\p{IsWhite_Space}\x1c-\x1f"
_SPACE_CHARACTERS = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Matches consecutive whitespace, except a single space before a printable ASCII character, which is already normalized.
# This pattern and the next are fast because they reject printable ASCII first.
_UNNORMALIZED_SPACE = rf"[^!-~](?<! (?=[!-~]))(?<=[{_SPACE}])[{_SPACE}]*"
_OTHER_SPACE = rf"[^ -~](?<=[{_SPACE}])"
_SENTENCE = rf"[^.!?{_SPACE}][^.!?]*"

# Matches "[**", anything but "]", then "**]". The second branch captures an unclosed marker for the replacement to
# restore unchanged, which keeps matching linear-time on text with many unclosed markers.
_MARKER = r"\[\*\*(?:[^\]]*\*\*\]|(?<=(\[\*\*))([^\]]*))"


def fill_empty(text: Column | str) -> Column:
    """Replace null text with ``''``."""
    return F.coalesce(text, F.lit(""))


def char_count(text: Column | str) -> Column:
    """Count code points, returning null for null input."""
    return F.length(text).cast("long")


def strip_markers(text: Column | str) -> Column:
    """Remove ``[**...**]`` de-identification markers in a single left-to-right pass, preserving nulls."""
    return F.regexp_replace(text, _MARKER, "$1$2")


def normalize(text: Column | str) -> Column:
    """Remove NUL characters, collapse consecutive whitespace to one space and trim, preserving nulls."""
    return F.trim(
        F.regexp_replace(F.replace(text, F.lit("\0")), _UNNORMALIZED_SPACE, " ")
    )


def clean_note(text: Column | str) -> Column:
    """Strip de-identification markers and normalize whitespace, returning ``''`` for null input."""
    return normalize(strip_markers(fill_empty(text)))


def trim_space(text: Column | str) -> Column:
    """Remove leading and trailing whitespace of any kind."""
    return F.btrim(text, F.lit(_SPACE_CHARACTERS))


def has_min_normalized_length(text: Column | str, min_chars: int) -> Column:
    """Return whether ``normalize(text)`` has at least ``min_chars`` code points, treating null as ``''``.

    Equivalent to comparing the normalized length, but without building a new string. Spark pushes predicates below
    the projection they reference, so filtering on that length would normalize every note twice.
    """
    if min_chars <= 0:
        return F.lit(True)
    blank = rf"[\x00{_SPACE}]"
    non_blank = rf"[^\x00{_SPACE}]"
    normalized_char = rf"(?:{non_blank}\x00*+|{blank}++)"
    pattern = rf"^{blank}*+{normalized_char}{{{min_chars - 1}}}+{blank}*+{non_blank}"
    return F.rlike(fill_empty(text), F.lit(pattern))


def match_count(text: Column | str, pattern: str) -> Column:
    """Count non-overlapping matches of a Java regex, treating null as ``''``."""
    return F.regexp_count(fill_empty(text), F.lit(pattern)).cast("long")


def tokenize(text: Column | str) -> Column:
    """Split text on whitespace into non-empty tokens, returning an empty array for null input."""
    # Splitting on a single literal character avoids the regex engine, and most other whitespace is line feeds.
    space_delimited = F.regexp_replace(
        F.replace(fill_empty(text), F.lit("\n"), F.lit(" ")), _OTHER_SPACE, " "
    )
    return F.array_remove(F.split(space_delimited, " "), "")


def token_count(text: Column | str) -> Column:
    """Count the tokens produced by ``tokenize``."""
    return F.size(tokenize(text)).cast("long")


def normalized_token_count(normalized: Column | str) -> Column:
    """Compute ``token_count`` for already normalized text by counting its spaces."""
    text = fill_empty(normalized)
    num_bytes = F.octet_length(text)
    num_spaces = num_bytes - F.octet_length(F.replace(text, F.lit(" ")))
    return (num_spaces + F.least(num_bytes, F.lit(1))).cast("long")


def sentence_count(text: Column | str) -> Column:
    """Count non-blank segments delimited by ``.``, ``!`` or ``?``. Decimal points also act as delimiters."""
    return match_count(text, _SENTENCE)


def distinct_item_count(items: Column | str) -> Column:
    """Count distinct non-blank items in a comma-separated list after trimming, returning 0 for null input."""
    trimmed = F.transform(F.split(fill_empty(items), ","), trim_space)
    return F.size(F.array_distinct(F.array_remove(trimmed, ""))).cast("long")
