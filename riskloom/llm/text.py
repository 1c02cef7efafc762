"""Column expressions for processing document text."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    struct,
    translate,
    when,
    zip_with,
)

from riskloom.llm.arrays import let, prefix_sums

# Words are delimited by ASCII whitespace.
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(column: str) -> Column:
    """Cast `column` to string and replace nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z. Unlike `lower`, this is independent of locale and Unicode version."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Extract capture `group` from each leftmost, non-overlapping match of `pattern`."""
    return regexp_extract_all(text, lit(pattern), group)


def extract_match_spans(text: Column, pattern: str, group: int = 0) -> Column:
    """Return the `start` and exclusive `end` of each match, and the `value` of its capture `group`.

    Spark does not expose the offsets of all matches, so they are computed, in code points, from the
    cumulative lengths of the matches and the gaps between them.
    """

    def build_span(match: Column, end: Column) -> Column:
        value = regexp_extract(match, pattern, group) if group else match
        return struct(
            (end - length(match)).alias("start"), end.alias("end"), value.alias("value")
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = prefix_sums(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        )
        return when(size(matches) > 0, zip_with(matches, ends, build_span)).otherwise(
            array()
        )

    return let(extract_matches(text, pattern), locate_matches)
