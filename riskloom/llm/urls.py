"""Column expressions for parsing URLs. All components are empty for a null URL or one without `://`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    concat,
    greatest,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    size,
    split,
    substring_index,
    when,
)

from riskloom.llm.text import ascii_lower

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


def _part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PARTS_PATTERN, group), lit(""))


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host: the text after the first `://` up to `/`, `?`, `#` or the end."""
    return ascii_lower(_part(url, 1))


def extract_path(url: Column) -> Column:
    """Extract the path: the text after the host up to `?`, `#` or the end."""
    return _part(url, 2)


def extract_query(url: Column) -> Column:
    """Extract the query string, including the leading `?`, up to `#` or the end."""
    return _part(url, 3)


def resolve(reference: Column, base_url: Column) -> Column:
    """Resolve `reference` against `base_url` to an absolute URL. Return null if the result has no host."""
    path, query_and_fragment = (
        regexp_extract(reference, r"(?s)^([^?#]*)(.*)", group) for group in (1, 2)
    )
    scheme = substring_index(base_url, "://", 1)
    origin = concat(scheme, lit("://"), nullif(extract_host(base_url), lit("")))
    base_dir = coalesce(
        regexp_substr(extract_path(base_url), lit("(?s)^.*/")), lit("/")
    )
    return (
        when(
            reference.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"),
            when(reference.rlike("^[^:]+://"), reference),
        )
        .when(reference.startswith("//"), concat(scheme, lit(":"), reference))
        .when(
            reference.startswith("/"),
            concat(origin, _remove_dot_segments(path), query_and_fragment),
        )
        .when(
            reference.startswith("?"),
            concat(origin, extract_path(base_url), query_and_fragment),
        )
        .when(
            path == "",
            concat(
                origin,
                extract_path(base_url),
                extract_query(base_url),
                query_and_fragment,
            ),
        )
        .otherwise(
            concat(
                origin, _remove_dot_segments(concat(base_dir, path)), query_and_fragment
            )
        )
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(array_append(acc, segment))
        )

    segments = split(regexp_replace(path, r"(/\.\.?)$", "$1/"), "/")
    normalized_path = array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )
    return when(path.contains("/."), normalized_path).otherwise(path)
