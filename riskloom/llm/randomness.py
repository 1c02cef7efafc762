"""Statistical tests of whether a string was drawn uniformly from the alphabet of its encoding.

Keys and tokens pass these tests. Words, paths and identifiers fail because they have skewed character
frequencies and long runs within one part of the alphabet. All tests are Spark SQL expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    cbrt,
    coalesce,
    col,
    concat,
    desc,
    exp,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    replace,
    signum,
    size,
    split,
    sqrt,
    struct,
    substring,
    transform,
    translate,
    when,
)

from riskloom.llm.arrays import let, total
from riskloom.llm.text import extract_matches

# The character classes of each encoding, smallest alphabet first.
ENCODINGS = {
    "hex": (digits, "abcdef"),
    "upper_hex": (digits, "ABCDEF"),
    "base32": (ascii_uppercase, "234567"),
    "base36": (digits, ascii_lowercase),
    "upper_base36": (digits, ascii_uppercase),
    "base62": (ascii_uppercase, digits, ascii_lowercase),
    "base64": (ascii_uppercase, digits + "+/", ascii_lowercase),
}

# P-values are rounded up to log-scale bins, so any number of them fits in a small histogram.
_LEVELS_PER_HALVING = 8
_MIN_P_VALUE = 2.0**-64
# Strings are processed in chunks of this length to bound the size of character arrays.
_CHUNK_LENGTH = 4096


def assess_randomness(value: Column) -> Column:
    """Return the inferred `encoding`, capacity in `bits` and `p_value` for a string of base64 characters.

    Applies chi-squared tests over characters and character classes, a runs test around the alphabet
    midpoint, and a serial correlation test. The tests are dependent, so the smallest p-value is
    Bonferroni-corrected. Strings are never truncated, and memory use is a small multiple of the
    string size.
    """

    def run_tests(token: Column, encoding: Column, serial_sums: Column) -> Column:
        alphabet = encoding["alphabet"]
        length = F.length(token)
        alphabet_size = F.length(alphabet)
        p_values = [
            _uniformity_p_value(
                length,
                alphabet_size,
                split(alphabet, ""),
                lambda char: replace(token, char),
            ),
            _uniformity_p_value(
                length,
                alphabet_size,
                encoding["classes"],
                lambda chars: _remove_characters(token, chars),
            ),
            # Runs test: a random string crosses the alphabet midpoint with probability 1/2 at each step.
            _two_sided_p_value(serial_sums["signs"], length - 1),
            _two_sided_p_value(
                serial_sums["products"] / ((alphabet_size * alphabet_size - 1) / 12),
                length - 1,
            ),
        ]
        return struct(
            encoding["name"].alias("encoding"),
            (length * log2(alphabet_size)).alias("bits"),
            least(len(p_values) * least(*p_values), lit(1.0)).alias("p_value"),
        )

    def assess_token(token: Column, encoding: Column) -> Column:
        return let(
            _serial_correlation_sums(token, encoding["alphabet"]),
            lambda sums: run_tests(token, encoding, sums),
        )

    normalized = translate(value, "-_=", "+/")
    return let(
        normalized,
        lambda token: let(
            _infer_encoding(token), lambda encoding: assess_token(token, encoding)
        ),
    )


def evidence_level(p_value: Column) -> Column:
    """Map a p-value to its log-scale bin. Higher levels are stronger evidence against randomness."""
    return floor(
        -_LEVELS_PER_HALVING * log2(greatest(p_value, lit(_MIN_P_VALUE)))
    ).cast("int")


def compute_rejection_levels(
    hypotheses: DataFrame, family_cols: Sequence[str], false_discovery_rate: float
) -> DataFrame:
    """Return the lowest `level` at which the Benjamini-Hochberg procedure rejects randomness in each family.

    `hypotheses` has one row per hypothesis, with its `level`. Families with no rejections are omitted.
    """
    family_window = Window.partitionBy(*family_cols)
    rank_fraction = F.sum("count").over(family_window.orderBy(desc("level"))) / F.sum(
        "count"
    ).over(family_window)
    p_value = F.pow(lit(2), -col("level") / _LEVELS_PER_HALVING)
    histogram = hypotheses.groupBy(*family_cols, "level").count()
    significant = histogram.withColumn(
        "significant", p_value <= false_discovery_rate * rank_fraction
    ).filter("significant")
    return significant.groupBy(*family_cols).agg(F.min("level").alias("level"))


def _infer_encoding(token: Column) -> Column:
    """Return the first encoding that covers the token and whose classes all occur in it, defaulting to base64."""

    def encoding_struct(name: str) -> Column:
        classes = ENCODINGS[name]
        return struct(
            lit(name).alias("name"),
            lit("".join(classes)).alias("alphabet"),
            lit(list(classes)).alias("classes"),
        )

    def matches_classes(classes: Sequence[str]) -> Column:
        lookaheads = "".join(f"(?=.*[{chars}])" for chars in classes)
        return token.rlike(f"^{lookaheads}[{''.join(classes)}]+$")

    candidates = (
        when(matches_classes(classes), encoding_struct(name))
        for name, classes in ENCODINGS.items()
    )
    return coalesce(*candidates, encoding_struct("base64"))


def _remove_characters(token: Column, characters: Column) -> Column:
    return call_function("translate", token, characters, lit(""))


def _uniformity_p_value(
    length: Column,
    alphabet_size: Column,
    bins: Column,
    remove_chars: Callable[[Column], Column],
) -> Column:
    """Return Pearson's chi-squared p-value over alphabet `bins`, using the Wilson-Hilferty approximation."""

    def chi_squared_term(chars: Column) -> Column:
        expected = length / alphabet_size * F.length(chars)
        return F.pow(length - F.length(remove_chars(chars)) - expected, 2) / expected

    dof = size(bins) - 1
    variance = 2 / (9 * dof)
    return _normal_tail(
        (cbrt(total(transform(bins, chi_squared_term)) / dof) - 1 + variance)
        / sqrt(variance)
    )


def _serial_correlation_sums(token: Column, alphabet: Column) -> Column:
    """Sum the `products` of adjacent characters' centred alphabet positions, and the `signs` of those products.

    The token is processed in chunks, each prefixed with the last character of the previous chunk.
    """

    def make_state(last_char: Column, products: Column, signs: Column) -> Column:
        return struct(
            last_char.alias("last"), products.alias("products"), signs.alias("signs")
        )

    def adjacent_products(positions: Column) -> Column:
        return transform(
            positions,
            lambda position, i: position * coalesce(get(positions, i + 1), lit(0.0)),
        )

    def aggregate_chunks(midpoint: Column) -> Column:
        def merge_chunk(acc: Column, chunk: Column) -> Column:
            def update_state(products: Column) -> Column:
                signs = total(transform(products, lambda product: signum(product)))
                return make_state(
                    substring(chunk, -1, 1),
                    acc["products"] + total(products),
                    acc["signs"] + signs,
                )

            characters = split(concat(acc["last"], chunk), "")
            return let(
                let(
                    transform(
                        characters, lambda char: F.position(char, alphabet) - midpoint
                    ),
                    adjacent_products,
                ),
                update_state,
            )

        return aggregate(
            extract_matches(token, f".{{1,{_CHUNK_LENGTH}}}"),
            make_state(lit(""), lit(0.0), lit(0.0)),
            merge_chunk,
        )

    return let((F.length(alphabet) + 1) / 2, aggregate_chunks)


def _two_sided_p_value(score_sum: Column, n_scores: Column) -> Column:
    """Return the p-value for a sum of `n_scores` scores, each with mean 0 and variance 1 under the null."""
    return 2 * _normal_tail(F.abs(score_sum) / sqrt(n_scores))


def _normal_tail(z: Column) -> Column:
    """Approximate P(Z > z) within 0.3% relative error for any z (Boerjesson and Sundberg, 1979)."""

    def survival_function(x: Column) -> Column:
        density = exp(-x * x / 2) / math.sqrt(2 * math.pi)
        upper_tail = density / (0.661 * F.abs(x) + 0.339 * sqrt(x * x + 5.51))
        return when(x >= 0, upper_tail).otherwise(1 - upper_tail)

    return let(z, survival_function)
