"""Array expressions that stay close to linear in the length of the array, so long texts are safe."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    ceil,
    coalesce,
    flatten,
    get,
    inline,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)`, with `value` computed once.

    Without it, an expression used inside a lambda is computed anew for every array element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def inline_struct(record: Column) -> Column:
    """The fields of a struct as columns. Being a generator, it is never copied into later filters."""
    return inline(array(record))


def indices(count: Column) -> Column:
    """0 to `count` - 1; empty unless `count` is positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def total(numbers: Column) -> Column:
    """The sum of an array, as a double."""
    return aggregate(numbers, lit(0.0), lambda so_far, number: so_far + number)


def prefix_sums(numbers: Column) -> Column:
    """The prefix sums of `numbers`, in a logarithmic number of passes of doubling reach."""

    def add_earlier(sums: Column, power: Column) -> Column:
        reach = F.pow(lit(2), power).cast("int")
        return transform(
            sums, lambda value, i: value + coalesce(get(sums, i - reach), lit(0))
        )

    return let(
        numbers,
        lambda bound: aggregate(indices(ceil(log2(size(bound)))), bound, add_earlier),
    )


def filter_to_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """The `items` whose `key` occurs more than once. Sorting them must bring equal keys together."""

    def repeated(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, i: key(item).isin(
                key(get(ordered, i - 1)), key(get(ordered, i + 1))
            ),
        )

    return let(sort_array(items), repeated)


def spans_to_positions(spans: Column) -> Column:
    """The distinct positions inside any of the non-empty `spans`, whose `end` is exclusive."""
    return array_distinct(
        flatten(transform(spans, lambda span: sequence(span["start"], span["end"] - 1)))
    )


def positions_to_spans(positions: Column) -> Column:
    """Distinct `positions` as the fewest spans that cover exactly them, in order."""

    def stretches(ordered: Column) -> Column:
        firsts = F.filter(
            ordered, lambda position, i: ~get(ordered, i - 1).eqNullSafe(position - 1)
        )
        lasts = F.filter(
            ordered, lambda position, i: ~get(ordered, i + 1).eqNullSafe(position + 1)
        )
        return zip_with(firsts, lasts, lambda first, last: span(first, last + 1))

    return let(sort_array(positions), stretches)


def span(start: Column, end: Column) -> Column:
    """The positions from `start` up to but excluding `end`."""
    return struct(start.alias("start"), end.alias("end"))
