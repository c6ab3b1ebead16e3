"""Statistics over the short arrays that hold one image column or one spectrum."""

from collections.abc import Iterable

from starstreak.functions.sql import let


def array_sum(values: str, term: str = "item") -> str:
    """Sum `term` over an array, with `item` bound to each element. An empty array sums to 0."""
    return f"aggregate({values}, 0D, (total, item) -> total + ({term}))"


def array_median(values: str) -> str:
    """Return the exact median of an array's non-null values, or null if there are none."""
    return let(
        ranked=f"sort_array(filter({values}, item -> item IS NOT NULL))",
        result="""(get(ranked, shiftright(size(ranked) - 1, 1))
                   + get(ranked, shiftright(size(ranked), 1))) / 2""",
    )


def inclusive_range(start: str | int, end: str | int) -> str:
    """Return the integers from `start` to `end` inclusive, or an empty array if `end < start`."""
    return f"IF({start} <= {end}, sequence({start}, {end}), array())"


def dot_product(left: str, right: str) -> str:
    """Return the dot product of two arrays of equal length."""
    return array_sum(f"zip_with({left}, {right}, (one, other) -> one * other)")


def array_literal(values: Iterable[float]) -> str:
    """Format finite numbers as a SQL array literal with full double precision."""
    return f"array({', '.join(f'{float(value)!r}D' for value in values)})"
