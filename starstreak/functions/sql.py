"""Helpers for composing SQL expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def aliased_columns(**expressions: str) -> list[Column]:
    """Turn `name="SQL"` pairs into aliased columns for `select` or `agg`."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def named_struct(**fields: str) -> str:
    """Build a struct expression with the given field names and values."""
    return "named_struct({})".format(
        ", ".join(f"'{name}', {sql}" for name, sql in fields.items())
    )


def let(*, result: str, **bindings: str) -> str:
    """Evaluate each binding once, in order, then evaluate `result` with all bindings in scope.

    Spark doesn't eliminate common subexpressions inside lambdas, so without a binding a value is
    recomputed for every array element that references it. Aggregating an empty array passes the
    value directly to the `finish` lambda without copying it.
    """
    for name, value in reversed(bindings.items()):
        result = (
            f"aggregate(array(), {value}, (bound, unused) -> bound, {name} -> {result})"
        )
    return result


def with_struct_fields(rows: DataFrame, struct_expr: str) -> DataFrame:
    """Append the fields of an expensive struct expression as columns, evaluating it once per row.

    Predicate pushdown duplicates a projected column's expression into filters on that column.
    Using a generator avoids this because generator expressions are never duplicated.
    """
    return rows.selectExpr("*", f"inline(array({struct_expr}))")
