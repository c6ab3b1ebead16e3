"""Apply a Python function to each row and capture expected errors in status columns."""

from collections.abc import Callable, Mapping, Sequence
from types import MappingProxyType

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from starstreak.operators.batches import to_struct_type, map_batches

# Takes a row's input column values and returns new fields by name. Missing fields become null.
Routine = Callable[..., Mapping | None]


class RemoteServiceError(Exception):
    """Raised when a lookup in an external service, such as a star catalogue, fails."""


# Maps exceptions that fail a single exposure, without aborting the run, to their status.
EXPECTED_ERRORS = MappingProxyType(
    {
        ValueError: "value_error",
        RemoteServiceError: "remote_error",
        IndexError: "index_error",
    }
)


def map_records(
    rows: DataFrame,
    func: Routine,
    schema: str | StructType,
    inputs: Sequence[str],
    keep: Sequence[str],
    row_bytes: str = "0",
) -> DataFrame:
    """Apply `func` to the `inputs` of each row. This is the row-wise version of `map_batches`."""
    result_schema = to_struct_type(schema)
    field_names = result_schema.names

    def process_batch(batch: pa.RecordBatch) -> dict[str, list]:
        row_args = zip(*(batch[name].to_pylist() for name in inputs), strict=True)
        results = [func(*args) or {} for args in row_args]
        return {name: [result.get(name) for result in results] for name in field_names}

    return map_batches(rows, process_batch, result_schema, inputs, keep, row_bytes)


def with_error_handling(
    func: Routine, schema: str | StructType, errors: Mapping[type[Exception], str]
) -> tuple[Routine, StructType]:
    """Wrap `func` and extend its schema to report `errors` in `status` and `message` fields.

    An exception gets the status of the first matching class in `errors`. Any other exception
    propagates and fails the job.
    """
    statuses = dict(errors)

    def wrapper(*args):
        try:
            return {**(func(*args) or {}), "status": "ok"}
        except tuple(statuses) as error:
            status = next(
                name
                for error_type, name in statuses.items()
                if isinstance(error, error_type)
            )
            return {"status": status, "message": str(error) or type(error).__name__}

    extended_schema = StructType().add("status", "string")
    for field in to_struct_type(schema):
        extended_schema.add(field.name, field.dataType)
    return wrapper, extended_schema.add("message", "string")


def try_map_records(
    rows: DataFrame,
    func: Routine,
    schema: str | StructType,
    inputs: Sequence[str],
    keep: Sequence[str] = ("path",),
    errors: Mapping[type[Exception], str] = EXPECTED_ERRORS,
) -> DataFrame:
    """Apply `func` to every row, isolating expected errors to the row that raised them.

    The result has the `keep` columns, `status`, the fields of `schema` and `message`.
    """
    return map_records(rows, *with_error_handling(func, schema, errors), inputs, keep)
