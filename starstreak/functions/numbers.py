"""Numeric SQL helpers. Throughout the library, null, NaN and infinite values count as missing."""

FWHM_PER_SIGMA = 2.3548


def is_finite(value: str) -> str:
    """Check whether a value is finite. Spark orders NaN above infinity, so one test covers both."""
    return f"(abs({value}) < double('inf'))"


def is_positive(value: str) -> str:
    """Check whether a value is positive and finite."""
    return f"({value} > 0 AND {value} < double('inf'))"


def finite_or_null(value: str) -> str:
    """Return the value if it is finite, otherwise null."""
    return f"IF({is_finite(value)}, {value}, NULL)"


def positive_or_null(value: str) -> str:
    """Return the value if it is positive and finite, otherwise null."""
    return f"IF({is_positive(value)}, {value}, NULL)"


def nearest_pixel(position: str) -> str:
    """Round a position to the nearest pixel, with ties rounding toward positive infinity."""
    return f"try_cast(floor({position} + 0.5D) AS INT)"


def bin_start(value: str, width: int) -> str:
    """Return the lower edge of the fixed-width bin that contains a value."""
    return f"try_cast({width}D * floor({value} / {width}D) AS INT)"


def clamp(value: str, low: str | float, high: str | float) -> str:
    """Clamp a value between `low` and `high`. Null becomes `low`."""
    return f"least(greatest({value}, {low}), {high})"
