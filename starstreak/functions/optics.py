"""Spectrograph geometry and sky coordinate calculations."""


def grating_wavelength(pixel_offset: str, cx: str) -> str:
    """Return the first-order wavelength in nm at `pixel_offset` from a star at `cx`.

    The offset is in whole pixels from the pixel nearest to `cx`. The row must include the
    disperser's `lines_per_mm`, `distance_mm` and `pixel_mm` columns.
    """
    centroid_offset = f"(double(floor({cx} + 0.5D)) + {pixel_offset} - {cx})"
    return f"1e6 * sin(atan({centroid_offset} * pixel_mm / distance_mm)) / lines_per_mm"


def unit_vector(ra_deg: str, dec_deg: str) -> tuple[str, str, str]:
    """Convert RA/Dec to a Cartesian unit vector, avoiding RA wraparound and polar singularities."""
    return (
        f"cos(radians({dec_deg})) * cos(radians({ra_deg}))",
        f"cos(radians({dec_deg})) * sin(radians({ra_deg}))",
        f"sin(radians({dec_deg}))",
    )


def separation_arcsec(left: tuple[str, ...], right: tuple[str, ...]) -> str:
    """Compute the angular separation of two unit vectors in arcseconds from their chord length."""
    chord_squared = " + ".join(
        f"pow({a} - {b}, 2)" for a, b in zip(left, right, strict=True)
    )
    return f"3600 * degrees(2 * asin(least(sqrt({chord_squared}) / 2, 1D)))"
