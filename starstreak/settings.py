"""Camera-specific extraction settings: geometry and FITS header keywords."""

from dataclasses import dataclass


@dataclass(frozen=True)
class HeaderKeywords:
    """Mapping from observing settings to a camera's FITS header keywords."""

    exptime: str = "EXPTIME"
    airmass: str = "AIRMASS"
    gain: str = "GAIN"
    saturate: str = "SATURATE"
    ra_deg: str = "RA"
    dec_deg: str = "DEC"
    order_ratio: str = "ORDER2"
    disperser: str = "DISPERSR"
    object_name: str = "OBJECT"
    date_obs: str = "DATE-OBS"


@dataclass(frozen=True)
class ExtractionSettings:
    """Star, sky and trace extraction regions, in whole pixels, and the header keyword mapping.

    Attributes:
        box_radius: Half-width of the star search box, centred on the logged position.
        sky_inner: Distance from the star's row to the nearest row of each sky band.
        sky_outer: Distance from the star's row to the farthest row of each sky band.
        d_min: Distance along x from the star to the first sample of the spectrum.
        d_max: Distance along x from the star to the last sample.
        aperture_half_width: Rows summed on either side of the fitted trace.
        trace_half_width: Rows searched for the trace on either side of the star's row. Defaults
            to all rows between the two sky bands.
        pixel_mm: The camera's pixel size. If set, overrides the value in the dispersers table.
        keywords: The camera's header keywords.
    """

    box_radius: int = 4
    sky_inner: int = 4
    sky_outer: int = 7
    d_min: int = 24
    d_max: int = 79
    aperture_half_width: int = 2
    trace_half_width: int | None = None
    pixel_mm: float | None = None
    keywords: HeaderKeywords = HeaderKeywords()

    def __post_init__(self):
        if self.trace_half_width is None:
            object.__setattr__(self, "trace_half_width", self.sky_inner - 1)
        if not 1 <= self.sky_inner <= self.sky_outer:
            raise ValueError("the sky bands need 1 <= sky_inner <= sky_outer")
        if min(self.box_radius, self.aperture_half_width, self.trace_half_width) < 0:
            raise ValueError("box_radius and the half widths must not be negative")
        if not 0 <= self.d_min <= self.d_max:
            raise ValueError("the streak needs 0 <= d_min <= d_max")
        if self.pixel_mm is not None and not self.pixel_mm > 0:
            raise ValueError("pixel_mm must be positive")

    @property
    def n_samples(self) -> int:
        """The number of samples in a spectrum that lies fully within the frame."""
        return self.d_max - self.d_min + 1

    @property
    def sky_offsets(self) -> list[int]:
        """The row offsets of both sky bands, relative to the star's row."""
        distances = range(self.sky_inner, self.sky_outer + 1)
        return [sign * distance for sign in (-1, 1) for distance in distances]


DEFAULT_SETTINGS = ExtractionSettings()
