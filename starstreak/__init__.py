"""Spectra, run reports and atmospheric science from archives of slitless telescope images."""

__version__ = "0.1.0"
