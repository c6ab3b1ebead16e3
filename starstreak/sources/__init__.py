"""Readers for image archives, FITS files, logbooks and the observatory's Parquet tables."""
