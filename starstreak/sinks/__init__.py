"""Writers for partitioned Parquet tables and directories of FITS spectra."""
