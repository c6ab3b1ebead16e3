"""DDL schemas for the observatory's input tables. See the README for column descriptions."""

IMAGES = "path string, modified_at timestamp_ntz, length bigint, content binary"

LOGBOOK_LINES = """
    line_no bigint, tag string, target string, xpos string, ypos string, skip string,
    obs_time string, disperser string, airmass string, seeing string, humidity string,
    pressure string, temperature string, wind string, remarks string"""

LOGBOOK_REVISIONS = "revision_id bigint, received_at timestamp_ntz, csv_text string"

SAVED_SPECTRA = """
    path string, d int, night string, target string, disperser string, observed_at timestamp_ntz,
    airmass double, cx double, lambda_nm double, flux double, flux_err double"""

RUN_LABELS = "run_id bigint, logged_at timestamp_ntz, label string"

TARGETS = """
    target string, ra_deg double, dec_deg double, spectral_class string, aliases array<string>"""

CALIBRATION = "target string, lambda_nm double, ref_flux double"

CALIBRATION_FILES = "path string, content binary"

DISPERSERS = """
    disperser string, lines_per_mm double, distance_mm double, pixel_mm double, throughput double"""

SPECTRAL_LINES = """
    line string, lambda_nm double, half_width_nm double, side_width_nm double, origin string"""
