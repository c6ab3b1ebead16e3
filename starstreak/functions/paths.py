"""Extract keys from file paths and URIs without trimming, decoding or case conversion."""


def strip_scheme_and_authority(uri: str) -> str:
    """Return the path component of a URI: 'hdfs://host:8020/n1/a.fits' becomes '/n1/a.fits'."""
    return f"regexp_replace({uri}, '^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?', '')"


def tag_from_path(path: str) -> str:
    """Return the file name, which is the exposure's key in the logbook."""
    return f"substring_index({path}, '/', -1)"


def night_from_path(path: str) -> str:
    """Return the name of the parent directory, or null if there is none."""
    return f"nullif(split_part({path}, '/', -2), '')"


def is_hidden(path: str) -> str:
    """Check whether any segment of a relative path starts with '.' or '_'."""
    return f"({path} RLIKE '(^|/)[._]')"
