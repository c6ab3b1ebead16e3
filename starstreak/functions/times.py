"""Date and hour keys for TIMESTAMP_NTZ values, independent of the session time zone."""


def truncate_to_hour(timestamp: str) -> str:
    """Truncate a timestamp to the hour."""
    return f"timestampadd(HOUR, hour({timestamp}), CAST(CAST({timestamp} AS DATE) AS TIMESTAMP_NTZ))"


def observing_night_date(timestamp: str) -> str:
    """Return the observing night's start date. A noon cutoff avoids splitting nights at midnight."""
    return f"date_sub(CAST({timestamp} AS DATE), IF(hour({timestamp}) < 12, 1, 0))"
