"""Per-night transmission curves, updated as spectrum samples arrive."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, collect_list, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from starstreak.operators.calibration import calibrated_samples
from starstreak.operators.extinction import (
    NIGHT_AND_BIN,
    fit_extinction,
    transmission_samples,
)
from starstreak.session import session_settings
from starstreak.streaming.live_table import LiveTable

# Spark rejects an aggregation after a stateful operator, which could emit rows older than the
# watermark. This stream has no watermark, so no row can be dropped as late.
_ALLOW_CHAINED_STATE = {
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false"
}

_FIT_COLUMNS = [*NIGHT_AND_BIN, "airmass", "log_t"]

# Buckets only distribute the work within a micro-batch. No state depends on the bucket count.
_NUM_BUCKETS = 4096


def _filter_new_samples(rows: pa.Table) -> pa.Table:
    """Return the distinct samples that first appear in this micro-batch.

    `rows` holds the batch's samples for some spectra, plus one row per spectrum with its cumulative
    `arrived` list. A sample is new if its count in that list equals its count in this batch.
    """
    paths, distances, arrived = (
        rows[name].combine_chunks() for name in ("path", "d", "arrived")
    )
    key_prefixes = (
        paths.dictionary_encode("encode").indices.to_numpy().astype(np.int64) << 32
    )
    sample_indices = np.flatnonzero(arrived.is_null())
    batch_keys = (
        key_prefixes[sample_indices] + distances.take(sample_indices).to_numpy()
    )
    all_keys = (
        key_prefixes[arrived.value_parent_indices().to_numpy()]
        + arrived.flatten().to_numpy()
    )
    batch_keys, first_indices, batch_counts = np.unique(
        batch_keys, return_index=True, return_counts=True
    )
    all_keys, total_counts = np.unique(all_keys, return_counts=True)
    is_new = total_counts[np.searchsorted(all_keys, batch_keys)] == batch_counts
    return rows.select(_FIT_COLUMNS).take(sample_indices[first_indices[is_new]])


def _deduplicate_samples(samples: DataFrame) -> DataFrame:
    """Deduplicate a sample stream on (`path`, `d`) and select the columns needed for the fit.

    A native Spark aggregation tracks the `d` values seen for each spectrum, including duplicates.
    Each Python UDF call checks many spectra against that state, because the per-call overhead far
    exceeds the cost of processing one spectrum's few rows.
    """
    samples = samples.withColumn("d", coalesce("d", lit(-(2**31))))
    seen_distances = samples.groupBy("path").agg(collect_list("d").alias("arrived"))
    combined = samples.unionByName(seen_distances, allowMissingColumns=True)
    buckets = combined.withColumn(
        "bucket", pmod(xxhash64("path"), _NUM_BUCKETS)
    ).groupBy("bucket")
    return buckets.applyInArrow(
        _filter_new_samples, combined.select(_FIT_COLUMNS).schema
    )


class LiveTransmission(LiveTable):
    """One row per night and wavelength bin, equal to the batch fit of all samples so far."""

    name = "transmission"
    schema = """night string, bin_nm int, n bigint, min_airmass double, max_airmass double,
                tau double, transmission double"""
    keys = NIGHT_AND_BIN

    def start(
        self,
        samples: DataFrame,
        calibration: DataFrame,
        dispersers: DataFrame,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start fitting a sample stream. Deduplication keeps one state row per spectrum."""
        valid_samples = transmission_samples(
            calibrated_samples(samples, calibration), dispersers
        )
        new_samples = _deduplicate_samples(valid_samples)
        curves = fit_extinction(
            new_samples, min_airmass="min(airmass)", max_airmass="max(airmass)"
        )
        with session_settings(samples.sparkSession, _ALLOW_CHAINED_STATE):
            return self._follow(curves, interval)
