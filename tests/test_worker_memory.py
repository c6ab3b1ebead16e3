"""Tests that Arrow batches sent to Python workers stay within a few MiB for any partition size."""

import pytest

from starstreak import schemas
from starstreak.models.forward import extract_by_model
from starstreak.operators import batches
from starstreak.operators.reports import measure_pointing_offsets
from starstreak.session import session_settings
from starstreak.sinks.fits_folder import export_spectra
from starstreak.sources.fits_tables import read_spectrum_samples
from tests.support import builders as build
from tests.support.compare import collect_tuples


@pytest.fixture
def frugal(spark, monkeypatch):
    """Return a new session whose workers raise MemoryError on batches larger than 5 MiB."""

    def slice_with_size_check(batch):
        if batch.nbytes > 5 * 2**20:
            raise MemoryError(f"a batch of {batch.nbytes} bytes")
        return original_slices(batch)

    original_slices = batches._slices
    monkeypatch.setattr(batches, "_slices", slice_with_size_check)
    return spark.newSession()


def test_spectra_are_exported_in_small_batches(frugal, tmp_path):
    sample_expr = "struct(d AS d, 500D AS lambda_nm, 1D AS flux, 1D AS flux_err)"
    exposures_df = frugal.range(300, numPartitions=1).selectExpr(
        "concat('n/', id, '.fits') AS path",
        "'n' AS night",
        "'Vega' AS target",
        "'G1' AS disperser",
        "1D AS airmass",
        f"transform(sequence(1, 1000), d -> {sample_expr}) AS samples",
    )
    export_spectra(exposures_df, str(tmp_path / "fits"))
    assert read_spectrum_samples(frugal, str(tmp_path / "fits")).count() == 300_000


def test_map_batches_preserves_user_configured_batch_size(spark):
    with session_settings(spark, {batches.BATCH_BYTES_SETTING: "32m"}):
        batches.map_batches(
            spark.range(1), lambda batch: {"n": batch["id"]}, "n bigint", ["id"], []
        )
        assert spark.conf.get(batches.BATCH_BYTES_SETTING) == "32m"


def single_partition_work_list(spark, n_files: int):
    files = dict.fromkeys((f"n/{i}.fits" for i in range(n_files)), build.exposure())
    return build.work_list(spark, files).coalesce(1)


def test_pointing_offsets_are_measured_in_small_batches(frugal):
    offsets_df = measure_pointing_offsets(single_partition_work_list(frugal, 400))
    assert collect_tuples(offsets_df, "night", "n", "n_far") == [("n", 400, 0)]


def test_images_are_decoded_and_fitted_in_small_batches(frugal):
    dispersers_df = build.table(frugal, schemas.DISPERSERS, [build.GRATING])
    fitted_df = extract_by_model(single_partition_work_list(frugal, 800), dispersers_df)
    n, min_flux, max_flux = fitted_df.selectExpr(
        "count(flux)", "min(flux)", "max(flux)"
    ).first()
    assert (n, min_flux, max_flux) == (
        800 * 56,
        pytest.approx(40, rel=0.01),
        pytest.approx(40, rel=0.01),
    )
