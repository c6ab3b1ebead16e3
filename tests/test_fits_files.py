"""Test FITS decoding and encoding. All files, including the corrupt ones, are synthetic."""

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext

from starstreak import schemas
from starstreak.filesystem import ByteRangeReader
from starstreak.operators.spectra import aggregate_spectra
from starstreak.plans.intake import load_calibration_folder
from starstreak.queries.spectra import spectrum_scan
from starstreak.session import session_settings
from starstreak.sinks.fits_folder import (
    export_spectra,
    find_orphaned_files,
    spectrum_file_name,
)
from starstreak.sources import fits_images
from starstreak.sources.fits_decoding import FitsError, get_first_image, read_hdus
from starstreak.sources.fits_tables import read_spectrum_samples
from tests.support import builders as build
from tests.support.brute_force import parse_file
from tests.support.compare import assert_same_rows, collect_dicts, collect_tuples

PIXELS_2X3 = [[1, 2, 3], [4, 5, 6]]
VALID_IMAGE = build.image(PIXELS_2X3, 16)
TABLE = build.binary_table({"TICK": ("J", np.array([1, 2], ">i4"))})


def decode_frame(content):
    return get_first_image(read_hdus(content))


@pytest.mark.parametrize("bitpix", build.STORED_TYPES)
def test_all_pixel_formats_decode_to_same_adu(bitpix):
    assert decode_frame(build.image(PIXELS_2X3, bitpix)).pixels().tolist() == PIXELS_2X3


def test_scaling_and_undefined_pixels():
    uint16_frame = decode_frame(
        build.image([[-32768, 32767, 7]], 16, BZERO=32768, BLANK=7)
    )
    np.testing.assert_array_equal(uint16_frame.pixels(), [[0, 65535, np.nan]])
    uint64_frame = decode_frame(build.image([[5 - 2**63]], 64, BZERO=2**63))
    assert uint64_frame.pixels().tolist() == [[5]]
    float32_frame = decode_frame(
        build.image([[np.inf, np.nan, 7]], -32, BSCALE=0.5, BLANK=7)
    )
    np.testing.assert_array_equal(float32_frame.pixels(), [[np.nan, np.nan, 3.5]])


def test_file_validation_verdicts(spark):
    cases = {
        "text": (b"transfer stopped", "not_fits"),
        "no_end": (VALID_IMAGE.replace(b"END     ", b"        "), "bad_header"),
        "bitpix": (build.image(PIXELS_2X3, 16, BITPIX=12), "bad_header"),
        "fractional_axis": (build.image(PIXELS_2X3, 16, NAXIS1=3.0), "bad_header"),
        "negative_axis": (build.image(PIXELS_2X3, 16, NAXIS2=-2), "bad_header"),
        "absent_axis": (build.image(PIXELS_2X3, 16, NAXIS2=None), "bad_header"),
        "cut_extension_header": (VALID_IMAGE + TABLE[:100], "bad_header"),
        "short": (VALID_IMAGE[: 2880 + 11], "truncated"),
        "enormous": (build.image(PIXELS_2X3, 16, NAXIS1=10**15), "truncated"),
        "cut_extension": (VALID_IMAGE + TABLE[: 2880 + 3], "truncated"),
        "only_table": (build.empty_primary() + TABLE, "no_image"),
        "cube": (build.image(PIXELS_2X3, 16, NAXIS=3, NAXIS3=1), "no_image"),
        "unpadded": (VALID_IMAGE[: 2880 + 12], "valid"),
        "with_table": (VALID_IMAGE + TABLE, "valid"),
    }
    files_df = build.make_packed_files(
        spark, {f"n/{name}.fits": content for name, (content, _) in cases.items()}
    )
    verdicts = dict(
        collect_tuples(fits_images.validate_files(files_df), "path", "verdict")
    )
    assert verdicts == {
        f"n/{name}.fits": verdict for name, (_, verdict) in cases.items()
    }


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 3600), st.sampled_from(b"0123456789-. '/=E\xff"))
    ),
    st.integers(0, 9000),
)
def test_corrupt_input_raises_only_fits_error(mutations, length):
    content = bytearray(
        build.empty_primary()
        + build.image(PIXELS_2X3, 16, extension=True, PCOUNT=0, BLANK=3, BZERO=1)
    )
    for offset, byte in mutations:
        content[offset] = byte
    try:
        frame = decode_frame(bytes(content[:length]))
    except FitsError as error:
        assert error.verdict in ("not_fits", "bad_header", "truncated", "no_image")
    else:
        assert list(frame.pixels().shape[::-1]) == frame.axes


def test_fetches_only_requested_rows_of_large_file():
    pixels = np.arange(1000 * 500).reshape(1000, 500)
    fetched_chunks = []

    class TrackingReader(ByteRangeReader):
        def __getitem__(self, byte_range):
            fetched_chunks.append(super().__getitem__(byte_range))
            return fetched_chunks[-1]

    frame = decode_frame(TrackingReader(pa.BufferReader(build.image(pixels, 32))))
    np.testing.assert_array_equal(
        frame.pixels(slice(700, 709), slice(5, 14)), pixels[700:709, 5:14]
    )
    assert sum(map(len, fetched_chunks)) < 25_000


def test_parses_cards_in_multi_block_header(spark):
    raw_cards = [
        *["HISTORY = not a value"] * 40,
        "NOTE    = ' crew''s 1/2  ' / it's free text",
        "EXPTIME =  1.5D2 / s",
        "EXPTIME = 3",
        "FOCUS   =      / unset",
        "EMPTY   = ''",
        "PAIR    = (1, 2)",
        "NOEQUAL   7",
    ]
    cards_df = fits_images.read_cards(
        build.make_packed_files(
            spark, {"n/a.fits": build.image(PIXELS_2X3, raw_cards=raw_cards)}
        )
    )
    assert collect_tuples(
        cards_df.filter("card_no > 4"), "card_no", "keyword", "kind", "value", "number"
    ) == [
        (45, "NOTE", "string", " crew's 1/2", None),
        (46, "EXPTIME", "number", "1.5D2", 150.0),
        (47, "EXPTIME", "number", "3", 3.0),
        (48, "FOCUS", "undefined", None, None),
        (49, "EMPTY", "string", "", None),
        (50, "PAIR", "other", "(1, 2)", None),
    ]


def test_extension_inherits_only_missing_keywords(spark):
    primary = build.empty_primary(EXPTIME=5, AIRMASS=1.5, GAIN=2, OBJECT="Vega")
    extension = build.image(
        PIXELS_2X3,
        extension=True,
        AIRMASS="unknown",
        GAIN=0,
        OBJECT="",
        raw_cards=["GAIN    = 9"],
    )
    headers_df = fits_images.read_headers(
        build.make_packed_files(spark, {"n/a.fits": primary + extension})
    )
    assert collect_tuples(
        headers_df, "hdu", "kind", "width", "exptime", "airmass", "gain", "object_name"
    ) == [
        (0, "PRIMARY", None, 5.0, 1.5, 2.0, "Vega"),
        (1, "IMAGE", 3, 5.0, None, 0.0, None),
    ]
    cards = headers_df.filter("hdu = 1").first()["cards"]
    assert (cards["GAIN"], cards["AIRMASS"], "EXPTIME" in cards) == (
        "0",
        "unknown",
        False,
    )


def test_reads_pixel_rows_from_every_image_hdu(spark):
    extension = build.image([[np.nan, 8], [np.nan, np.nan]], extension=True)
    files = {
        "n/a.fits": VALID_IMAGE + TABLE + extension,
        "n/b.fits": build.image([[7]]),
        "n/c.fits": b"text",
    }
    pixel_rows_df = fits_images.read_pixel_rows(
        build.make_packed_files(spark, files).coalesce(1)
    )
    assert collect_tuples(
        pixel_rows_df, "path", "hdu", "y", "adu", "n_defined", "adu_sum", "x_moment"
    ) == [
        ("n/a.fits", 0, 0, [1, 2, 3], 3, 6, 8),
        ("n/a.fits", 0, 1, [4, 5, 6], 3, 15, 17),
        ("n/a.fits", 2, 0, [None, 8], 1, 8, 8),
        ("n/a.fits", 2, 1, [None, None], 0, None, None),
        ("n/b.fits", 0, 0, [7], 1, 7, 0),
    ]


def test_calibration_columns_are_resolved_by_name(spark, tmp_path):
    columns = {
        "NOTE": ("3A", np.array([b"abc", b"def"])),
        "FLUX": ("1E", np.array([2.5, np.inf], ">f4")),
        "PAIR": ("2I", np.array([[1, 2], [3, 4]], ">i2")),
        "WAVELENGTH": ("J", np.array([4000, 4105], ">i4")),
    }
    primary = build.empty_primary(TARGET="Vega  ", VERSION=2)
    valid_content = primary + build.binary_table(columns, TUNIT4="ANGSTROM")
    files = {
        "deep/sound.fits": valid_content,
        "cut.fits": valid_content[: 2 * 2880 + 5],
        "no_flux.fits": primary + TABLE,
        "no_table.fits": primary,
        "text_version.fits": build.empty_primary(TARGET="Vega", VERSION="2")
        + build.binary_table(columns),
    }
    points_df = load_calibration_folder(
        spark, build.write_files(tmp_path / "in", files), str(tmp_path)
    )
    assert collect_tuples(points_df) == [
        ("deep/sound.fits", 0, "Vega", 2, 400.0, 2.5),
        ("deep/sound.fits", 1, "Vega", 2, 410.5, None),
    ]
    invalid_files = collect_dicts(spark.read.parquet(str(tmp_path / "unsound_files")))
    assert {row["path"] for row in invalid_files} == files.keys() - {"deep/sound.fits"}


def test_export_round_trips_edge_case_names_and_values(spark, tmp_path):
    rows = [
        *build.spectrum("007/a.fits", [500.0, 400.0], [1 / 3, -1e-300], airmass=1e-7),
        *build.spectrum(
            "n2/a.fits", [None], [None], target=None, disperser="", airmass=None
        ),
        *build.spectrum(
            "n2/l'étoile: 50% & more.fits", [1.0], [2.0], target=" 薄雲 " * 20
        ),
        *build.spectrum("../../_a.fits", [1.0], [2.0], night="_hidden"),
        *build.spectrum("n3/a.fits", [1.0], [2.0], night="n2"),
    ]
    non_finite_rows = build.spectrum(
        "n2/b.fits", [math.inf], [math.nan], airmass=math.nan
    )
    spectra_df = aggregate_spectra(
        build.make_saved_spectra(spark, rows, rows, non_finite_rows),
        ["flux", "flux_err"],
    )
    out_dir = tmp_path / "out"
    for _ in range(2):
        exported_df = export_spectra(spectra_df, str(out_dir))
    null_rows = build.spectrum("n2/b.fits", [None], [None], airmass=None)
    assert_same_rows(
        read_spectrum_samples(spark, str(out_dir)), rows + null_rows, tolerance=0
    )

    files = [
        path
        for path in tmp_path.rglob("*")
        if path.is_file() and "_export" not in path.parts
    ]
    assert sorted(
        (str(path.relative_to(out_dir)),) for path in files
    ) == collect_tuples(exported_df, "output_file")
    for path in files:
        _, (_, table) = parse_file(path.read_bytes())
        assert (
            path.stat().st_size % 2880 == 0
            and table.own("XTENSION", "value") == "BINTABLE"
        )
    assert collect_tuples(
        find_orphaned_files(exported_df.filter("path != '007/a.fits'"), str(out_dir))
    ) == [("007/a_spectrum.fits",)]


def test_task_retry_leaves_no_partial_output(spark, tmp_path):
    def fail_first_attempt(batches):
        for i, batch in enumerate(batches):
            if i == 30 and TaskContext.get().attemptNumber() == 0:
                (tmp_path / "died").touch()
                raise OSError("the executor is lost")
            yield batch

    spectra = [build.spectrum(f"n/{i}.fits", [500.0], [1.0]) for i in range(40)]
    spectra_df = aggregate_spectra(
        build.make_saved_spectra(spark, *spectra), ["flux", "flux_err"]
    ).coalesce(1)
    out_dir = tmp_path / "out"
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 1}):
        export_spectra(
            spectra_df.mapInArrow(fail_first_attempt, spectra_df.schema), str(out_dir)
        )
    assert (tmp_path / "died").exists()
    assert (
        sum(
            path.is_file() and "_export" not in path.parts
            for path in out_dir.rglob("*")
        )
        == 40
    )
    assert_same_rows(
        read_spectrum_samples(spark, str(out_dir)), [row for (row,) in spectra]
    )


@settings(deadline=None, database=None)
@given(
    st.sets(st.from_regex(r"(n|m|\.\.)?/?[a_. /]{0,3}(\.fits)?", fullmatch=True)),
    st.text("n./_", max_size=3),
)
def test_spectrum_file_names_are_unique_and_prevent_path_traversal(paths, night):
    names = {spectrum_file_name(night, path) for path in paths}
    assert len(names) == len(paths)
    assert all(
        [segment[0] not in "._" for segment in name.split("/")] == [True, True]
        for name in names
    )


def test_large_file_without_end_card_fails_after_few_reads():
    content = build.ReadTrackingBytes(b"SIMPLE  =" + b" " * 2**25)
    with pytest.raises(FitsError, match="no END"):
        read_hdus(content)
    assert len(content.reads) < 12


def test_rerun_does_not_read_stale_spectra(spark, tmp_path):
    first, second = (build.spectrum(f"n/{name}.fits", [500.0], [1.0]) for name in "ab")
    for samples in (first + second, first):
        build.write_table(
            tmp_path / "saved_spectra.parquet", schemas.SAVED_SPECTRA, samples
        )
        assert_same_rows(
            spectrum_scan(spark, str(tmp_path), str(tmp_path / "out")), samples
        )
