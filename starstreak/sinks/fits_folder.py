"""Export of spectra as one FITS file per exposure, written by the executors to shared storage.

Exports are committed atomically. The files and manifest are staged in a draft release under the
output directory. Files are moved to their final paths only after the commit; until that finishes,
readers resolve each file at either its pending or its final path. If an export is interrupted,
readers therefore see either the complete previous export or the complete new one.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starstreak.filesystem import exists, resolve_hadoop_path, qualify_path
from starstreak.operators.batches import to_numpy_vector
from starstreak.operators.records import map_records
from starstreak.releases import VersionedOutput
from starstreak.scratch import checkpoint_df, scratch_scope
from starstreak.sinks.files import move_files, write_files
from starstreak.sinks.fits_encoding import SAMPLE_TYPE, encode_spectrum
from starstreak.sinks.parquet import save_table
from starstreak.sources.archive import list_folder
from starstreak.sources.fits_tables import (
    EXPORTS,
    MANIFEST,
    NUMBER_KEYWORDS,
    PENDING,
    TEXT_KEYWORDS,
)

_SAFE_FOLDER_PATTERN = re.compile(r"[^/._\x00][^/\x00]{0,59}")
_SAFE_IMAGE_NAME_PATTERN = re.compile(r"([A-Za-z0-9][A-Za-z0-9 ._+-]{0,199})\.fits")
_SUFFIX = "_spectrum.fits"
_KEYWORDS = TEXT_KEYWORDS | NUMBER_KEYWORDS


class StaleSpectraError(FileExistsError):
    """Raised when an export would leave stale spectrum files from a previous export."""


def _make_hashed_name(text: str) -> str:
    return f"x~{hashlib.sha256(text.encode()).hexdigest()[:32]}"


def spectrum_file_name(night: str | None, path: str) -> str:
    """Where an exposure's spectrum goes: `n1/a.fits` gives `n1/a_spectrum.fits`.

    A name that could collide, hide the file or leave the folder is replaced by its digest.
    """
    folder = (
        night
        if night and _SAFE_FOLDER_PATTERN.fullmatch(night)
        else _make_hashed_name(night or "")
    )
    parent, _, name = path.rpartition("/")
    name_match = _SAFE_IMAGE_NAME_PATTERN.fullmatch(name) if parent == folder else None
    return (
        f"{folder}/{name_match[1] if name_match else _make_hashed_name(path)}{_SUFFIX}"
    )


def _to_sample_arrays(samples: pa.ListArray) -> list[np.ndarray]:
    flat_samples = samples.flatten()
    table = np.empty(len(flat_samples), SAMPLE_TYPE)
    for name in SAMPLE_TYPE.names:
        table[name] = to_numpy_vector(flat_samples.field(name))
    return np.split(table, np.cumsum(samples.value_lengths().fill_null(0))[:-1])


def _render_batch(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes] | None]:
    rows = zip(
        batch.select(list(_KEYWORDS)).to_pylist(),
        _to_sample_arrays(batch["samples"]),
        batch["samples"].is_valid().to_pylist(),
        strict=True,
    )
    for metadata, samples, has_samples in rows:
        if not has_samples:
            yield None
            continue
        header = {keyword: metadata[column] for column, keyword in _KEYWORDS.items()}
        name = spectrum_file_name(metadata["night"], metadata["path"])
        yield name, encode_spectrum(samples[np.argsort(samples["d"])], header)


def _list_spectrum_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the files in `folder` that have the exported spectrum suffix."""
    files = list_folder(spark, folder).filter(col("tag").endswith(_SUFFIX))
    return files.selectExpr("path AS output_file")


def _check_no_stale_files(exposures: DataFrame, folder: str) -> None:
    expected = map_records(
        exposures.filter("samples IS NOT NULL"),
        lambda night, path: {"output_file": spectrum_file_name(night, path)},
        "output_file string",
        inputs=["night", "path"],
        keep=[],
    )
    stale = _list_spectrum_files(exposures.sparkSession, folder).join(
        expected, "output_file", "left_anti"
    )
    n_stale, example = stale.selectExpr("count(*)", "min(output_file)").first()
    if n_stale:
        raise StaleSpectraError(
            f"{folder} holds {n_stale} spectra, such as {example}, that this export wouldn't"
            " replace; choose another folder, remove them, or allow stale files"
        )


@scratch_scope()
def export_spectra(
    exposures: DataFrame,
    folder: str,
    keep: Sequence[str] = (),
    allow_stale: bool = False,
) -> DataFrame:
    """Write a FITS file for each exposure with non-null `samples`, overwriting any existing file.

    File names and contents depend only on the rows, so task retries and reruns are idempotent.
    Readers load only the files listed in the export's manifest.

    Args:
        exposures: Rows with path, night, target, disperser, airmass, samples and optionally cx.
        folder: The output directory for the manifest and one subdirectory per night. Concurrent
            exports to the same directory are not supported.
        keep: The columns to record in the manifest, in addition to the FITS header columns.
        allow_stale: Whether to allow files from a previous export that this one won't overwrite.
            The library never deletes them. If False, they raise `StaleSpectraError` before any
            output is written. If True, they stay in place but are omitted from the manifest.

    Returns:
        The manifest, with each row's `output_file`, if any, relative to `folder`.
    """
    spark = exposures.sparkSession
    folder = qualify_path(spark, folder)
    if exists(spark, folder) and not allow_stale:
        exposures = checkpoint_df(exposures)
        _check_no_stale_files(exposures, folder)
    if "cx" not in exposures.columns:
        exposures = exposures.selectExpr("*", "double(NULL) AS cx")

    with VersionedOutput(spark, f"{folder}/{EXPORTS}").draft() as release_dir:
        pending_dir = f"{release_dir}/{PENDING}"
        columns = list(dict.fromkeys([*keep, *_KEYWORDS]))
        files = write_files(
            exposures, _render_batch, pending_dir, [*_KEYWORDS, "samples"], columns
        )
        # Cluster by night so that single-night reads can also skip most of the manifest.
        clustered = files.hint("rebalance", "night").sortWithinPartitions(
            "night", "target"
        )
        manifest = save_table(clustered, release_dir, MANIFEST)
    move_files(manifest, pending_dir, folder)
    filesystem, pending_path = resolve_hadoop_path(spark, pending_dir)
    filesystem.delete(pending_path, True)
    return manifest


def find_orphaned_files(manifest: DataFrame, folder: str) -> DataFrame:
    """Return the spectrum files in an export directory that are not listed in the manifest."""
    return _list_spectrum_files(manifest.sparkSession, folder).join(
        manifest, "output_file", "left_anti"
    )
