"""Distribution of this package to Spark's Python workers."""

import io
import threading
import weakref
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from starstreak.filesystem import write_bytes
from starstreak.scratch import new_scratch_path

_shipped_contexts = weakref.WeakSet()
_shipping_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip this package and distribute it to the Python workers, once per application.

    This is a no-op if the package was imported from an archive, as with `--py-files`.
    """
    package_dir = Path(__file__).parent
    with _shipping_lock:
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for file in (*package_dir.rglob("*.py"), *package_dir.rglob("*.sql")):
                archive.writestr(
                    file.relative_to(package_dir.parent).as_posix(), file.read_bytes()
                )
        zip_path = f"{new_scratch_path(spark, 'package')}.zip"
        write_bytes(spark, zip_path, buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path)
        _shipped_contexts.add(spark.sparkContext)
