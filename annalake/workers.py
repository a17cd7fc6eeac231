"""Distribution of this package to executors so that their Python workers can import it."""

import io
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from annalake.storage.scratch import get_application_folder

_PACKAGE = Path(__file__).parent
_shipped_applications: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package's source files to all current and future executors, once per application.

    Skipped if the package was imported from an archive, since `--py-files` has already distributed it.
    """
    sc = spark.sparkContext
    if sc.applicationId in _shipped_applications or not _PACKAGE.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for source_path in _PACKAGE.rglob("*.py"):
            archive.write(source_path, source_path.relative_to(_PACKAGE.parent))
    zip_path = get_application_folder(spark) / f"annalake-{uuid.uuid4().hex}.zip"
    zip_path.write_bytes(zip_buffer.getvalue())
    sc.addPyFile(zip_path.uri)
    _shipped_applications.add(sc.applicationId)
