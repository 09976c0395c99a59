"""Makes this library importable for the tasks of a session."""

from __future__ import annotations

import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

_PACKAGE = Path(__file__).resolve().parents[1]
_shipped: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Send the library's modules to the executors, once per application.

    Does nothing where the library itself was loaded from an archive, since
    ``--py-files`` has then sent it already.
    """
    application = spark.sparkContext.applicationId
    if application in _shipped or not _PACKAGE.is_dir():
        return
    archive = Path(tempfile.mkdtemp(prefix="larder-")) / "larder-library.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for module in sorted(_PACKAGE.rglob("*.py")):
            out.write(module, module.relative_to(_PACKAGE.parent))
    spark.sparkContext.addPyFile(str(archive))
    _shipped.add(application)
