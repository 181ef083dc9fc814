"""Make the library importable in the executors' Python workers, wherever the application was started."""

import io
import uuid
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark.sql import SparkSession

from opsmart.sources.files import Folder
from opsmart.sources.scratch import shared_folder

_PACKAGE = Path(__file__).resolve().parents[1]
_shipped_contexts = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Zip the package and distribute it to all executors, once per application.

    Skipped if the package was imported from an archive, since `--py-files` has already distributed it.
    """
    context = spark.sparkContext
    if context in _shipped_contexts or not _PACKAGE.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(_PACKAGE.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, shared_folder(spark))
    archive_name = f"{_PACKAGE.name}-{uuid.uuid4().hex}.zip"
    folder.write_bytes(archive_name, zip_buffer.getvalue())
    context.addPyFile(f"{folder.uri}/{archive_name}")
    _shipped_contexts.add(context)
