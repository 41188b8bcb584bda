"""Make this package importable in the executors' Python processes."""

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from tracemend.sources.folders import create_scratch_folder

_PACKAGE = Path(__file__).parent
_ARCHIVE_NAME = f"{_PACKAGE.name}.zip"


def ship_package(spark: SparkSession) -> None:
    """Ship the package to the executors, unless it is already shipped or runs from an archive."""
    sc = spark.sparkContext
    if not _PACKAGE.is_dir() or any(
        path.endswith(_ARCHIVE_NAME) for path in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(_PACKAGE.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    sc.addPyFile(
        create_scratch_folder(spark, "code").write_file(
            _ARCHIVE_NAME, buffer.getvalue()
        )
    )
