"""Distribute this package's source for Python tasks on executors where it is not installed."""

import io
import zipfile
from collections.abc import Iterator
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable

from pyspark import SparkContext
from pyspark.sql import SparkSession

from metercast.sources import filesystem
from metercast.sources.scratch import create_scratch_folder


@cache
def ship_package(context: SparkContext) -> None:
    """Zip this package's source and ship it to the executors via the shared folder, once per application."""
    spark = SparkSession.active()
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for name, source in _iter_source_files(files("metercast"), "metercast"):
            archive.writestr(name, source)
    path = f"{create_scratch_folder(spark, 'package')}/metercast-{filesystem.generate_unique_name()}.zip"
    filesystem.create_file(spark, path, zip_buffer.getvalue())
    context.addPyFile(path)


def _iter_source_files(folder: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()
