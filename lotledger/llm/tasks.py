"""Helpers for running this package's numpy code inside Spark tasks."""

import ctypes
import functools
import io
import sys
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import lotledger
from lotledger.llm.words import iter_chunk_slices
from lotledger.session import new_scratch_path

Batches = Iterable[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, making this library importable on the executors."""
    ship_library(df.sparkSession.sparkContext)

    def process_partition(batches: Batches) -> Batches:
        with releasing_memory():
            yield from func(batches)

    return df.mapInArrow(process_partition, schema)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that calls ``func`` on chunks of whole texts. ``func`` must return one value per text."""
    ship_library(SparkSession.active().sparkContext)

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with releasing_memory():
            for texts in batches:
                for chunk_slice in iter_chunk_slices(texts):
                    yield func(texts[chunk_slice])

    return F.arrow_udf(apply_in_chunks, return_type)


@contextmanager
def releasing_memory() -> Iterator[None]:
    """Release freed memory to the operating system on exit.

    Spark reuses Python workers, and the Arrow and numpy allocators each retain freed memory that the other cannot
    use. Without this, a worker would hold the peak memory of both through all later stages, even JVM-only ones.
    """
    try:
        yield
    finally:
        pa.default_memory_pool().release_unused()
        # malloc_trim is only available in glibc.
        if sys.platform == "linux" and (
            malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
        ):
            malloc_trim(ctypes.c_size_t(0))


@functools.cache
def ship_library(sc: SparkContext) -> None:
    """Distribute this library to executors as a zip in the shared scratch directory. Not needed with ``--py-files``."""
    package_dir = Path(lotledger.__file__).parent
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    location = f"{new_scratch_path(SparkSession.active(), 'library')}/{package_dir.name}-{uuid.uuid4().hex}.zip"
    path = sc._jvm.org.apache.hadoop.fs.Path(location)
    stream = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    sc.addPyFile(location)
