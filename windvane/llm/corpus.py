"""Access to a corpus: a folder containing the documents and their related tables."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from windvane.session import configure

# Text lengths vary a thousandfold, so limit Arrow batches by bytes as well as by row count.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def configure_for_text(spark: SparkSession) -> SparkSession:
    """Apply the settings required by the corpus operators to a running session.

    In local mode, this also adds the library to the Python workers' ``PYTHONPATH``. On a
    cluster, the library must be installed or shipped with ``--py-files``.
    """
    configure(spark).conf.set(BATCH_SETTING, str(BATCH_BYTES))
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        current_paths = sc.environment.get("PYTHONPATH", "").split(os.pathsep)
        paths = dict.fromkeys(
            filter(None, [*current_paths, str(Path(__file__).resolve().parents[2])])
        )
        sc.environment["PYTHONPATH"] = os.pathsep.join(paths)
    return spark


def in_fold(fold: int, n_folds: int) -> Column:
    """Test whether the ``doc_id`` string's CRC-32 mod ``n_folds`` is ``fold``. False for null."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


class Corpus:
    """Reads each table from ``<folder>/<name>.parquet``, which may be a file or a directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure_for_text(spark)
        self.folder = str(folder).rstrip("/")

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def documents(self) -> DataFrame:
        """Read the documents: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
        return self._read("documents")

    def labels(self) -> DataFrame:
        """Read ``doc_id`` and the 0/1 labels ``quality`` and ``toxic`` for the labeled subset."""
        return self._read("labels")

    def benchmark(self) -> DataFrame:
        """Read the benchmark items that must be kept out of training: ``item_id`` and ``text``."""
        return self._read("benchmark")

    def pages(self) -> DataFrame:
        """Read the crawled pages: ``page_id``, ``url`` and ``html``."""
        return self._read("pages")
