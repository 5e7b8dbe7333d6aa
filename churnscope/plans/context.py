"""Access to the cleaned and featured subscriber tables.

Most analyses start from the featured table.  It is written once for each state
of the input files and then read by every job of every session, so that a job
reads only the columns it needs and a lost executor costs no recomputation.
Where no shared output folder is set, the tables are persisted in the session.
"""

from __future__ import annotations

import hashlib
import os
import threading
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from churnscope import __version__
from churnscope.operators.cleaning import clean_subscribers
from churnscope.operators.drivers import factor_counts
from churnscope.operators.features import add_features
from churnscope.sources import tables

_LOCK = threading.RLock()
_CONTEXTS: dict = {}


def _located(spark: SparkSession, path: str):
    """File system and full path, whatever the working directory."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(p)


def input_state(spark: SparkSession, data_dir: str, table: str = tables.EXTRACT) -> str:
    """A short text that changes whenever a file of the table does."""
    fs, path = _located(spark, tables.table_path(data_dir, table))
    found, files = [], fs.listFiles(path, True)
    while files.hasNext():
        f = files.next()
        found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()[:16]


class SubscriberData:
    """The tables of one data folder; the cleaned and featured ones are built on first use."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._tables: dict[str, DataFrame] = {}
        self._cache: dict = {}

    def extract(self) -> DataFrame:
        return tables.read_extract(self.spark, self.data_dir)

    def rules(self) -> DataFrame:
        return tables.read_audience_rules(self.spark, self.data_dir)

    def campaigns(self) -> DataFrame:
        return tables.read_campaigns(self.spark, self.data_dir)

    def model_scores(self) -> DataFrame:
        return tables.read_model_scores(self.spark, self.data_dir)

    def cleaned(self) -> DataFrame:
        return self._table("cleaned", lambda: clean_subscribers(self.extract()))

    def featured(self) -> DataFrame:
        return self._table("featured", lambda: add_features(self.cleaned()))

    def factor_counts(self) -> DataFrame:
        return self._table("factor_counts", lambda: factor_counts(self.featured()).coalesce(1))

    def _table(self, name: str, build) -> DataFrame:
        with _LOCK:
            if name not in self._tables:
                base = output_dir(self.spark, os.path.join("tables", folder_tag(self.spark, self.data_dir)), required=False)
                self._tables[name] = self._written(name, base, build) if base else build().persist(StorageLevel.MEMORY_AND_DISK)
            return self._tables[name]

    def _written(self, name: str, base: str, build) -> DataFrame:
        """The table from a complete folder of this input state and version, or else written to a new one."""
        base = os.path.join(base, f"{__version__}-{input_state(self.spark, self.data_dir)}")
        fs, pattern = _located(self.spark, os.path.join(base, f"{name}-*", "_SUCCESS"))
        complete = sorted(f.getPath().getParent().toString() for f in fs.globStatus(pattern) or [])
        if not complete:
            complete = [os.path.join(base, f"{name}-{uuid.uuid4().hex}")]
            build().write.parquet(complete[0])
        return self.spark.read.parquet(complete[0])

    def memo(self, name: str, build):
        """Keep a derived object (a fitted model, a persisted frame) for reuse by later jobs."""
        with _LOCK:
            if name not in self._cache:
                self._cache[name] = build()
            return self._cache[name]


def subscriber_data(spark: SparkSession, data_dir: str) -> SubscriberData:
    key = (id(spark), spark.sparkContext.applicationId, _located(spark, data_dir)[1].toString(), input_state(spark, data_dir))
    with _LOCK:
        ctx = _CONTEXTS.get(key)
        if ctx is None:
            ctx = SubscriberData(spark, data_dir)
            _CONTEXTS[key] = ctx
        return ctx


def folder_tag(spark: SparkSession, data_dir: str) -> str:
    """A stable tag per input folder, so outputs of different inputs never mix."""
    path = _located(spark, data_dir)[1].toString().rstrip("/")
    return os.path.basename(path) + "-" + hashlib.sha1(path.encode()).hexdigest()[:8]


def output_dir(spark: SparkSession, name: str, required: bool = True) -> str | None:
    """Folder for a job's written tables.

    Taken from the session setting ``spark.churnscope.output.dir``; otherwise a
    folder under the cluster's shared ``spark.checkpoint.dir``.  With neither,
    an error, or None if the folder is not ``required``.
    """
    base = spark.conf.get("spark.churnscope.output.dir", None)
    if not base:
        ckpt = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
        if not ckpt:
            if not required:
                return None
            raise RuntimeError("set spark.churnscope.output.dir or spark.checkpoint.dir to a shared folder")
        base = os.path.join(ckpt, "churnscope-output")
    return os.path.join(base, name)
