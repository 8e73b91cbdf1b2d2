"""Session helpers shared by the loaders."""

from __future__ import annotations

import weakref

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

_SIBLINGS: "weakref.WeakKeyDictionary[SparkSession, dict[str, tuple[SparkSession, dict, str]]]" = weakref.WeakKeyDictionary()


def sibling_session(spark: SparkSession, purpose: str, settings: dict[str, str]) -> SparkSession:
    """A session sharing ``spark``'s context, catalog and settings, with ``settings`` on top.

    Used where a load needs a setting that must not leak into the caller's other work (or into
    streams running beside it).  The caller's current settings are copied on every call, so
    later changes to them carry over.  Tables are shared; temporary views are not.
    """
    family = _SIBLINGS.setdefault(spark, {})
    clone, copied, last = family.get(purpose, (None, {}, ""))
    # As one text, since reading the settings one by one takes longer than many a small load's other steps.
    text = spark.conf._jconf.getAllAsJava().toString()
    if text == last and all(copied.get(key) == value for key, value in settings.items()):
        return clone
    if clone is None:
        clone = spark.newSession()
    current = spark.conf.getAll
    for key, value in current.items():
        if copied.get(key) == value or key in settings:
            continue
        if not key.startswith("spark.") or clone.conf.isModifiable(key):
            clone.conf.set(key, value)
    for key, value in settings.items():
        if copied.get(key) != value:
            clone.conf.set(key, value)
    family[purpose] = (clone, {**current, **settings}, text)
    return clone


def exact_names(spark: SparkSession) -> SparkSession:
    """A sibling session in which column names match case-sensitively.

    Trip files are matched to the target by exact column name: a file whose column is spelt
    ``vendorid`` does not supply ``VendorID``.  Spark matches Parquet columns without regard to
    case unless ``spark.sql.caseSensitive`` is set, and flipping that on the caller's session
    would leak into their other work, so loads read through a sibling session instead.  It
    also lists the files it is handed with ``listing_parallelism`` tasks.
    """
    settings = {"spark.sql.caseSensitive": "true", LISTING_TASKS: str(listing_parallelism(spark))}
    return sibling_session(spark, "exact", settings)


def listing_parallelism(spark: SparkSession, tasks: int | None = None) -> int:
    """Tasks for listing a landing tree: ``tasks``, else the cluster's parallelism up to 1024.

    Spark's file stream source lists its folder with as many tasks as
    ``spark.sql.sources.parallelPartitionDiscovery.parallelism`` allows (10000 by default),
    however few folders there are, and pays that on every trigger.
    """
    if tasks:
        return int(tasks)
    return max(1, min(spark.sparkContext.defaultParallelism, 1024))


def plain_local_files(spark: SparkSession) -> None:
    """Read ``file:`` paths in this session as plain files, without Hadoop's checksum side files.

    Hadoop's default local file system treats ``.name.crc`` beside ``name`` as that file's
    checksum and fails the read when they disagree.  A folder mirroring object storage (a bucket
    mount, a copied landing) can hold ``.crc`` objects that are nothing of the kind, so such a
    folder is read through the raw local file system instead.  Hadoop settings made on the
    session apply to the files it reads, and to the loaders' sibling session.
    """
    spark.conf.set("fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
    spark.conf.set("fs.file.impl.disable.cache", "true")


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, as the session names it, or None."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None)


def keep(df: DataFrame) -> DataFrame:
    """Materialise a small, reused intermediate result so that later steps never recompute it.

    With a shared checkpoint folder the rows are written there (``checkpoint``), which cuts the
    lineage and survives the loss of any executor.  Without one they are persisted to memory and
    disk; a lost block is then recomputed from its lineage.
    """
    spark = df.sparkSession
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    if not checkpoint_dir(spark):
        kept.count()
        return kept
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    # Persisted first, so that writing the checkpoint reuses the rows computed for it instead of
    # computing them a second time.
    written = kept.checkpoint(eager=True)
    kept.unpersist()
    return written


def hadoop_path(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and ``path`` as it names it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def marker_exists(spark: SparkSession, path: str) -> bool:
    """Whether the marker file ``path`` exists (one metadata call to its file system)."""
    fs, hpath = hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def write_marker(spark: SparkSession, path: str) -> None:
    """Create the empty marker file ``path``."""
    fs, hpath = hadoop_path(spark, path)
    fs.create(hpath, True).close()
