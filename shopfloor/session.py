"""Session-level helpers: where jobs read tables and where they may write.

Jobs never invent machine-local folders. Anything a job writes (staged tables,
stream checkpoints, exports made by the packaged jobs) goes under the folder the
cluster names in ``spark.checkpoint.dir``, which every executor can reach.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises if the session names none: a job that must write needs a location
    that all executors and a restarted driver can see.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by the "
            "driver and all executors"
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared root for one run of a job."""
    return f"{shared_root(spark)}/shopfloor/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a frame to a new folder under the shared root and read it back, so that
    what follows neither computes it again nor keeps it in memory."""
    path = fresh_dir(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext.checkpoint`` at the shared root if it is not yet set."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_root(spark)}/rdd-checkpoints")


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def spread(frame: DataFrame) -> DataFrame:
    """Spread a frame that arrives in a single partition over all cores.

    A small table stored as one file is read as a single task; a CPU-heavy parse
    after it would then run on one core. It holds one split at most, so the shuffle
    is cheap. Anything larger arrives in several splits and is never shuffled.
    """
    if frame.rdd.getNumPartitions() == 1:
        return frame.repartition(frame.sparkSession.sparkContext.defaultParallelism)
    return frame


def file_system(spark: SparkSession, path: str):
    """A path and the file system that holds it, as Hadoop objects."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file so that readers see all of it or nothing.

    The text goes to a hidden file next to the target first and is then renamed
    into place. An existing target is never replaced: that is an error.
    """
    _move_into_place(spark, path, _write_hidden(spark, path, text))


def write_texts_atomically(spark: SparkSession, texts: dict[str, str]) -> None:
    """``write_text_atomically`` for many files, which appear in the order given."""
    with ThreadPoolExecutor(16) as pool:
        hidden = list(pool.map(lambda item: _write_hidden(spark, *item), texts.items()))
    for path, written in zip(texts, hidden, strict=True):
        _move_into_place(spark, path, written)


def _write_hidden(spark: SparkSession, path: str, text: str):
    jpath, fs = file_system(spark, path)
    tmp = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(jpath.getParent(), f".{jpath.getName()}.tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    return tmp


def _move_into_place(spark: SparkSession, path: str, hidden) -> None:
    jpath, fs = file_system(spark, path)
    if fs.exists(jpath) or not fs.rename(hidden, jpath):
        raise FileExistsError(f"{path} already exists; another writer may have committed it")


def find_files(spark: SparkSession, pattern: str) -> list[str]:
    """Paths of the files that match a pattern with ``*``, in order."""
    jpath, fs = file_system(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(jpath))


def list_names(spark: SparkSession, folder: str, suffix: str) -> list[str]:
    """Names of the files in ``folder`` that end with ``suffix``, in order; hidden
    files (in-progress writes) are skipped."""
    jpath, fs = file_system(spark, folder)
    names = [status.getPath().getName() for status in fs.listStatus(jpath)] if fs.exists(jpath) else []
    return sorted(n for n in names if n.endswith(suffix) and not n.startswith((".", "_")))


def read_text(spark: SparkSession, path: str) -> str:
    """Content of a small text file."""
    jpath, fs = file_system(spark, path)
    stream = fs.open(jpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def read_texts(spark: SparkSession, folder: str, suffix: str) -> list[str]:
    """Contents of the files that ``list_names`` finds."""
    return [read_text(spark, f"{folder}/{name}") for name in list_names(spark, folder, suffix)]


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a scratch folder that the calling job created in this run."""
    jpath, fs = file_system(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)
