"""Directory helpers and intermediate tables on the cluster's shared file system."""

import logging
import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from loamline.session import is_single_machine

log = logging.getLogger(__name__)

# Scratch tables are always scanned in full, so skip the _SUCCESS marker and Parquet statistics.
_SCRATCH_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
    "parquet.column.statistics.enabled": False,
    "parquet.size.statistics.enabled": False,
}

_scoped_scratch: ContextVar[str | None] = ContextVar("scoped_scratch", default=None)


class Folder:
    """A directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._as_path(str(path))
        self._spark = spark
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    @property
    def address(self) -> str:
        """The fully qualified path without percent-encoding, as reported by Spark's file scans."""
        return self._files.makeQualified(self._path).toString()

    @property
    def pattern(self) -> str:
        """The fully qualified path with glob metacharacters escaped."""
        return re.sub(r"[][{}*?\\]", r"\\\g<0>", self.address)

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def behind_mount(self) -> "Folder":
        """Resolve a ``viewfs`` path to its target directory; return self if it has no single target."""
        if self._files.getUri().getScheme() != "viewfs" or not self.exists():
            return self
        prefix = (
            self._files.makeQualified(self._path).toUri().getPath().rstrip("/") + "/"
        )
        mounts = (
            point.getMountedOnPath().toUri() for point in self._files.getMountPoints()
        )
        if any(mount.getPath().startswith(prefix) for mount in mounts):
            return self
        return Folder(self._spark, self._files.resolvePath(self._path).toString())

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def create_until_exit(self) -> None:
        """Create the directory, which must not exist, and delete it when the application exits."""
        self._create_new()
        self._files.deleteOnExit(self._path)

    @contextmanager
    def create_for_block(self) -> Iterator[None]:
        """Create the directory, which must not exist, and delete it when the ``with`` block exits."""
        self._create_new()
        try:
            yield
        finally:
            self._files.delete(self._path, True)

    def has(self, pattern: str) -> bool:
        """Return whether any entry matches a glob pattern such as ``batch=*/audit.parquet``."""
        return len(self._matches(pattern)) > 0

    def glob(self, pattern: str) -> list[str]:
        """Return the full paths of the entries matching a glob pattern."""
        return [entry.getPath().toString() for entry in self._matches(pattern)]

    def walk(self) -> Iterator[tuple[str, int]]:
        """Recursively yield the relative path and size of every file, including hidden files."""
        stack = [("", self._path)]
        while stack:
            prefix, directory = stack.pop()
            entries = self._files.listStatusIterator(directory)
            while entries.hasNext():
                entry = entries.next()
                path = entry.getPath()
                entry = self._files.getFileStatus(path) if entry.isSymlink() else entry
                if entry.isDirectory():
                    stack.append((f"{prefix}{path.getName()}/", path))
                else:
                    yield prefix + path.getName(), entry.getLen()

    def copy_file(self, path: str, target_path: str) -> None:
        """Copy the file at the relative ``path`` to a full path on any file system."""
        source = self._as_path(f"{self.address}/{path}")
        target = Folder(self._spark, target_path)
        self._spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
            self._files,
            source,
            target._files,
            target._path,
            False,
            self._files.getConf(),
        )

    def size_of(self, name: str) -> int:
        """Return the total size in bytes of all files under the named entry."""
        return self._files.getContentSummary(
            self._as_path(self._path, name)
        ).getLength()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file without overwriting, creating the directory if needed."""
        with closing(
            self._files.create(self._as_path(self._path, name), False)
        ) as stream:
            stream.write(bytearray(text.encode()))

    def rename(self, target_path: str) -> None:
        """Move the directory to ``target_path``, which must not exist."""
        target = self._as_path(target_path)
        if self._files.exists(target):
            raise FileExistsError(target_path)
        if not self._files.rename(self._path, target):
            raise OSError(f"could not rename {self._path} to {target_path}")

    def _matches(self, pattern: str) -> Sequence:
        return self._files.globStatus(self._as_path(self._path, pattern)) or ()

    def _create_new(self) -> None:
        if self.exists():
            raise FileExistsError(str(self._path))
        self.create()


def table_path(base_dir: str, name: str) -> str:
    """Return a table's path. Inputs and outputs share this layout so that jobs can be chained."""
    return f"{base_dir}/{name}.parquet"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_single_machine(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="loamline-"))
    return sc.getCheckpointDir()


def resolve_output_dir(
    spark: SparkSession, job_name: str, output_dir: str | None = None
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared directory."""
    resolved_dir = (
        output_dir
        or f"{get_shared_dir(spark)}/loamline-output/{job_name}-{uuid.uuid4().hex}"
    )
    log.info("%s writes to %s", job_name, resolved_dir)
    return str(resolved_dir)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique temporary path under the shared directory.

    It is deleted when the enclosing ``scratch_scope`` exits, or otherwise on application exit.
    """
    scratch_dir = _scoped_scratch.get() or _get_session_scratch_dir(
        spark, get_shared_dir(spark)
    )
    return f"{scratch_dir}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the ``with`` block's scratch tables on exit so they do not accumulate across batches."""
    scratch_dir = new_scratch_path(spark)
    with Folder(spark, scratch_dir).create_for_block():
        token = _scoped_scratch.set(scratch_dir)
        try:
            yield
        finally:
            _scoped_scratch.reset(token)


def materialize(frame: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``frame`` to a scratch Parquet table and return a DataFrame that reads it back.

    Unlike a cache, the table survives executor loss and truncates the lineage. Unlike a checkpoint,
    it supports column pruning and gives the planner its true size, so Spark broadcasts it only
    when it is small. ``reader`` is the session to read it with, by default the DataFrame's own.
    """
    spark = reader or frame.sparkSession
    path = new_scratch_path(spark)
    frame.write.options(**_SCRATCH_OPTIONS).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@cache
def _get_session_scratch_dir(spark: SparkSession, root: str) -> str:
    scratch_dir = f"{root}/loamline-scratch-{uuid.uuid4().hex}"
    Folder(spark, scratch_dir).create_until_exit()
    return scratch_dir
