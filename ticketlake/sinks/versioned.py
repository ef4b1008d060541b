"""Tables stored as numbered, complete versions in a shared folder.

Parquet cannot be merged in place, and overwriting a path while reading it destroys the input.
So every write goes to a new version folder `v=<number>`; a version counts only once Spark's
commit has written its `_SUCCESS` marker, which keeps the previous version readable until the new
one is complete.  Readers take the highest complete version.  One writer per table is assumed.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v=(\d+)$")


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _jvm_fs(spark, path)
    return fs.exists(p)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    fs, p, _ = _jvm_fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that a glob pattern finds."""
    fs, p, _ = _jvm_fs(spark, pattern)
    return [s.getPath().toString() for s in fs.globStatus(p) or []]


def complete_folders(spark: SparkSession, path: str) -> dict[str, int]:
    """The folders in `path` that hold Spark's commit marker, and its time in milliseconds."""
    fs, _, jvm = _jvm_fs(spark, path)
    markers = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{path}/*/_SUCCESS")) or []
    return {s.getPath().getParent().getName(): s.getModificationTime() for s in markers}


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    On a cluster it must be set to storage every executor reaches.  Only a local session may leave it
    unset; a fresh temporary folder is then taken and recorded in the session."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        import tempfile

        d = tempfile.mkdtemp(prefix="ticketlake-")
        spark.conf.set("spark.checkpoint.dir", d)
        spark.sparkContext.setCheckpointDir(d)
    return d


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared work folder."""
    return f"{work_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


class VersionedTable:
    """A table kept as complete numbered versions under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[int]:
        """Complete versions, ascending."""
        out = []
        for name in list_dir(self.spark, self.root):
            m = _VERSION.match(name)
            if m and exists(self.spark, f"{self.root}/{name}/_SUCCESS"):
                out.append(int(m.group(1)))
        return sorted(out)

    def path(self, version: int) -> str:
        return f"{self.root}/v={version:012d}"

    def latest(self, below: int | None = None) -> int | None:
        vs = [v for v in self.versions() if below is None or v < below]
        return vs[-1] if vs else None

    def has(self, version: int) -> bool:
        return exists(self.spark, f"{self.path(version)}/_SUCCESS")

    def read(self, version: int | None = None, schema=None) -> DataFrame:
        v = self.latest() if version is None else version
        if v is None:
            raise FileNotFoundError(f"no complete version under {self.root}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(v))

    def write(self, df: DataFrame, version: int) -> str:
        """Write `df` as `version`.  A folder left by an interrupted attempt at the same version
        holds no _SUCCESS marker and is overwritten; a complete version is never rewritten."""
        if self.has(version):
            return self.path(version)
        df.write.mode("overwrite").parquet(self.path(version))
        return self.path(version)
