"""Small Hadoop FileSystem helpers for folder bookkeeping (existence, rename, delete).

Only metadata operations run on the driver; data always moves in Spark jobs.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession


class FileSystem:
    def __init__(self, spark: SparkSession, path: str):
        self._gateway = spark.sparkContext._gateway
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._path(path).getFileSystem(self._conf)

    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def exists(self, p: str) -> bool:
        return bool(self._fs.exists(self._path(p)))

    def mkdirs(self, p: str) -> None:
        self._fs.mkdirs(self._path(p))

    def rename(self, src: str, dst: str) -> bool:
        return bool(self._fs.rename(self._path(src), self._path(dst)))

    def delete(self, p: str) -> None:
        self._fs.delete(self._path(p), True)

    def list_dirs(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(self._path(p)) if s.isDirectory()]

    def list_files(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(self._path(p)) if s.isFile()]

    def children(self, p: str) -> list[str]:
        """Paths of the visible files and folders in a folder."""
        names = sorted(s.getPath().getName() for s in self._fs.listStatus(self._path(p)))
        return [f"{p}/{name}" for name in names if not name.startswith(("_", "."))]

    def read_text(self, p: str) -> str:
        stream = self._fs.open(self._path(p))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write_new(self, p: str, text: str) -> None:
        """Write a small file that appears whole and at once; fails if it exists, also if another process makes it first."""
        folder, name = p.rsplit("/", 1)
        part = self._path(f"{folder}/.{name}-{uuid.uuid4().hex}")
        stream = self._fs.create(part, False)
        stream.write(bytearray(text.encode()))
        stream.close()
        context = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(self._fs.getUri(), self._conf)
        never = self._gateway.new_array(self._jvm.org.apache.hadoop.fs.Options.Rename, 0)
        context.rename(self._fs.makeQualified(part), self._fs.makeQualified(self._path(p)), never)

    def list_partitions(self, root: str) -> list[str]:
        """The folders two levels below `root`, as `date=.../base64url=...`."""
        return [f"{day}/{key}" for day in self.list_dirs(root) for key in self.list_dirs(f"{root}/{day}")]

    def move(self, src: str, dst: str) -> None:
        """Rename a file or folder; the folder above `dst` is made if it is missing."""
        self.mkdirs(dst.rsplit("/", 1)[0])
        if not self.rename(src, dst):
            raise OSError(f"could not move {src} to {dst}")


def for_each(function: Callable[[str], None], names: Iterable[str]) -> None:
    """Call `function` for each name, several at a time, as metadata calls mostly wait."""
    with ThreadPoolExecutor(16) as pool:
        list(pool.map(function, names))
