"""Folder operations through the Hadoop file system API (local, HDFS, object stores)."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

MARKER = "_COMMITTED"


class Folders:
    """Listing, commit markers and small files under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._Path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def mkdirs(self, path: str) -> None:
        self._fs.mkdirs(self._Path(path))

    def children(self, path: str) -> list[str]:
        """Names of the sub-folders of ``path`` not starting with ``_`` or ``.``, sorted."""
        p = self._Path(path)
        if not self._fs.exists(p):
            return []
        return sorted(
            s.getPath().getName()
            for s in self._fs.listStatus(p)
            if s.isDirectory() and not s.getPath().getName().startswith(("_", "."))
        )

    def mark(self, path: str, note: str = "") -> None:
        """Make the folder visible to readers: write its commit marker (holding ``note``)."""
        self.write_text(f"{path}/{MARKER}", note)

    def committed(self, path: str) -> bool:
        return self.exists(f"{path}/{MARKER}")

    def files(self, path: str) -> list[str]:
        """Names of the files in ``path`` not starting with ``_`` or ``.``, sorted."""
        p = self._Path(path)
        if not self._fs.exists(p):
            return []
        names = (s.getPath().getName() for s in self._fs.listStatus(p) if s.isFile())
        return sorted(n for n in names if not n.startswith(("_", ".")))

    def publish(self, path: str, text: str) -> None:
        """Write a new file that readers see whole or not at all; fails if it exists."""
        draft = path.rsplit("/", 1)[0] + f"/_{uuid.uuid4().hex}"
        self.write_text(draft, text)
        if self.exists(path) or not self._fs.rename(self._Path(draft), self._Path(path)):
            raise FileExistsError(f"another writer has published {path}")

    def write_text(self, path: str, text: str) -> None:
        out = self._fs.create(self._Path(path), True)
        out.write(text.encode())
        out.close()

    def read_text(self, path: str) -> str:
        inp = self._fs.open(self._Path(path))
        try:
            return self.spark._jvm.org.apache.commons.io.IOUtils.toString(inp, "UTF-8")
        finally:
            inp.close()
