"""A folder of numbered entries, each of which appears whole and only once.

An entry is a small JSON file that is written aside and then renamed to its number. The rename
fails if the number is taken, so of several writers one wins and the others see it. File systems with
an atomic rename (HDFS, local disks) give that; plain object stores don't.
"""

from __future__ import annotations

import json
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Journal:
    def __init__(self, spark: SparkSession, folder: str):
        self._jvm, self._conf = spark._jvm, spark._jsc.hadoopConfiguration()
        self._gateway = spark.sparkContext._gateway
        self.folder = folder.rstrip("/")

    def _path(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")

    def latest(self) -> tuple[int, dict | None]:
        """The last entry and its number; 0 and None in an empty journal."""
        folder = self._path("")
        files = folder.getFileSystem(self._conf)
        if not files.exists(folder):
            return 0, None
        number = max((int(f.getPath().getName()) for f in files.listStatus(folder) if f.getPath().getName().isdigit()), default=0)
        return (number, self.entry(number)) if number else (0, None)

    def entry(self, number: int) -> dict:
        path = self._path(f"{number:010d}")
        stream = path.getFileSystem(self._conf).open(path)
        try:
            return json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def add(self, number: int, entry: dict) -> bool:
        """Write an entry; False if another writer has taken its number."""
        aside, final = self._path(f".{number:010d}-{uuid.uuid4().hex}"), self._path(f"{number:010d}")
        stream = aside.getFileSystem(self._conf).create(aside)
        stream.write(bytearray(json.dumps(entry).encode()))
        stream.close()
        files = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(aside.getFileSystem(self._conf).getUri(), self._conf)
        try:
            files.rename(aside, final, self._gateway.new_array(self._jvm.org.apache.hadoop.fs.Options.Rename, 0))
        except Py4JJavaError as error:
            if "FileAlreadyExistsException" not in error.java_exception.getClass().getName():
                raise
            files.delete(aside, False)
            return False
        return True
