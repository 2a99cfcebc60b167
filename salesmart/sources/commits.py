"""A log of commits in shared storage, saying which data of a stored job counts.

Each commit is one small JSON file named by its number. It gets its name by a
rename that fails if the number is taken, so readers see a commit whole or not at
all, and of two writers only one gets a number.
"""

from __future__ import annotations

import json
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class CommitLog:
    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._gateway, self._hadoop = sc._gateway, sc._jvm.org.apache.hadoop.fs
        self._conf = sc._jsc.hadoopConfiguration()
        self._folder = self._hadoop.Path(path)
        self._files = self._folder.getFileSystem(self._conf)

    def _file(self, number: int):
        return self._hadoop.Path(self._folder, f"{number:012d}.json")

    def numbers(self) -> list[int]:
        """The numbers of all commits, ascending."""
        if not self._files.exists(self._folder):
            return []
        names = [f.getPath().getName() for f in self._files.listStatus(self._folder)]
        return sorted(int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit())

    def read(self, number: int) -> dict:
        stream = self._files.open(self._file(number))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def last(self) -> tuple[int, dict] | None:
        """Number and record of the latest commit."""
        numbers = self.numbers()
        return (numbers[-1], self.read(numbers[-1])) if numbers else None

    def add(self, number: int, record: dict) -> bool:
        """Commit `record` under `number`; False if another writer has that number."""
        draft = self._hadoop.Path(self._folder, f".{uuid.uuid4().hex}")
        stream = self._files.create(draft, True)
        stream.write(json.dumps(record).encode())
        stream.close()
        context = self._hadoop.FileContext.getFileContext(self._files.getUri(), self._conf)
        no_options = self._gateway.new_array(getattr(self._hadoop, "Options$Rename"), 0)
        try:
            context.rename(self._files.makeQualified(draft), self._files.makeQualified(self._file(number)), no_options)
        except Py4JJavaError as error:
            self._files.delete(draft, False)
            if "FileAlreadyExistsException" in str(error.java_exception.getClass()):
                return False
            raise
        return True

    def append(self, record: dict) -> int:
        """Commit `record` under the next free number."""
        number = (self.numbers() or [-1])[-1] + 1
        while not self.add(number, record):
            number += 1
        return number
