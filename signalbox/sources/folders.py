"""File utilities for any Hadoop-compatible file system."""

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from signalbox.schemas import parse_column_types


class HadoopFolder:
    """A path on a Hadoop-compatible file system, for directory listings and small JSON metadata files."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._at().getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")

    def create(self) -> None:
        if not self._fs.mkdirs(self._at()):
            raise OSError(f"cannot create {self.path}")

    def is_file(self) -> bool:
        return self._fs.isFile(self._at())

    def has(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def names(self, subdir: str = "") -> list[str]:
        """Return the sorted names of non-hidden entries in this directory or in ``subdir``."""
        if not self.has(subdir):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._at(subdir))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def rename(self, src: str, dst: str) -> None:
        """Rename ``src`` to ``dst``, which must not already exist."""
        if self.has(dst) or not self._fs.rename(self._at(src), self._at(dst)):
            raise OSError(f"cannot commit {self.path}/{dst}")

    def remove(self, name: str) -> None:
        self._fs.delete(self._at(name), True)

    def read_note(self, name: str) -> dict:
        stream = self._fs.open(self._at(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_note(self, name: str, metadata: dict) -> None:
        """Atomically write ``metadata`` to a new JSON file."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(json.dumps(metadata).encode())
        finally:
            stream.close()
        self.rename(temp_name, name)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from unions and joins."""
    null_columns = ", ".join(
        f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in parse_column_types(schema).items()
    )
    return spark.sql(f"SELECT {null_columns} LIMIT 0")
