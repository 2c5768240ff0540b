"""Tables that change together, each a list of Parquet folders.

Rows are written to new folders first. One small commit file then names the folders of every table,
so readers see all of a change or nothing of it, and a stop in between loses and doubles no row. Commits
are numbered. When two writers finish at once, the second applies its change to the first one's
result, or fails if the two contradict each other.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidyframe.sinks.files import HadoopFiles


class Conflict(RuntimeError):
    """Another writer has changed what this change relies on."""


class FolderTables:
    """Tables under ``root``. Their state is a dictionary: ``tables`` maps names to folders; writers may add notes."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.files = spark, root, HadoopFiles(spark)
        self._commits = posixpath.join(root, "_commits")

    def _last(self) -> tuple[int, dict]:
        names = [name for path in self.files.list(self._commits) if (name := posixpath.basename(path)).endswith(".json")]
        if not names:
            return 0, {"tables": {}}
        return int(max(names).removesuffix(".json")), json.loads(self.files.read_text(posixpath.join(self._commits, max(names))))

    def state(self) -> dict:
        return self._last()[1]

    def read(self, table: str, schema: StructType) -> DataFrame:
        """The committed rows of a table, with the columns of ``schema``."""
        folders = self.state()["tables"].get(table, [])
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders).select(*schema.fieldNames())

    def write(self, table: str, rows: DataFrame) -> str:
        """Write rows to a new folder of a table, which readers do not see before it is committed."""
        rows.write.parquet(folder := posixpath.join(self.root, table, f"run={uuid.uuid4().hex}"))
        return folder

    def commit(self, change: Callable[[dict], dict]) -> None:
        """Replace the state by ``change(state)``; the change is computed again if another commit came first."""
        while True:
            version, state = self._last()
            text = json.dumps(change(state))
            try:
                return self.files.create_text(posixpath.join(self._commits, f"{version + 1:010d}.json"), text)
            except FileExistsError:
                continue
