"""Published tables: one stable place, parts that keep their files, one step to a new version.

A table is a folder. Each write puts new Parquet files beside the old ones; a small
version file then names, for every part (a month, say), the folder that holds it.
The version file appears by a rename that never replaces another, so readers in
any session see the table before the change or after it. A job that is
interrupted leaves the former version in place, and of two jobs that change the same
version one fails. Changing some parts leaves the files of all others alone.
Files of earlier versions stay for readers that still use them.
"""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Callable, Iterable
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_PART = "_part"


class Version(NamedTuple):
    """What one version file says."""

    number: int
    schema: dict[str, Any]
    parts: dict[str, str]
    facts: dict[str, Any]


class PublishedTable:
    """The table at ``base``, cut into parts by the value of ``part`` (a column expression; NULL is a part too)."""

    def __init__(self, spark: SparkSession, base: str, part: Column):
        self.spark, self.base, self.part = spark, base, part
        jvm = spark.sparkContext._jvm
        self._hadoop = jvm.org.apache.hadoop.fs
        self._fs = self._path().getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _path(self, *names: str):
        return self._hadoop.Path(posixpath.join(self.base, *names))

    def current(self) -> Version | None:
        """The newest version, or None before the first."""
        folder = self._path("versions")
        if not self._fs.exists(folder):
            return None
        names = sorted(s.getPath().getName() for s in self._fs.listStatus(folder))
        done = [n for n in names if n.startswith("v")]
        if not done:
            return None
        # A version file has an entry for each part: a few kilobytes.
        file = self._fs.open(self._path("versions", done[-1]))
        text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(file, "UTF-8")
        file.close()
        return Version(int(done[-1][1:]), **json.loads(text))

    def _switch(self, before: Version | None, schema: dict, parts: dict[str, str], facts: dict) -> None:
        """Make a new version current, unless another job has changed ``before`` meanwhile."""
        number = before.number + 1 if before else 1
        draft, final = self._path("versions", f"_{uuid.uuid4().hex}"), self._path("versions", f"v{number:012d}")
        out = self._fs.create(draft, False)
        out.write(json.dumps({"schema": schema, "parts": parts, "facts": facts}).encode())
        out.close()
        sc = self.spark.sparkContext
        context = self._hadoop.FileContext.getFileContext(self._fs.makeQualified(final).toUri(), sc._jsc.hadoopConfiguration())
        keep_existing = sc._gateway.new_array(getattr(self._hadoop, "Options$Rename"), 0)
        context.rename(self._fs.makeQualified(draft), self._fs.makeQualified(final), keep_existing)

    def _write(self, rows: DataFrame, dealt: bool = False) -> dict[str, str]:
        """Write rows to a new folder; the place of each part in it. Large parts are split over tasks."""
        folder = posixpath.join("files", uuid.uuid4().hex)
        named = rows.withColumn(_PART, F.coalesce(self.part.cast("string"), F.lit("none")))
        named = named if dealt else named.hint("rebalance", _PART)
        named.write.partitionBy(_PART).parquet(posixpath.join(self.base, folder))
        written = [s.getPath().getName() for s in self._fs.listStatus(self._path(folder)) if s.isDirectory()]
        return {n.split("=", 1)[1]: posixpath.join(folder, n) for n in written if n.startswith(f"{_PART}=")}

    def replace(self, rows: DataFrame, facts: Callable[[int], dict] = lambda _: {}, dealt: bool = False) -> None:
        """Publish ``rows`` as the whole table.

        With ``dealt``, every part lies in few tasks already, and rows aren't shuffled again.

        ``facts`` gets the number of rows written; what it returns is kept with the version.
        """
        schema, parts = json.loads(rows.schema.json()), self._write(rows, dealt)
        written = self.read(Version(0, schema, parts, {})).count()  # from the files' footers
        self._switch(self.current(), schema, parts, facts(written))

    def update(self, before: Version, changed: Iterable[str], rows: DataFrame, facts: dict | None = None) -> None:
        """Publish ``rows`` as the new contents of the ``changed`` parts of version ``before``."""
        kept = {k: v for k, v in before.parts.items() if k not in set(changed)}
        self._switch(before, before.schema, kept | self._write(rows), before.facts if facts is None else facts)

    def read(self, version: Version | None = None, parts: Iterable[str] | None = None) -> DataFrame:
        """Rows of a version (the current one by default), of all parts or of those named."""
        version = version or self.current()
        if version is None:
            raise FileNotFoundError(f"nothing is published at {self.base}")
        schema = T.StructType.fromJson(version.schema)
        folders = [v for k, v in version.parts.items() if parts is None or k in set(parts)]
        if not folders:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(*(posixpath.join(self.base, f) for f in folders))

    def delete(self, keys: DataFrame) -> None:
        """Delete the rows that agree with a row of ``keys`` in all its columns.

        Only parts that hold such rows are written anew.
        """
        before = self.current()
        if before is None:
            return
        rows = self.read(before)
        doomed = rows.join(keys, keys.columns, "left_semi")
        named = doomed.select(F.coalesce(self.part.cast("string"), F.lit("none"))).distinct()
        changed = [r[0] for r in named.collect()]  # at most one row for each part
        if changed:
            self.update(before, changed, self.read(before, changed).join(keys, keys.columns, "left_anti").select(rows.columns))
