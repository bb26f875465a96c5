"""Storing named tables so that a replacement is all-or-nothing.

A plain Parquet ``mode("overwrite")`` deletes the old files before the new ones exist, so a failed
or killed write leaves a partial or empty table. Here every write of a table goes to a new version
folder ``<root>/<schema>/<table>/v<number>`` (with the format as its ending, if it isn't Parquet); once Spark's write job has committed, the store adds
a ``_COMMITTED`` marker file, and readers take the newest version that has one. A table therefore changes
from its complete old content to its complete new content in one step, a failed write leaves the
previous version in place, and a rerun needs no cleanup: an unfinished version folder is simply
skipped. The newest version is also published in the session catalog as a view
``<schema>.<table>``, so SQL users can query it by name.

Before replacing a table its stored column types are compared with the new ones: a changed type
is refused with an error naming the table and column, unless the caller passes
``overwrite_schema=True``.

Older versions stay on disk (they are what a reader that started earlier is still reading);
removing them is left to the storage's retention policy, but for :meth:`TableStore.erase`. One writer per
table at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

_VERSION = re.compile(r"^v(\d{10})(?:\.(.+))?$")
_MARKER = "_COMMITTED"
_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


class SchemaMismatchError(ValueError):
    """A write would change the type of a stored column."""


def _format(path: str) -> str:
    """The format of a version folder."""
    return _VERSION.match(path.rsplit("/", 1)[1])[2] or "parquet"


@dataclass(frozen=True)
class WriteResult:
    """A stored table version and its row count."""

    table: str
    version: str
    row_count: int


@dataclass(frozen=True)
class Erasure:
    """What an erasure did to one table.

    ``left`` names the older version folders that still hold the rows because another run wrote them;
    whoever owns the storage has to delete these.
    """

    table: str
    removed_rows: int
    row_count: int
    left: tuple[str, ...]


class TableStore:
    """Versioned tables under ``root``, grouped in a named schema.

    New versions are stored as ``table_format``: Parquet, ORC or any other format of this session that gives
    values and types back as they were. A format that doesn't is refused here, before anything is stored.
    Versions stored in another format stay readable.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str = "review_insights", table_format: str = "parquet"):
        if not _NAME.match(schema):
            raise ValueError(f"invalid schema name {schema!r}")
        self.spark = spark
        self.schema = schema
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        # Fully qualified, so views and readers resolve it the same way from any working folder.
        self.root = self._fs.makeQualified(self._Path(root)).toString().rstrip("/")
        self.table_format = table_format
        self._written: set[str] = set()  # version folders of this store object, the only ones it may delete
        self._pending: list[tuple[str, str, bool]] | None = None
        if table_format not in ("parquet", "orc"):
            self._try_format()

    def _try_format(self) -> None:
        """Raise ``ValueError`` unless a row of odd values comes back unchanged."""
        folder = f"{self.root}/_format-{uuid.uuid4().hex}"
        odd = self.spark.sql("SELECT '' AS a, ' \\n\"' AS b, CAST(NULL AS STRING) AS c, 0.1D AS d, 9L AS e, TIMESTAMP_NTZ '2024-03-31 02:30:00.000001' AS f")
        try:
            odd.write.format(self.table_format).save(folder)
            back = self.spark.read.format(self.table_format).load(folder)
            same = back.dtypes == odd.dtypes and back.collect() == odd.collect()
        except (PySparkException, Py4JJavaError) as error:
            raise ValueError(f"this session cannot store tables as {self.table_format!r}") from error
        finally:
            self._fs.delete(self._Path(folder), True)
        if not same:
            raise ValueError(f"tables stored as {self.table_format!r} would not keep their values and types")

    # -- layout ---------------------------------------------------------------------------------

    def table_dir(self, table: str) -> str:
        """Folder holding every version of ``table``."""
        if not _NAME.match(table):
            raise ValueError(f"invalid table name {table!r}")
        return f"{self.root}/{self.schema}/{table}"

    def _versions(self, table: str) -> list[str]:
        """The table's version folders, the oldest first."""
        path = self._Path(self.table_dir(table))
        if not self._fs.exists(path):
            return []
        return sorted(f"{self.table_dir(table)}/{s.getPath().getName()}" for s in self._fs.listStatus(path) if s.isDirectory() and _VERSION.match(s.getPath().getName()))

    def current_path(self, table: str) -> str | None:
        """Folder of the newest complete version of ``table``, or None if it was never stored."""
        return next((v for v in reversed(self._versions(table)) if self._fs.exists(self._Path(f"{v}/{_MARKER}"))), None)

    def exists(self, table: str) -> bool:
        """Whether ``table`` has a complete stored version."""
        return self.current_path(table) is not None

    def tables(self) -> list[str]:
        """Names of the tables that have at least one folder in this schema."""
        path = self._Path(f"{self.root}/{self.schema}")
        if not self._fs.exists(path):
            return []
        return sorted(s.getPath().getName() for s in self._fs.listStatus(path) if s.isDirectory())

    # -- catalog --------------------------------------------------------------------------------

    def create_schema(self) -> None:
        """Create the schema in the catalog if absent; leave it alone if present."""
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{self.schema}`")

    def _publish(self, table: str, path: str) -> None:
        self.create_schema()
        location = path.replace("`", "``")
        self.spark.sql(f"CREATE OR REPLACE VIEW `{self.schema}`.`{table}` AS SELECT * FROM `{_format(path)}`.`{location}`")

    def publish_all(self, tables: list[str]) -> None:
        """Re-register the newest versions of ``tables`` in this session's catalog, for example
        in a new session after the previous driver stopped."""
        for table in tables:
            path = self.current_path(table)
            if path is not None:
                self._publish(table, path)

    # -- reading and writing --------------------------------------------------------------------

    def read(self, table: str) -> DataFrame:
        """The newest complete version of ``table``."""
        path = self.current_path(table)
        if path is None:
            raise FileNotFoundError(f"table {self.schema}.{table} has not been stored")
        return self._load(path)

    def _load(self, path: str) -> DataFrame:
        return self.spark.read.format(_format(path)).load(path)

    def check_schema(self, table: str, df: DataFrame) -> None:
        """Raise :class:`SchemaMismatchError` if ``df`` changes the type of a stored column."""
        path = self.current_path(table)
        if path is None:
            return
        stored = {f.name: f.dataType for f in self._load(path).schema.fields}
        changed = [
            f"{f.name} ({stored[f.name].simpleString()} -> {f.dataType.simpleString()})"
            for f in df.schema.fields
            if f.name in stored and stored[f.name] != f.dataType
        ]
        if changed:
            raise SchemaMismatchError(
                f"refusing to overwrite {self.schema}.{table}: column type changed for "
                + ", ".join(changed)
                + "; pass overwrite_schema=True to replace the schema"
            )

    def replace_from_query(self, table: str, query: str, *, overwrite_schema: bool = True) -> WriteResult:
        """Replace ``table`` with the result of a SQL query, data and schema both (the schema may
        change, as with ``CREATE OR REPLACE TABLE ... AS SELECT``).

        The query may read the table it replaces. If it fails, at the start or midway, the table stays as it is.
        """
        return self.write(table, self.spark.sql(query), overwrite_schema=overwrite_schema)

    def write(
        self, table: str, df: DataFrame, *, overwrite_schema: bool = False, publish: bool = True, count: bool = True
    ) -> WriteResult:
        """Replace ``table`` with ``df`` as a new version and return its row count.

        Rows are counted while they are written; with ``count=False`` they aren't, and -1 is reported.
        """
        if not overwrite_schema:
            self.check_schema(table, df)
        versions = self._versions(table)
        number = int(_VERSION.match(versions[-1].rsplit("/", 1)[1])[1]) + 1 if versions else 1
        version = f"v{number:010d}" + ("" if self.table_format == "parquet" else f".{self.table_format}")
        path = f"{self.table_dir(table)}/{version}"
        self._written.add(path)
        counted = Observation()
        rows = df.observe(counted, F.count(F.lit(1)).alias("rows")) if count else df
        rows.write.format(self.table_format).mode("errorifexists").save(path)
        if self._pending is None:
            self._commit(table, path, publish)
        else:
            self._pending.append((table, path, publish))
        return WriteResult(table, version, counted.get["rows"] if count else -1)

    def _commit(self, table: str, path: str, publish: bool) -> None:
        # The write job has committed every file; only now does the version become visible.
        self._fs.create(self._Path(f"{path}/{_MARKER}"), False).close()
        if publish:
            self._publish(table, path)

    @contextmanager
    def together(self) -> Iterator[None]:
        """Tables written inside become visible at its end, one right after the other; after a failure, none does."""
        self._pending = []
        try:
            yield
            for written in self._pending:
                self._commit(*written)
        finally:
            self._pending = None

    def read_version(self, written: WriteResult) -> DataFrame:
        """The rows of one write, visible to others or not."""
        return self._load(f"{self.table_dir(written.table)}/{written.version}")

    def _may_hold(self, path: str, rows: Column) -> bool:
        """Whether a version folder has such rows; true for one that can't be read, or lacks their columns."""
        try:
            return not self._load(path).where(rows).isEmpty()
        except PySparkException:
            return True

    def erase(self, table: str, rows: Column) -> Erasure:
        """Remove the rows for which ``rows`` is true from ``table`` and its older versions.

        A table without such rows is not written again. Other rows stay as they are, repeated ones included.
        Readers that still read an older version fail, as that version goes.
        """
        stored = self.read(table)
        found = F.coalesce(rows, F.lit(False))
        total, removed = stored.agg(F.count(F.lit(1)), F.count_if(found)).first()
        if removed:
            self.write(table, stored.where(~found), count=False)
        left = []
        for path in self._versions(table):
            if path == self.current_path(table):
                continue
            if path in self._written:
                self._fs.delete(self._Path(path), True)
            elif self._may_hold(path, found):
                left.append(path)
        return Erasure(table, removed, total - removed, tuple(left))
