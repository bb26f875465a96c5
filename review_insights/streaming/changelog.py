"""Tables kept current by streaming micro-batches, without a transactional table format.

A streaming aggregation in update mode emits, per micro-batch, only the keys that batch touched.
``foreachBatch`` appends those rows to a :class:`Changelog` under the batch id; the current table is
the newest row of each key (or, for an append-only log, every row). Writing a batch is idempotent:
a batch that is already stored is never written again, so a replay after a restart (Spark re-runs
the last uncommitted batch with the same id and the same output) neither doubles nor loses rows.
Each batch is stored all-or-nothing through :class:`~review_insights.sources.tables.TableStore`.

Batches are grouped in generations of ``compact_every`` consecutive ids, one folder each. When a
generation is complete its content, together with everything before it, is written once more as a
snapshot; readers start from the newest complete snapshot and read only the batches after it. So
each micro-batch lists one generation folder and the list of generation names, and reads one
snapshot plus fewer than ``compact_every`` batches, however long the stream runs.

Layout under ``<root>/<name>/``: ``g<generation>/b<batch>/v<version>/`` for batches and
``snapshots/s<last batch>/v<version>/`` for snapshots.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from review_insights.sources.tables import TableStore

BATCH = "_batch"
_BATCH_TABLE = re.compile(r"^b(\d{12})$")
_SNAPSHOT_TABLE = re.compile(r"^s(\d{12})$")
_GENERATION = re.compile(r"^g(\d{9})$")


class Changelog:
    """Per-batch changes of a table stored under ``root``.

    With ``keys`` it is a keyed table whose current content is the newest row per key (null keys
    are a key of their own); without, it is an append-only log.
    """

    def __init__(self, spark: SparkSession, root: str, name: str, keys: Sequence[str] | None = None, compact_every: int = 50):
        self.spark = spark
        self.name = name
        self.keys = list(keys) if keys else None
        self.compact_every = max(0, int(compact_every))
        self._index = TableStore(spark, root, schema=name)
        self._home = f"{self._index.root}/{name}"
        self._snapshots = TableStore(spark, self._home, schema="snapshots")

    # -- layout ---------------------------------------------------------------------------------

    def _generation(self, batch_id: int) -> int:
        return batch_id // self.compact_every if self.compact_every else 0

    def _batches(self, generation: int) -> TableStore:
        return TableStore(self.spark, self._home, schema=f"g{generation:09d}")

    @staticmethod
    def _batch_table(batch_id: int) -> str:
        return f"b{int(batch_id):012d}"

    @staticmethod
    def _snapshot_table(batch_id: int) -> str:
        return f"s{int(batch_id):012d}"

    def _generations(self) -> list[int]:
        return sorted(int(m.group(1)) for t in self._index.tables() if (m := _GENERATION.match(t)))

    def _stored_batches(self, after: int | None) -> list[tuple[int, str]]:
        """(batch id, folder) of every complete batch with an id above ``after``, in order."""
        first_generation = self._generation(after + 1) if after is not None else 0
        found = []
        for generation in self._generations():
            if generation < first_generation:
                continue
            store = self._batches(generation)
            for table in store.tables():
                m = _BATCH_TABLE.match(table)
                if m and (after is None or int(m.group(1)) > after):
                    path = store.current_path(table)
                    if path is not None:
                        found.append((int(m.group(1)), path))
        return sorted(found)

    # -- state ----------------------------------------------------------------------------------

    def snapshot_id(self) -> int | None:
        """The last batch covered by the newest complete snapshot, if any."""
        ids = sorted(int(m.group(1)) for t in self._snapshots.tables() if (m := _SNAPSHOT_TABLE.match(t)))
        for sid in reversed(ids):
            if self._snapshots.exists(self._snapshot_table(sid)):
                return sid
        return None

    def has_batch(self, batch_id: int) -> bool:
        """Whether batch ``batch_id`` is stored, on its own or inside a snapshot."""
        covered = self.snapshot_id()
        if covered is not None and batch_id <= covered:
            return True
        return self._batches(self._generation(batch_id)).exists(self._batch_table(batch_id))

    # -- writing --------------------------------------------------------------------------------

    def append(self, batch_id: int, changes: DataFrame) -> bool:
        """Store ``changes`` as batch ``batch_id`` unless that batch is already stored, then
        compact when a generation is complete. Returns whether the batch was written.

        A batch that is stored already is still computed: a restarted stream commits the state of
        the batch it repeats only if the batch has been read."""
        if self.has_batch(batch_id):
            changes.write.format("noop").mode("overwrite").save()
            return False
        stamped = changes.withColumn(BATCH, F.lit(int(batch_id)).cast("long"))
        self._batches(self._generation(batch_id)).write(self._batch_table(batch_id), stamped, publish=False, count=False)
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.compact()
        return True

    def compact(self) -> int | None:
        """Write the current content as a snapshot covering every stored batch."""
        covered = self.snapshot_id()
        newer = self._stored_batches(covered)
        if not newer:
            return covered
        last = newer[-1][0]
        self._snapshots.write(self._snapshot_table(last), self._current_with_batch(), publish=False, count=False)
        return last

    # -- reading --------------------------------------------------------------------------------

    def read_batch(self, batch_id: int) -> DataFrame:
        """The rows stored for one batch."""
        return self._batches(self._generation(batch_id)).read(self._batch_table(batch_id))

    def changes(self) -> DataFrame | None:
        """The newest snapshot plus every later stored batch, with batch ids; None when empty."""
        covered = self.snapshot_id()
        paths = [self._snapshots.current_path(self._snapshot_table(covered))] if covered is not None else []
        paths += [path for _, path in self._stored_batches(covered)]
        return self.spark.read.parquet(*paths) if paths else None

    def _current_with_batch(self) -> DataFrame | None:
        changes = self.changes()
        if changes is None or self.keys is None:
            return changes
        # max_by combines map-side, so a key changed in many batches meets the shuffle once per task.
        values = [c for c in changes.columns if c not in self.keys]
        newest = F.max_by(F.struct(*values), F.col(BATCH)).alias("_newest")
        return changes.groupBy(*self.keys).agg(newest).select(*self.keys, *[F.col(f"_newest.{c}").alias(c) for c in values])

    def current(self, columns: Sequence[str]) -> DataFrame | None:
        """The current content: newest row per key, or every row of a log."""
        got = self._current_with_batch()
        return None if got is None else got.select(*columns)
