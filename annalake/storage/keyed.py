"""Merge-on-read tables with one row per key, supporting upserts and deletes without a full rewrite each time."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from annalake.operators.joins import join_null_safe
from annalake.operators.picks import last_per_key
from annalake.storage.layer import Commit, Figures, Part, Snapshot

WRITTEN_IN = "_written_in"
BUCKET = "_bucket"
_DELETED = "_deleted"

_NUM_BUCKETS = 1 << 16
# Above this many buckets, an IN filter costs more in query planning than it could save in I/O.
_MAX_LISTED_BUCKETS = _NUM_BUCKETS // 4

# Compaction merges the deltas into the base (the first part) once they reach this fraction of its row count.
_REWRITE_THRESHOLD = 0.25


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: each commit appends its changed rows, and reads return the latest row per key.

    With `bucket_by`, each part is sorted across its files by a hash of those key columns. Lookups then push a
    bucket filter down to the scan, which uses Parquet statistics and dictionaries to skip all other row groups.
    """

    name: str
    key: tuple[str, ...]
    bucket_by: tuple[str, ...] = ()
    max_parts: int = 16

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.bucket_by), _NUM_BUCKETS).cast("int")

    def upsert(
        self,
        commit: Commit,
        df: DataFrame,
        delete: Column | None = None,
        measures: Mapping[str, Column] | None = None,
        columns: Sequence[str] | None = None,
    ) -> Figures:
        """Upsert `df`, writing tombstones for rows that match `delete`. Keys must be unique.

        Call at most once per commit. Input that has a `BUCKET` column is assumed to be sorted by it already.
        """
        if (
            self.name in commit.tables
            and len(commit.table(self.name).parts) >= self.max_parts
        ):
            self._fold(commit)
        is_deleted = F.lit(False) if delete is None else delete.eqNullSafe(True)
        changes = df.withColumns(
            {WRITTEN_IN: F.lit(commit.version).cast("long"), _DELETED: is_deleted}
        )
        output_columns = [
            *(columns or df.drop(BUCKET).columns),
            WRITTEN_IN,
            _DELETED,
            *([BUCKET] if self.bucket_by else []),
        ]
        sorted_changes = (
            changes if BUCKET in df.columns else self._in_bucket_order(changes)
        )
        return commit.append(
            self.name, sorted_changes, measures=measures, columns=output_columns
        )

    def read(
        self,
        snapshot: Snapshot,
        prefilter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the current rows. `prefilter` runs before merging and must keep all later versions of rows it keeps."""
        parts = snapshot.table(self.name).parts
        return _drop_tombstones(
            self._resolve(
                lambda subset: prefilter(snapshot.read(self.name, subset)), parts
            )
        )

    def read_among(self, snapshot: Snapshot, keys: DataFrame) -> DataFrame:
        """Read the current rows that match a row of `keys`, which has some or all of the key columns."""
        bucket_filter = self._in_buckets_of(keys)
        return self.read(
            snapshot,
            lambda df: join_null_safe(
                df.where(bucket_filter), keys, keys.columns, "left_semi"
            ),
        )

    def stored_near(self, snapshot: Snapshot, keys: DataFrame) -> DataFrame:
        """Read a superset of the stored rows that match `keys` on `bucket_by`, including superseded versions."""
        return snapshot.read(self.name).where(self._in_buckets_of(keys))

    def current_among(self, row_versions: DataFrame) -> DataFrame:
        """Return the latest row per key, unless deleted. The input must include all later versions of each row."""
        return _drop_tombstones(last_per_key(row_versions, self.key, WRITTEN_IN))

    def matching(self, snapshot: Snapshot, df: DataFrame) -> DataFrame:
        """Read the current rows that upserting `df` would replace; empty if the table does not exist yet."""
        return (
            self.read_among(snapshot, df.select(*self.key))
            if self.name in snapshot.tables
            else df.limit(0)
        )

    def upserted_since(self, snapshot: Snapshot, version: int) -> DataFrame:
        """Read the current rows that were written after the given layer version."""
        parts = [
            part for part in snapshot.table(self.name).parts if part.version > version
        ]
        merged = self._resolve(lambda subset: snapshot.read(self.name, subset), parts)
        return _drop_tombstones(merged.where(F.col(WRITTEN_IN) > version))

    def _in_buckets_of(self, keys: DataFrame) -> Column:
        if not self.bucket_by:
            return F.lit(True)
        buckets = sorted(
            keys.select(self.bucket()).distinct().toArrow()[0].to_pylist()
        ) or [-1]
        buckets_sql = ", ".join(map(str, buckets))
        return (
            F.expr(f"{BUCKET} IN ({buckets_sql})")
            if len(buckets) <= _MAX_LISTED_BUCKETS
            else F.lit(True)
        )

    def _in_bucket_order(self, df: DataFrame) -> DataFrame:
        if not self.bucket_by:
            return df
        # Range-partition on the full key as well, so a skewed bucket is spread across several tasks.
        return (
            df.withColumn(BUCKET, self.bucket())
            .repartitionByRange(BUCKET, *self.key)
            .sortWithinPartitions(BUCKET)
        )

    def _resolve(
        self, scan: Callable[[Sequence[Part]], DataFrame], parts: Sequence[Part]
    ) -> DataFrame:
        # The large base is only the probe side of the anti join, so it is not shuffled while the deltas are small.
        base = scan(parts[:1])
        if len(parts) <= 1:
            return base
        deltas = scan(parts[1:])
        latest = (
            deltas if len(parts) == 2 else last_per_key(deltas, self.key, WRITTEN_IN)
        )
        return join_null_safe(
            base, deltas.select(*self.key), self.key, "left_anti"
        ).unionByName(latest)

    def _fold(self, commit: Commit) -> None:
        base, *deltas = commit.table(self.name).parts
        rewrite_base = (
            sum(part.rows for part in deltas) >= _REWRITE_THRESHOLD * base.rows
        )
        parts = [base, *deltas] if rewrite_base else deltas
        merged = self._resolve(lambda subset: commit.read(self.name, subset), parts)
        # Tombstones must be retained for as long as the base may contain the deleted rows.
        compacted = merged.where(~F.col(_DELETED)) if rewrite_base else merged
        commit.append(self.name, self._in_bucket_order(compacted), instead_of=parts)


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.where(~F.col(_DELETED)).drop(WRITTEN_IN, _DELETED, BUCKET)
