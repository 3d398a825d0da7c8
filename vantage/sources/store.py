"""The snapshot store: one Parquet table per feature group, keyed on (entity, snapshot time).

Layout: ``<root>/<table>/v00001/``, a series of versions, each a table of
committed batches (:mod:`vantage.sources.batches`) partitioned by
``snapshot_date``; readers use the newest committed version.  Appends add a
batch to the current version; a rewrite such as compaction writes the next one,
so no plan ever overwrites a path it reads and a write that fails half-way
leaves the table as it was.  Old versions stay until an operator removes them.

Parquet has no keys, so keys are checked before every write and one writer per
table is assumed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vantage import schemas
from vantage.operators import entities, features
from vantage.sources.batches import BatchTable

KEY, TS = schemas.KEY, schemas.TS
PARTITION = "snapshot_date"


def _committed_versions(spark: SparkSession, table_root: str) -> list[str]:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_root)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
    numbered = sorted((n for n in names if n.startswith("v") and n[1:].isdigit()), reverse=True)
    return [n for n in numbered if BatchTable(spark, f"{table_root}/{n}").latest()]


@dataclass
class SnapshotStore:
    """A folder of versioned snapshot tables."""

    spark: SparkSession
    root: str

    def table_root(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def current_version(self, table: str) -> str | None:
        versions = _committed_versions(self.spark, self.table_root(table))
        return versions[0] if versions else None

    def next_version_path(self, table: str) -> str:
        cur = self.current_version(table)
        n = int(cur[1:]) + 1 if cur else 1
        return f"{self.table_root(table)}/v{n:05d}"

    def current_path(self, table: str) -> str:
        cur = self.current_version(table)
        if cur is None:
            raise FileNotFoundError(f"no committed version of {table} under {self.root}")
        return f"{self.table_root(table)}/{cur}"

    def current(self, table: str) -> BatchTable:
        return BatchTable(self.spark, self.current_path(table))

    def read(self, table: str) -> DataFrame:
        """The current version's rows, without the partition column."""
        return self.current(table).read().drop(PARTITION)

    def read_group(self, group: schemas.FeatureGroup, as_of=None, with_partition: bool = False) -> DataFrame:
        """A feature history; with ``as_of``, only partitions on or before its date are listed."""
        df = self.current(group.table).read()
        if as_of is not None:
            df = df.where(F.col(PARTITION) <= F.to_date(F.lit(as_of).cast("timestamp_ntz")))
        cols = [f.name for f in group.schema.fields] + ([PARTITION] if with_partition else [])
        return df.select(*cols)

    def write_new_version(self, table: str, df: DataFrame, partitioned: bool = True) -> int:
        """Write ``df`` as the table's next version; returns rows written."""
        version = BatchTable(self.spark, self.next_version_path(table))
        return version.replace(_laid_out(df), (PARTITION,)) if partitioned else version.replace(df)

    def append(self, table: str, df: DataFrame) -> int:
        """Add ``df``'s rows to the current version as new files; stored files are untouched."""
        return self.current(table).append(_laid_out(df), (PARTITION,))


def _laid_out(df: DataFrame) -> DataFrame:
    """``df`` with its partition column, dealt out by ranges of (date, key).

    One run's rows spread over many tasks, each file holds a range of keys, and
    Parquet statistics let lookups skip the others.
    """
    dated = df.withColumn(PARTITION, F.to_date(F.col(TS)))
    return dated.repartitionByRange(PARTITION, KEY).sortWithinPartitions(PARTITION, KEY)


def align_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Match columns by name and cast to the stored types; missing become NULL, unknown fail."""
    stored = {f.name.lower(): f for f in schema.fields}
    unknown = [c for c in df.columns if c.lower() not in stored]
    if unknown:
        raise ValueError(f"columns not in the stored schema: {unknown}")
    present = {c.lower(): c for c in df.columns}
    return df.select(
        *[
            (F.col(present[f.name.lower()]) if f.name.lower() in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def key_problems(new_rows: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """New keys that are NULL, repeated within the batch, or already stored (one row per key)."""
    per_key = new_rows.groupBy(KEY, TS).agg(F.count(F.lit(1)).alias("n"))
    bad = per_key.where(F.col(KEY).isNull() | F.col(TS).isNull() | (F.col("n") > 1)).select(
        KEY, TS, F.lit("null or repeated key").alias("problem")
    )
    if stored is not None:
        # Joining on the partition column too lets dynamic partition pruning
        # list only the stored partitions of the new snapshot dates.
        probe = per_key.withColumn(PARTITION, F.to_date(F.col(TS)))
        hits = probe.join(stored.select(KEY, TS, PARTITION), [KEY, TS, PARTITION], "left_semi").select(
            KEY, TS, F.lit("key already stored").alias("problem")
        )
        bad = bad.unionByName(hits)
    return bad


class KeyViolation(ValueError):
    """Raised when a batch would break the store's primary key."""


def feature_batches(app: DataFrame, bureau: DataFrame, prev: DataFrame, run_time) -> dict[str, DataFrame]:
    """The three groups' rows for one run, stamped with ``run_time`` and in stored form."""
    accepted = entities.accepted_applications(app)
    return {
        schemas.APPLICATION.table: features.stamp(features.application_features(accepted), schemas.APPLICATION, run_time),
        schemas.BUREAU_HISTORY.table: features.stamp(features.bureau_features(bureau), schemas.BUREAU_HISTORY, run_time),
        schemas.PREVIOUS_LOANS.table: features.stamp(
            features.previous_loan_features(prev), schemas.PREVIOUS_LOANS, run_time
        ),
    }


def build(
    spark: SparkSession, store_root: str, app: DataFrame, bureau: DataFrame, prev: DataFrame, run_time
) -> DataFrame:
    """Write entities, quarantine and the three feature tables as new versions.

    Keys are checked before anything is written; a violation raises
    :class:`KeyViolation` and writes nothing.  Returns ``table_name, row_count``.
    """
    store = SnapshotStore(spark, store_root)
    batches = feature_batches(app, bureau, prev, run_time)
    for table, rows in batches.items():
        problems = key_problems(rows).limit(1).count()
        if problems:
            raise KeyViolation(f"{table}: null or repeated (sk_id_curr, feature_timestamp) in the new rows")
    counts = [
        ("entities", store.write_new_version("entities", entities.entity_table(app), partitioned=False)),
        ("quarantine", store.write_new_version("quarantine", entities.quarantined_applicants(app), partitioned=False)),
    ]
    for table, rows in batches.items():
        counts.append((table, store.write_new_version(table, rows)))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def append_snapshot(spark: SparkSession, store_root: str, batches: dict[str, DataFrame]) -> DataFrame:
    """Append each group's new rows unless a key is NULL, repeated or already stored.

    A refused group appends nothing and leaves its table unchanged.  Returns
    ``table_name, rows_before, rows_appended, rows_refused, rows_after``.
    """
    store = SnapshotStore(spark, store_root)
    out = []
    for g in schemas.GROUPS:
        if g.table not in batches:
            continue
        stored = store.read_group(g, with_partition=True)
        rows_before = store.current(g.table).latest().rows
        new = align_to_schema(batches[g.table], g.schema)
        bad = key_problems(new, stored).limit(1).count()
        if bad:
            n_new = new.count()
            out.append((g.table, rows_before, 0, n_new, rows_before))
            continue
        appended = store.append(g.table, new)
        out.append((g.table, rows_before, appended, 0, rows_before + appended))
    return spark.createDataFrame(
        out, "table_name string, rows_before bigint, rows_appended bigint, rows_refused bigint, rows_after bigint"
    )


def compact(spark: SparkSession, store_root: str) -> DataFrame:
    """Rewrite each feature history as its distinct rows into the next version.

    Returns ``table_name, rows_before, rows_after, conflicting_keys``.
    """
    store = SnapshotStore(spark, store_root)
    out = []
    for g in schemas.GROUPS:
        stored = store.read_group(g)
        rows_before = stored.count()
        rows_after = store.write_new_version(g.table, stored.distinct())
        compacted = store.read_group(g)
        conflicting = compacted.groupBy(KEY, TS).count().where(F.col("count") > 1).count()
        out.append((g.table, rows_before, rows_after, conflicting))
    return spark.createDataFrame(out, "table_name string, rows_before bigint, rows_after bigint, conflicting_keys bigint")


def seed_from_tables(spark: SparkSession, store_root: str, histories: dict[str, DataFrame]) -> None:
    """Load existing history tables (by group table name) into the store as their first version."""
    store = SnapshotStore(spark, store_root)
    for g in schemas.GROUPS:
        store.write_new_version(g.table, align_to_schema(histories[g.table], g.schema))
