"""Deduplicate and upsert rows, keeping the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct
from pyspark.sql.types import StructType

from skyclass.layout import get_feature_columns
from skyclass.parallel import run_concurrently
from skyclass.sources import files
from skyclass.sources.tables import read_parquet_folders
from skyclass.sources.versions import Versions
from skyclass.sources.workspace import is_small, materialize, temporary_stages

# Compaction skips the year partitions with the fewest changes, up to this many changed rows in total.
MAX_CARRYOVER_ROWS = 50_000


def get_latest_rows(
    df: DataFrame, key_cols: Sequence[str], rank_cols: Sequence[str]
) -> DataFrame:
    """Return the full row with the greatest ``rank_cols`` values for each key. Nulls rank lowest.

    Uses an aggregate rather than a window so that hot keys are partially aggregated before the shuffle.
    """
    latest_row = F.max(
        struct(*rank_cols, *get_feature_columns(df, [*key_cols, *rank_cols]))
    )
    return (
        df.groupBy(*key_cols)
        .agg(latest_row.alias("winner"))
        .select(*key_cols, "winner.*")
        .select(*df.columns)
    )


@dataclass(frozen=True)
class CurrentTable:
    """A merge-on-read table holding the highest-ranking row for each key.

    The first upsert writes the base table, partitioned by the year of ``date``. Later upserts append only rows
    that are new or outrank the stored row, so writes are proportional to the changes and no file is superseded.
    The result does not depend on the order or number of upserts, so they are idempotent: a replay adds no rows.
    Rows with a null in any key column are quarantined in ``set_aside``. The key must include ``date``.

    Once the changes are too large to broadcast, they are compacted: the years with the most changes get a new
    base. Reads therefore never shuffle the base, unless a job stopped between an upsert and its compaction.
    """

    versions: Versions
    schema: StructType
    key: Sequence[str]
    rank: Sequence[str]
    date: str

    def read(self) -> DataFrame:
        base_df = self._base()
        changes_df = self._changes()
        if not changes_df.inputFiles():
            return base_df
        if not is_small(changes_df):
            return get_latest_rows(base_df.unionByName(changes_df), self.key, self.rank)
        # Few keys have changed, so broadcast them to avoid shuffling the base.
        unchanged_df = base_df.join(
            broadcast(changes_df.select(*self.key)), list(self.key), "anti"
        )
        return unchanged_df.select(*self.schema.names).unionByName(
            get_latest_rows(changes_df, self.key, self.rank)
        )

    def set_aside(self) -> DataFrame:
        spark = self.versions.spark
        paths = (
            version.path("set_aside") for version in self.versions.committed().values()
        )
        return read_parquet_folders(
            spark, [path for path in paths if files.exists(spark, path)], self.schema
        )

    def upsert(self, df: DataFrame) -> None:
        has_key = reduce(
            lambda a, b: a & b, (col(name).isNotNull() for name in self.key)
        )
        incoming_df = get_latest_rows(df.filter(has_key), self.key, self.rank)
        null_key_df = df.filter(~has_key).distinct()
        version_number = len(self.versions.committed())
        with self.versions.commit(version_number) as version, temporary_stages(
            self.versions.spark
        ):
            if version_number:
                tables = {
                    "changes": self._winners(materialize(incoming_df)),
                    "set_aside": null_key_df.subtract(self.set_aside()),
                }
                version.tables(tables)
            else:
                writes = {
                    "base": partial(
                        version.table,
                        "base",
                        incoming_df.withColumn("year", F.year(self.date)),
                        ["year"],
                    ),
                    "set_aside": partial(version.table, "set_aside", null_key_df),
                }
                run_concurrently(self.versions.spark, writes)
        if version_number and not is_small(self._changes()):
            self.compact()

    def compact(self) -> None:
        """Merge changes into their year partitions as a new version. Reads are unaffected and no files are deleted."""
        changes_df = self._changes().withColumn("year", F.year(self.date))
        counts = sorted(
            (n, year) for year, n in changes_df.groupBy("year").count().collect()
        )
        skip_years = [
            year
            for (_, year), total in zip(counts, accumulate(n for n, _ in counts))
            if total <= MAX_CARRYOVER_ROWS
        ]
        with self.versions.commit(
            len(self.versions.committed())
        ) as version, temporary_stages(self.versions.spark):
            if skip_years and is_small(
                carryover_df := materialize(
                    changes_df.filter(col("year").isin(skip_years))
                    .drop("year")
                    .coalesce(1)
                )
            ):
                version.table("changes", carryover_df)
                counts = counts[len(skip_years) :]
            years = [year for _, year in counts]
            combined_df = self._base(years).unionByName(
                changes_df.filter(col("year").isin(years)).drop("year")
            )
            merged_df = get_latest_rows(combined_df, self.key, self.rank).withColumn(
                "year", F.year(self.date)
            )
            version.table("base", merged_df, ["year"])

    def _base(self, years: Sequence[int] | None = None) -> DataFrame:
        """Read each year partition from the latest version that contains it."""
        spark, year_paths = self.versions.spark, {}
        for base_path in (
            version.path("base") for version in self.versions.committed().values()
        ):
            partition_names = (
                name
                for name in files.list_names(spark, base_path)
                if name.startswith("year=")
            )
            year_paths |= {
                int(name.removeprefix("year=")): f"{base_path}/{name}"
                for name in partition_names
            }
        return read_parquet_folders(
            spark,
            [year_paths[year] for year in year_paths if years is None or year in years],
            self.schema,
        )

    def _changes(self) -> DataFrame:
        """Read the changes carried over by the latest compaction and all changes committed since."""
        spark, paths = self.versions.spark, []
        for version in reversed(self.versions.committed().values()):
            table_names = files.list_names(spark, version.folder)
            paths += [version.path("changes")] if "changes" in table_names else []
            if "base" in table_names:
                break
        return read_parquet_folders(spark, paths, self.schema)

    def _winners(self, incoming_df: DataFrame) -> DataFrame:
        """Return the rows of the materialized ``incoming_df`` that are new or outrank the stored row for their key.

        Only the key and rank columns of the stored data are read.
        """
        years = [
            year
            for (year,) in incoming_df.select(F.year(self.date)).distinct().collect()
        ]
        existing_df = self._base(years).unionByName(self._changes())
        if is_small(incoming_df):
            existing_df = existing_df.join(
                broadcast(incoming_df.select(*self.key)), list(self.key), "semi"
            )
        max_rank_df = existing_df.groupBy(*self.key).agg(
            F.max(struct(*self.rank)).alias("_held")
        )
        is_newer = col("_held").isNull() | (struct(*self.rank) > col("_held"))
        return (
            incoming_df.join(max_rank_df, list(self.key), "left")
            .filter(is_newer)
            .select(*self.schema.names)
        )
