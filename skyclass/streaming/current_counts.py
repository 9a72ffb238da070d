"""Maintain counts over a stream of upserts, where a row can replace an earlier one.

A streaming aggregation cannot retract rows it has counted. Instead, Spark's keyed state holds the latest
row per key, and a replacement decrements the old group and increments the new one. The cost of a batch
therefore depends on its size, not on the total number of keys. Each block of adjacent series shares one state
row per year, which is an Arrow table of bounded size and is rewritten in full on update.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from io import BytesIO

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    shiftright,
    struct,
    to_json,
    unix_date,
    unix_micros,
    year,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import LongType, StructField, StructType

from skyclass.sources.tables import read_parquet_folders
from skyclass.sources.versions import Versions
from skyclass.sources.workspace import Output

# Series whose IDs differ only in this many low bits form a block. Its yearly state has at most 64 * 366 records.
BLOCK_BITS = 6


def compute_count_deltas(
    df: DataFrame,
    series_col: str,
    date_col: str,
    timestamp_col: str,
    tiebreak_col: str,
    group_cols: Sequence[str],
) -> DataFrame:
    """Return a stream of ``group_cols`` and ``n``, the change in the number of keys whose latest row is in that group.

    Rows are keyed by the integer ``series_col`` and ``date_col``. The latest row has the greatest ``timestamp_col``,
    with ties broken by the greatest integer ``tiebreak_col``. All four columns must be non-null.
    """

    def get_latest_records(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf.sort_values(["at", "tie"]).drop_duplicates(
            ["series", "day"], keep="last", ignore_index=True
        )

    def deduplicate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return map(get_latest_records, batches)

    def update_state(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        previous_pdf = current_pdf = (
            pd.read_feather(BytesIO(state.get[0])) if state.exists else None
        )
        for pdf in batches:
            current_pdf = get_latest_records(
                pd.concat([current_pdf, pdf.drop(columns=["block", "year"])])
            )
        deltas = current_pdf["group"].value_counts()
        if previous_pdf is not None:
            deltas = deltas.sub(
                previous_pdf["group"].value_counts(), fill_value=0
            ).astype("int64")
        current_pdf.to_feather(buffer := BytesIO())
        state.update((buffer.getvalue(),))
        yield deltas[deltas != 0].reset_index(name="n")

    encoded_df = df.select(
        col(series_col).alias("series"),
        shiftright(series_col, BLOCK_BITS).alias("block"),
        year(date_col).alias("year"),
        unix_date(date_col).alias("day"),
        unix_micros(timestamp_col).alias("at"),
        col(tiebreak_col).alias("tie"),
        to_json(struct(*group_cols)).alias("group"),
    )
    # Deduplicate each batch before the shuffle so that a hot key does not overload the task holding its state.
    grouped = encoded_df.mapInPandas(deduplicate_batches, encoded_df.schema).groupBy(
        "block", "year"
    )
    deltas_df = grouped.applyInPandasWithState(
        update_state,
        "group string, n bigint",
        "days binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return deltas_df.select(
        from_json("group", df.select(*group_cols).schema).alias("group"), "n"
    ).select("group.*", "n")


@dataclass(frozen=True)
class CurrentCounts:
    """Persisted running totals of the count deltas, versioned per batch. ``groups`` is the grouping columns' schema."""

    versions: Versions
    groups: StructType

    @property
    def _schema(self) -> StructType:
        return StructType([*self.groups, StructField("n", LongType())])

    def read(self) -> DataFrame:
        return self.versions.read_latest("counts", self._schema)

    def update(self, deltas_df: DataFrame, version_number: int, output: Output) -> None:
        """Add the batch's deltas to the previous version's counts and write the result as ``version_number``."""
        previous_paths = (
            [self.versions.committed()[version_number - 1].path("counts")]
            if version_number
            else []
        )
        combined_df = read_parquet_folders(
            output.spark, previous_paths, self._schema
        ).unionByName(deltas_df)
        output.table(
            "counts",
            combined_df.groupBy(*self.groups.names)
            .agg(F.sum("n").alias("n"))
            .where("n <> 0"),
        )
