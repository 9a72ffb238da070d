"""Describe the feature, target and key columns of a labelled table."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from skyclass.functions.sql import quoted

SCALED_SUFFIX = "_s"


@dataclass(frozen=True)
class FeatureLayout:
    """The ordered numeric ``features``, the class column ``target`` and an optional unique row ``key``."""

    features: tuple[str, ...]
    target: str
    key: str | None = None

    @classmethod
    def infer(cls, df: DataFrame, key: str | None = None) -> FeatureLayout:
        """Use the last column as the target and all other columns except ``key`` as features."""
        target = df.columns[-1]
        features = get_feature_columns(df, exclude=(key, target))
        if not features:
            raise ValueError(
                "A labelled table needs at least one feature before its class column"
            )
        non_numeric = [
            name
            for name in features
            if not isinstance(df.schema[name].dataType, NumericType)
        ]
        if non_numeric:
            raise ValueError(
                f"Features must be numeric, but these columns are not: {', '.join(non_numeric)}"
            )
        return cls(tuple(features), target, key)

    @property
    def content(self) -> tuple[str, ...]:
        """The columns used to identify duplicate rows."""
        return (*self.features, self.target)

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.key, *self.content) if self.key else self.content

    @property
    def vector(self) -> str:
        """A SQL expression for the features as an ``array<double>``."""
        return (
            f"array({', '.join(f'double({quoted(name)})' for name in self.features)})"
        )

    @property
    def scaled(self) -> FeatureLayout:
        """The layout of the table after feature scaling."""
        return replace(
            self, features=tuple(name + SCALED_SUFFIX for name in self.features)
        )


class ArrayFeatureLayout(FeatureLayout):
    """A layout with a single ``array<double>`` feature column, so that groups can have different features."""

    @property
    def array(self) -> str:
        return self.features[0]

    @property
    def vector(self) -> str:
        return quoted(self.array)


def get_feature_columns(df: DataFrame, exclude: Iterable[str | None]) -> list[str]:
    """Return all column names not in ``exclude``, in schema order."""
    excluded = set(exclude)
    return [name for name in df.columns if name not in excluded]
