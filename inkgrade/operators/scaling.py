"""Min-max scaling and standardisation of numeric columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from inkgrade.frames import aggregate, extend, create_summary_df
from inkgrade.functions.numbers import finite_or
from inkgrade.functions.sql import Sql, column, literal, literal_array


@dataclass(frozen=True)
class MinMaxScaler:
    """Scales each column to [0, 1] using its minimum and maximum finite values."""

    ranges: dict[str, tuple[float | None, float | None]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> MinMaxScaler:
        values = {name: finite_or(column(name)) for name in columns}
        range_exprs = {
            name: f"array(min({value}), max({value}))" for name, value in values.items()
        }
        stats = aggregate(df, **range_exprs).first()
        return cls({name: tuple(stats[name]) for name in columns})

    def transform(self, df: DataFrame) -> DataFrame:
        """Scale the fitted columns. Constant columns become 0 and non-finite values become null."""
        scaled = {}
        for name, (low, high) in self.ranges.items():
            span = 1.0 if low == high else high - low
            scaled[name] = (
                f"({finite_or(column(name))} - {literal(low)}) / {literal(span)}"
            )
        return extend(df, **scaled)


@dataclass(frozen=True)
class StandardScaler:
    """Standardises features using their training mean and population standard deviation.

    A constant feature scales to 0.
    """

    features: tuple[str, ...]
    mean: np.ndarray
    deviation: np.ndarray

    @property
    def factor(self) -> np.ndarray:
        return np.divide(
            1, self.deviation, out=np.zeros_like(self.mean), where=self.deviation > 0
        )

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean) * self.factor

    def scaled(self, vector: Sql) -> Sql:
        """Build a SQL expression that applies the scaling to an array column."""
        mean = literal_array(self.mean)
        factor = literal_array(self.factor)
        return f"transform({vector}, (v, i) -> (v - {mean}[i]) * {factor}[i] + 0D)"

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = zip(
            range(len(self.features)),
            self.features,
            self.mean,
            self.deviation,
            strict=True,
        )
        schema = "place int, feature string, mean double, deviation double"
        return create_summary_df(spark, rows, schema)

    @classmethod
    def from_table(cls, table: DataFrame) -> StandardScaler:
        _, features, mean, deviation = zip(*sorted(table.collect()), strict=True)
        return cls(features, np.array(mean), np.array(deviation))
