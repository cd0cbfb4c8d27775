"""Peer group statistics, with fallback to coarser groups when a group is too small."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayledger.operators.joins import skew_safe_join
from stayledger.runtime.scratch import materialize


@dataclass(frozen=True)
class PeerGroups:
    """One ``statistic`` per group at each rollup level of the grouping columns in ``traits``.

    Grouping columns must not contain nulls.
    """

    traits: Sequence[str]
    groups: DataFrame

    @classmethod
    def fit(
        cls, df: DataFrame, group_keys: Sequence[str], statistic: Column, enough: Column
    ) -> PeerGroups:
        """Compute the aggregate ``statistic`` globally and for each rollup group that meets the ``enough`` condition."""
        groups = df.rollup(*group_keys).agg(
            statistic.alias("statistic"),
            enough.alias("enough"),
            F.bit_count(F.grouping_id()).alias("dropped"),
        )
        return cls(
            group_keys,
            materialize(
                groups.filter(F.col("enough") | (F.col("dropped") == len(group_keys)))
            ),
        )

    def attach(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add the statistic of each row's most specific group as ``output_column``, or null if nothing was fitted."""
        stat_columns = []
        for level in range(len(self.traits)):
            join_keys = self.traits[: len(self.traits) - level]
            stat_columns.append(f"_peers{level}")
            df = skew_safe_join(
                df,
                self._level(level).select(
                    *join_keys, F.col("statistic").alias(stat_columns[-1])
                ),
                join_keys,
            )
        global_stat = self._level(len(self.traits)).select("statistic").scalar()
        return df.withColumn(
            output_column, F.coalesce(*stat_columns, global_stat)
        ).drop(*stat_columns)

    def _level(self, level: int) -> DataFrame:
        return self.groups.filter(F.col("dropped") == level)
