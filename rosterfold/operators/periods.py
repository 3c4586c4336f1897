"""Period-over-period comparison of snapshots and deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterfold.execution import materialize
from rosterfold.functions.nested import explode_structs, alias_columns, struct_of
from rosterfold.operators.skew import lookup_join


class PeriodCalendar:
    """The distinct values of a period column, such as snapshot IDs, in ascending order.

    The materialized ``calendar`` holds each period's zero-based index (``place``),
    ``previous_period`` and ``next_period``. It grows with the number of periods, not data volume.
    """

    def __init__(self, df: DataFrame, column: str):
        window = Window.orderBy(column)
        calendar_cols = alias_columns(
            place=F.row_number().over(window) - 1,
            previous_period=F.lag(column).over(window),
            next_period=F.lead(column).over(window),
        )
        periods_df = df.select(column).dropna().distinct()
        self.column = column
        self.calendar = materialize(periods_df.select("*", *calendar_cols))

    def locate(self, df: DataFrame) -> DataFrame:
        """Add the calendar columns, dropping rows without a matching period."""
        return lookup_join(df, self.calendar, self.column, how="inner")

    def each_from(self, df: DataFrame, start: Column) -> DataFrame:
        """Explode each row into one per period from index ``start``, adding the calendar columns."""
        end = F.lit(self.calendar.count() - 1)
        exploded_df = df.withColumn(
            "place", F.explode(F.when(start <= end, F.sequence(start, end)))
        )
        return lookup_join(exploded_df, self.calendar, "place")

    def pair(
        self,
        df: DataFrame,
        keys: Sequence[str],
        value: Column,
        latest: Column | None = None,
    ) -> DataFrame:
        """Return each key's ``current`` and ``previous`` value for every period after the first.

        A value is null if the key is absent from that period. Duplicates within a period resolve
        to the row with the greatest ``latest``. Each row is exploded into its own period and the
        next, which takes one shuffle in total, whereas joins would take two per period.
        """
        current_period, previous_period, next_period = map(
            F.col, (self.column, "previous_period", "next_period")
        )
        period_pairs = explode_structs(
            [
                struct_of(
                    period=current_period, earlier=previous_period, own=F.lit(True)
                ),
                struct_of(period=next_period, earlier=current_period, own=F.lit(False)),
            ]
        )
        exploded_df = (
            self.locate(df)
            .select("*", period_pairs)
            .dropna(subset=["period", "earlier"])
        )

        def aggregate_value(condition: Column) -> Column:
            if latest is None:
                return F.max(F.when(condition, value))
            return F.max_by(value, F.when(condition, latest))

        period_cols = F.col("period").alias(self.column), F.col("earlier").alias(
            "previous_period"
        )
        return exploded_df.groupBy(*period_cols, *keys).agg(
            aggregate_value(F.col("own")).alias("current"),
            aggregate_value(~F.col("own")).alias("previous"),
        )
