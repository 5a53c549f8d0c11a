"""Helpers shared by the text operators."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlake.session import run_folder
from cohortlake.sources.lake_tables import write_table

#: Largest number of narrow rows (a few dozen bytes each) that is sent whole to every executor.
BROADCAST_ROWS = 1_000_000
#: Most bits that a filter has; this bounds what is sent to every executor.
FILTER_BITS = 1 << 29
#: Bits in each part of a bitmap, as Spark builds it.
BITMAP_BITS = 1 << 15


def text_of(column: str = "text") -> Column:
    """A text column with nulls as empty texts."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written to the shared work folder and read back, so that later steps don't compute them again."""
    return write_table(df, run_folder(df.sparkSession, name))


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS, items: str | None = None) -> DataFrame:
    """Mark a stored table for broadcasting if it has at most ``max_rows`` rows; otherwise Spark shuffles the join.

    With ``items``, an array column, its items are counted instead of the rows.
    """
    n = df.count() if items is None else df.agg(F.coalesce(F.sum(F.size(items)), F.lit(0))).first()[0]
    return F.broadcast(df) if n <= max_rows else df


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


class MemberFilter:
    """Tells which hashes may be in a stored table of one column, from one bit for each.

    All that are in the table pass, and some others: few, unless the table has more
    rows than the filter may have bits. What passes can be joined exactly afterwards;
    the rest needs no shuffle.
    """

    def __init__(self, hashes: DataFrame):
        self.bits = min(FILTER_BITS, max(BITMAP_BITS, 1 << (16 * hashes.count()).bit_length()))
        at = F.col(hashes.columns[0]).bitwiseAND(F.lit(self.bits - 1))
        # each part is built in one task, so tasks exchange hashes and not bitmaps
        parts = hashes.select(F.shiftright(at, 15).cast("int").alias("part"), (at % BITMAP_BITS).alias("bit")).where("part IS NOT NULL").repartition("part")
        found = parts.groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).toArrow()
        table = np.zeros((self.bits // BITMAP_BITS, BITMAP_BITS // 8), np.uint8)
        for part, bits in zip(found["part"].to_pylist(), found["bits"]):
            table[part] = np.frombuffer(bits.as_buffer(), np.uint8)
        self.table = hashes.sparkSession.sparkContext.broadcast(table.reshape(-1))

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each signed 64-bit hash may be in the table."""
        at = hashes & np.int64(self.bits - 1)
        return (self.table.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)

    def column(self, name: str) -> Column:
        """The same for a column without nulls."""
        holds = self.holds

        @F.pandas_udf("boolean")
        def may_hold(hashes: pd.Series) -> pd.Series:
            return pd.Series(holds(hashes.to_numpy()))

        return may_hold(F.col(name))
