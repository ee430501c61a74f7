"""Numbering and shuffling the rows of a table without gathering them."""

from __future__ import annotations

import random
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelscope.operators.joins import lookup_join
from labelscope.plans.tables import written

_ROW_BITS = 33  # Spark's increasing ids hold the row's place within its partition in these bits.


def randomly_numbered(df: DataFrame, seed: int, out: str = "number") -> tuple[DataFrame, int]:
    """The rows numbered from 0 in a random order that repeats under the seed, and how many there are.

    Rows are put in the order of a hash of all their values, range by range.
    Each range numbers its own rows; the ranges' sizes, one number each, give
    the offsets. How the table is partitioned makes no difference.
    """
    order = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    ranged = df.withColumn("_order", order).repartitionByRange("_order").sortWithinPartitions("_order", *df.columns)
    placed = written(ranged.withColumn("_place", F.monotonically_increasing_id()), "numbered-rows")
    part = F.shiftright("_place", _ROW_BITS)
    sizes = sorted(tuple(r) for r in placed.groupBy(part.alias("part")).count().collect())
    before = [0, *accumulate(n for _, n in sizes)]
    offsets = df.sparkSession.createDataFrame([(p, b) for (p, _), b in zip(sizes, before)], "_part long, _before long")
    numbered = lookup_join(placed.withColumn("_part", part), offsets, ["_part"])
    number = F.col("_before") + F.col("_place").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return numbered.select(*df.columns, number.alias(out)), before[-1]


def with_shuffled(df: DataFrame, cols: Sequence[str], seed: int = 13, out: str = "shuffled") -> DataFrame:
    """Add an array with a value of each column taken from another row, so that each column is shuffled by itself.

    The rows stand in a random order, and every column is handed on by a
    distance of its own: each value is used exactly once. One shuffle of the
    values serves all columns. A table of one row keeps its values.
    """
    rows, n = randomly_numbered(df, seed)
    rows = written(rows, "numbered")
    draw = random.Random(seed)
    steps = [draw.randrange(1, n) if n > 1 else 0 for _ in cols]
    values = F.array(*[F.struct(((F.col("number") + s) % max(n, 1)).alias("to"), F.lit(k).alias("k"), F.col(c).alias("value")) for k, (c, s) in enumerate(zip(cols, steps))])
    moved = rows.select(F.explode(values).alias("x")).select("x.*").groupBy("to").agg(F.sort_array(F.collect_list(F.struct("k", "value"))).alias("x"))
    return rows.join(moved.select(F.col("to").alias("number"), F.col("x.value").alias(out)), "number").drop("number")
