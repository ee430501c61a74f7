"""Nearest vectors by multi-index hashing.

Vectors become binary codes: a rotation learned on a bounded sample turns
them so that signs lose as little as possible. A code is split into
substrings, and a table per substring lists the vectors that hold each value.
Two codes within radius r differ in at most r div m bits in one of their m
substrings, so probing the near values of every table finds all of them. The
codes found are checked in full and their vectors compared exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelscope.llm.sampling import under_limits
from labelscope.plans.tables import written

SUBSTRING = 8
SHARD_ROWS = 20_000
QUERY_ROWS = 2_000

_ONES = np.array([x.bit_count() for x in range(256)], np.uint8)


@dataclass
class Codes:
    """Vectors to bytes of signs: centre, rotate, compare with 0."""

    centre: np.ndarray
    turn: np.ndarray
    radius: int = 0

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits((vectors - self.centre) @ self.turn > 0, axis=1)


def learn_codes(sample: np.ndarray, k: int, recall: float = 0.97, rounds: int = 30) -> Codes:
    """A rotation whose signs fit the sample best, and the radius that holds ``recall`` of its true neighbours.

    Neighbours in a sample are farther than in the whole table, so the
    radius errs on the safe side. Codes have a bit per dimension, in whole
    bytes.
    """
    centre = sample.mean(0)
    x = sample - centre
    bits = -(-x.shape[1] // SUBSTRING) * SUBSTRING
    start = np.random.default_rng(7).normal(size=(bits, bits))
    turn = np.linalg.qr(start)[0][: x.shape[1]]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(x.T @ np.sign(x @ turn), full_matrices=False)
        turn = left @ right
    codes = Codes(centre, turn)
    marks, asked = codes(sample), sample[:300]
    near = asked @ sample.T
    near[np.arange(len(asked)), np.arange(len(asked))] = -np.inf
    top = np.argsort(-near, 1)[:, : max(1, min(k, len(sample) - 1))]
    apart = _ONES[marks[:300, None, :] ^ marks[top]].sum(2)
    codes.radius = int(np.quantile(apart, recall, method="higher"))
    return codes


class MultiIndex:
    """A table per code byte: which vectors hold each of its 256 values."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = np.argsort(codes, axis=0, kind="stable")
        self.limits = np.stack([np.searchsorted(np.sort(c), np.arange(257)) for c in codes.T], 1)

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """The positions of all codes within the radius."""
        tables = len(code)
        seen = np.zeros(len(self.codes), bool)
        for t in range(tables):
            # With radius = m * a + b, one of the first b + 1 substrings differs in at most a bits or another in fewer.
            most = radius // tables - (t > radius % tables)
            for value in np.flatnonzero(_ONES[np.arange(256) ^ code[t]] <= most) if most >= 0 else ():
                seen[self.order[self.limits[value, t] : self.limits[value + 1, t], t]] = True
        found = np.flatnonzero(seen)
        return found[_ONES[self.codes[found] ^ code].sum(1) <= radius]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, sample_rows: int = 5_000, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the ``k`` vectors of the largest inner product.

    ``queries`` has the same columns as ``vectors``; a query never finds its
    own id. Ties go to the smaller id. Vectors that are null, zero, of
    another dimension than most, or hold a null or non-finite component take
    no part, nor do null ids; repeated rows count once. A shard that holds
    fewer than ``k`` vectors within the radius is compared whole, so every
    query returns ``k`` rows if there are that many candidates.
    """
    index, asked = written(_usable(vectors, id_col, vector_col), "vectors"), _usable(queries, id_col, vector_col)
    sizes = index.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    index, asked = (x.where(F.size("v") == sizes["n"]) for x in (index, asked))
    at = F.xxhash64("id")
    rows = index.where(under_limits(index, at, F.lit(0), sample_rows)).orderBy(at, "id").collect()
    codes = vectors.sparkSession.sparkContext.broadcast(learn_codes(np.array([r["v"] for r in rows]), k))
    shards = max(12, -(-index.count() // SHARD_ROWS))
    blocks = max(1, -(-asked.count() // QUERY_ROWS))
    # Every block of queries meets every shard once; rows of a shard are copied once per block.
    left = index.select("id", "v", _part(shards).alias("shard"), _each(blocks).alias("block"))
    right = asked.select("id", "v", _part(blocks).alias("block"), _each(shards).alias("shard"))

    def search(held: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(held) and len(wanted):
            held = held.sort_values("id")
            ids, x, q = held["id"].to_numpy(), np.stack(held["v"]), np.stack(wanted["v"])
            table = MultiIndex(codes.value(x))
            for own, vector, code in zip(wanted["id"], q, codes.value(q), strict=True):
                found = table.within(code, codes.value.radius)
                found = found[ids[found] != own]
                if len(found) < k:
                    found = np.flatnonzero(ids != own)
                score = np.einsum("ij,j->i", x[found], vector)
                best = np.lexsort((found, -score))[:k]
                out.append(pd.DataFrame({"query_id": own, "vec_id": ids[found[best]], "score": score[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    found = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _part(parts: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")


def _each(parts: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))


def _usable(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, v) of the rows that take part, each id once."""
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    fine = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    return rows.where(F.col("id").isNotNull() & fine).groupBy("id").agg(F.min("v").alias("v"))
