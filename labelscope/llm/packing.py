"""Packing documents into training sequences by length patterns.

Documents are counted by length. Patterns of one to three lengths that fill a
sequence exactly are repeated as often as non-negative least squares asks, so
that together they use up the length histogram. The repeats are rounded down,
and what is left over is packed best fit first. All planning works on the
histogram, whose size is the sequence length, never on documents; the plan
then gives each document, by its rank among those of its length, a sequence
and a place in it.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelscope.llm.token_counts import long_token_ids
from labelscope.plans.tables import written

Run = tuple[int, int, int, int, int]


def pieces(docs: DataFrame, vocabulary: str, size: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents as token ids with a closing id 0, cut where longer than ``size``; only a first piece is shorter."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, piece, start, length, check = [], [], [], [], []
            for k, text in enumerate(batch.column("text")):
                ids = np.concatenate([*long_token_ids(text.as_py(), vocabulary), [0]]).astype("<u4")
                edges = [0, *range(len(ids) % size or size, len(ids) + 1, size)]
                for n, (a, b) in enumerate(zip(edges, edges[1:], strict=False)):
                    row.append(k), piece.append(n), start.append(a), length.append(b - a)
                    check.append(zlib.crc32(ids[a:b].tobytes()))
            made = [pa.array(x, t) for x, t in ((piece, pa.int32()), (start, pa.int64()), (length, pa.int64()), (check, pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(row, pa.int64())), *made], ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def length_patterns(size: int, splits: int = 6) -> list[tuple[int, ...]]:
    """Patterns of two and three lengths that add up to ``size``."""
    pairs = [(a, size - a) for a in range(1, size // 2 + 1)]
    triples = {tuple(sorted((a, b, size - a - b))) for a in range(1, size - 1) for b in ((size - a) * k // (2 * splits) for k in range(1, splits + 1)) if 0 < b < size - a}
    return pairs + sorted(triples)


def pattern_repeats(counts: np.ndarray, patterns: list[tuple[int, ...]], rounds: int = 60) -> np.ndarray:
    """Non-negative repeats whose lengths come closest to the histogram, by projected gradient steps.

    Minimises the squared error over all lengths. Each step is scaled by how
    many patterns share a length, which bounds the curvature.
    """
    width = max(map(len, patterns))
    slots = np.array([p + (0,) * (width - len(p)) for p in patterns])
    real = slots > 0
    shared = np.bincount(slots.ravel(), minlength=len(counts)).astype(float)
    step = 1 / np.where(real, shared[slots], 0).sum(1)
    repeats = best = np.zeros(len(patterns))
    for k in range(rounds):
        ahead = repeats + k / (k + 3) * (repeats - best)
        error = counts - np.bincount(slots[real], np.repeat(ahead, width).reshape(slots.shape)[real], minlength=len(counts))
        best, repeats = repeats, np.maximum(0, ahead + step * np.where(real, error[slots], 0).sum(1))
    return repeats


def plan(counts: np.ndarray, size: int) -> list[Run]:
    """(length, first rank, end rank, first sequence, offset): the ranks of a length that go to consecutive sequences."""
    left, used, runs, sequences = counts.astype(np.int64).copy(), np.zeros(size + 1, np.int64), [], 0

    def place(length: int, n: int, first: int, offset: int) -> None:
        runs.append((length, int(used[length]), int(used[length]) + n, first, offset))
        used[length] += n
        left[length] -= n

    if left[size]:
        place(size, int(left[size]), 0, 0)
        sequences = int(used[size])
    patterns = length_patterns(size) if size > 1 and left.any() else []
    repeats = np.floor(pattern_repeats(left, patterns)).astype(np.int64) if patterns else []
    for k in np.argsort(-np.asarray(repeats), kind="stable"):
        pattern = patterns[k]
        n = min([int(repeats[k]), *(int(left[x]) // pattern.count(x) for x in pattern)])
        if n <= 0:
            continue
        offset = 0
        for x in pattern:
            place(x, n, sequences, offset)
            offset += x
        sequences += n
    # What is left: longest first, each into the fullest open sequence that still takes it.
    room, free = defaultdict(list), []
    for x in range(size, 0, -1):
        while left[x]:
            at = bisect_left(free, x)
            if at == len(free):
                n, space, first = max(1, int(left[x]) // (size // x)), size, sequences
                sequences += n
            else:
                space = free[at]
                first, n = room[space].pop()
                if not room[space]:
                    free.pop(at)
            taken = min(n, int(left[x]))
            place(x, taken, first, size - space)
            for rest, begin, many in ((space - x, first, taken), (space, first + taken, n - taken)):
                if many and rest:
                    if not room[rest]:
                        insort(free, rest)
                    room[rest].append((begin, many))
    return runs


def packed(docs: DataFrame, vocabulary: str, size: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each piece with its sequence and offset: (doc_id, piece, start, length, ids_crc32, sequence_id, offset).

    Null and empty texts are the closing id alone. Repeated rows are packed
    each on their own. Sequences are filled from 0 without gaps.
    """
    spark = docs.sparkSession
    made = written(pieces(docs, vocabulary, size, id_col, text_col), "pieces")
    share = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(max(64, made.count() // 100_000)))
    rows = made.withColumn("share", share.cast("int"))
    counts = rows.groupBy("length", "share").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("share")) - F.col("count")
    histogram = np.zeros(size + 1, np.int64)
    for r in made.groupBy("length").count().collect():
        histogram[r["length"]] = r["count"]
    runs = spark.createDataFrame(plan(histogram, size), "at_length long, first long, end long, sequence long, offset long")
    own = F.row_number().over(Window.partitionBy("length", "share").orderBy("doc_id", "piece", "ids_crc32")) - 1
    ranked = rows.withColumn("own", own).join(counts.select("length", "share", before.alias("before")), ["length", "share"])
    ranked = ranked.withColumn("rank", F.col("own") + F.col("before"))
    # The plan has a few thousand runs whatever the number of documents.
    here = (F.col("length") == F.col("at_length")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("end"))
    return ranked.join(F.broadcast(runs), here).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset"
    )
