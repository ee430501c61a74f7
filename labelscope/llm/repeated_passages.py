"""Removing passages that repeat anywhere in a corpus, to the word.

A window is a fixed number of consecutive words. Its minimiser is the
smallest hash among its short word runs, so equal windows have equal
minimisers and meet in one bucket. Consecutive windows with the same
minimiser travel together, as one packed row. A bucket with one row repeats
nothing, and a bucket whose rows are all equal repeats all of them; only where
different rows meet are the windows unpacked and counted one by one. Counting
adds up within each task first, so no bucket or passage, however common, is
gathered in one place.

Hashes have 64 bits, and windows are only compared within their bucket, so
two different windows count as equal with a chance of about 2 to the -128.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelscope.llm.words import SequenceHashes, Words, chunks, split_words, word_hashes
from labelscope.plans.tables import written

MINIMISER_WORDS = 8


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The place of the first smallest value in every run of ``width`` values."""
    at, span = np.arange(len(values)), 1

    def merged(step: int) -> np.ndarray:
        left, right = at[:-step], at[step:]
        return np.where(values[left] <= values[right], left, right)

    while 2 * span <= width:
        at, span = merged(span), 2 * span
    return merged(width - span) if width > span else at


def super_kmers(words: Words, window: int) -> dict[str, np.ndarray]:
    """Runs of windows with one minimiser: the row, first word, number of windows, bucket and hash of each."""
    total, mer = len(words.start), min(MINIMISER_WORDS, window)
    if total < window:
        return {k: np.zeros(0, np.int64) for k in ("row", "first", "windows", "bucket", "body")}
    sequence = SequenceHashes(word_hashes(words))
    start = np.arange(total - mer + 1)
    mers = sequence(start, start + mer)
    least = _least(mers, window - mer + 1)
    within = words.row[: total - window + 1] == words.row[window - 1 :]
    begins = within & (np.diff(least, prepend=-1) != 0)
    begins[1:] |= within[1:] & ~within[:-1]
    first = np.flatnonzero(begins)
    windows = np.bincount(np.cumsum(begins)[within] - 1, minlength=len(first))
    body = sequence(first, first + windows + window - 1)
    return {
        "row": words.row[first],
        "first": first - words.first_of_row[words.row[first]],
        "windows": windows,
        "bucket": mers[least[first]].view(np.int64),
        "body": body.view(np.int64),
    }


def _travelling(docs: DataFrame, window: int) -> DataFrame:
    """A row per super-k-mer, without its words."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            found = super_kmers(split_words(batch.column("text")), window)
            row = pa.array(found.pop("row"), pa.int64())
            ids = [batch.column(c).take(row) for c in ("id", "at")]
            yield pa.RecordBatch.from_arrays([*ids, *(pa.array(x, pa.int64()) for x in found.values())], ["id", "at", *found])

    return docs.mapInArrow(cut, "id long, at long, first long, windows long, bucket long, body long")


def _unpacked(docs: DataFrame, window: int) -> DataFrame:
    """The windows of the super-k-mers listed in ``parts`` of each document, packed as an array of hashes."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words = split_words(batch.column("text"))
            sequence = SequenceHashes(word_hashes(words))
            parts = batch.column("parts").flatten()
            lengths = np.diff(batch.column("parts").offsets.to_numpy())
            first, windows = (parts.field(c).to_numpy() for c in ("first", "windows"))
            begin = first + np.repeat(words.first_of_row[:-1], lengths)
            edges = np.append(0, np.cumsum(windows))
            at = np.arange(edges[-1]) + np.repeat(begin - edges[:-1], windows)
            packed = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(sequence(at, at + window).view(np.int64)))
            yield pa.RecordBatch.from_arrays([*(parts.field(c) for c in ("bucket", "body", "copies")), packed], ["bucket", "body", "copies", "packed"])

    return docs.mapInArrow(unpack, "bucket long, body long, copies long, packed array<long>")


def _cleaned(docs: DataFrame, window: int) -> DataFrame:
    """Drops the words covered by the repeated windows in ``spans``."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words = split_words(batch.column("text"))
            spans = batch.column("spans").fill_null([]) if batch.column("spans").null_count else batch.column("spans")
            parts, lengths = spans.flatten(), np.diff(spans.offsets.to_numpy())
            first, mask = (parts.field(c).to_numpy() for c in ("first", "mask"))
            begin = first + np.repeat(words.first_of_row[:-1], lengths)
            change = np.zeros(len(words.start) + window + 1, np.int64)
            for k in range(window):
                at = begin[(mask >> k) & 1 == 1] + k
                np.add.at(change, at, 1)
                np.add.at(change, at + window, -1)
            kept = np.cumsum(change)[: len(words.start)] == 0
            text, dropped = [], []
            for row, (a, b) in enumerate(zip(words.first_of_row, words.first_of_row[1:], strict=False)):
                own = (batch.column("text")[row].as_py() or "").encode().split()
                text.append(b" ".join(own if kept[a:b].all() else compress(own, kept[a:b])).decode())
                dropped.append(int(b - a - kept[a:b].sum()))
            count = pa.array(np.diff(words.first_of_row), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("id"), count, pa.array(dropped, pa.int64()), pa.array(text, pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    return docs.mapInArrow(clean, "doc_id long, n_words long, n_removed long, text string")


def without_repeats(docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_words, n_removed, text) for every row of ``docs``.

    Removes each word covered by a window of ``window`` words (63 at most)
    that also starts anywhere else, in the same document or another. Windows
    are judged on the input. ``text`` has the kept words, joined by one
    space. Null and empty texts have no words; repeated rows repeat each
    other's windows; an empty table gives an empty result.
    """
    text = F.col(text_col).cast("string")
    # Rows are told apart by id and text, so null and repeated ids are no trouble.
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(F.coalesce(text, F.lit(""))).alias("at"), text.alias("text"))
    found = written(_travelling(rows, window), "super-kmers")
    buckets = found.groupBy("bucket").agg(F.count("*").alias("n"), (F.min("body") != F.max("body")).alias("differ")).where("n > 1").drop("n")
    # Written first: a join that shares its exchange with the aggregation can't split a hot bucket.
    shared = written(found.join(written(buckets, "buckets"), "bucket"), "shared-super-kmers")

    one = F.min(F.struct("id", "at", "first", "windows")).alias("one")
    different = shared.where("differ").groupBy("bucket", "body").agg(F.count("*").alias("copies"), one)
    parts = different.groupBy("one.id", "one.at").agg(F.collect_list(F.struct("bucket", "body", "copies", "one.first", "one.windows")).alias("parts"))
    packed = _unpacked(_joined(rows, parts, "inner"), window)
    windows = packed.select("bucket", "body", "copies", F.posexplode("packed").alias("place", "hash"))
    twice = windows.groupBy("bucket", "hash").agg(F.sum("copies").alias("n")).where("n > 1").drop("n")
    masks = windows.join(twice, ["bucket", "hash"]).groupBy("bucket", "body").agg(F.bit_or(F.expr("shiftleft(1L, place)")).alias("mask"))

    whole = F.expr("shiftleft(1L, int(windows)) - 1")
    alike = shared.where("NOT differ").select("id", "at", "first", whole.alias("mask"))
    spans = alike.union(shared.where("differ").join(written(masks, "masks"), ["bucket", "body"]).select("id", "at", "first", "mask"))
    spans = spans.distinct().groupBy("id", "at").agg(F.collect_list(F.struct("first", "mask")).alias("spans"))
    return _cleaned(_joined(rows, spans, "left"), window)


def _joined(rows: DataFrame, lists: DataFrame, how: str) -> DataFrame:
    lists = lists.withColumnsRenamed({"id": "own_id", "at": "own_at"})
    return rows.join(lists, rows["at"].eqNullSafe(lists["own_at"]) & rows["id"].eqNullSafe(lists["own_id"]), how).drop("own_id", "own_at")
