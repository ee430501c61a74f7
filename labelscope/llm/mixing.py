"""Mixing documents so that domains reach target shares of all words.

A softmax classifier trained on a labelled table gives every document a soft
membership: its posterior over the domains. Each document then gets a
non-negative rate, the expected number of times it is used, such that the
expected words of every domain match its target. The rates start at 1 and
move by projected gradient steps; every step is one distributed aggregation
over (words, posterior), and only one number per domain reaches the driver.

Where every document must stay, no rate may fall below 1. The domains' words
are then linear in the steps, so the smallest totals that allow it follow from
one aggregation of the words that each two domains share.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelscope.llm.sampling import under_limits, unused
from labelscope.llm.words import chunks, split_words, text_bytes
from labelscope.plans.tables import written

FEATURES = 1024


def _features(column: pa.Array) -> np.ndarray:
    """Root shares of hashed byte pairs, one row per text of unit length; an empty text is all zero."""
    data, offsets = text_bytes(column)
    pair = (data[:-1].astype(np.int32) * 193 + data[1:]) % FEATURES
    out = np.zeros((len(column), FEATURES))
    for k, (a, b) in enumerate(zip(offsets, offsets[1:], strict=False)):
        if b - a > 1:
            out[k] = np.sqrt(np.bincount(pair[a : b - 1], minlength=FEATURES) / (b - a - 1))
    return out


@dataclass
class DomainModel:
    domains: list[str]
    weights: np.ndarray

    def posteriors(self, column: pa.Array) -> np.ndarray:
        score = _features(column) @ self.weights[:-1] + self.weights[-1]
        odds = np.exp(score - score.max(1, keepdims=True))
        return odds / odds.sum(1, keepdims=True)


def train_domains(labelled: DataFrame, rows_per_domain: int = 500, rounds: int = 300) -> DomainModel:
    """Fit on (text, domain) rows, at most ``rows_per_domain`` of each domain in the order of a hash of the text.

    Rows with a null text or domain are left out. The domains are those of
    the labelled table and must be few.
    """
    rows = labelled.select("text", F.col("domain").cast("string").alias("domain")).dropna()
    chosen = rows.where(under_limits(rows, F.xxhash64("text"), F.col("domain"), rows_per_domain)).distinct()
    texts = defaultdict(list)
    for r in chosen.collect():
        texts[r["domain"]].append(r["text"])
    names = sorted(texts)
    if not names:
        return DomainModel([], np.zeros((FEATURES + 1, 0)))
    taken = [sorted(texts[d]) for d in names]
    x = np.concatenate([_features(pa.array(t)) for t in taken])
    x = np.hstack([x, np.ones((len(x), 1))])
    y = np.repeat(np.eye(len(names)), [len(t) for t in taken], axis=0)
    w = ahead = np.zeros((x.shape[1], len(names)))
    for k in range(rounds):
        p = np.exp(x @ ahead - (x @ ahead).max(1, keepdims=True))
        p /= p.sum(1, keepdims=True)
        before, w = w, ahead - 2 * (x.T @ (p - y) / len(x) + 1e-5 * ahead)
        ahead = w + k / (k + 3) * (w - before)
    return DomainModel(names, w)


def _memberships(docs: DataFrame, model: DomainModel, text_col: str) -> DataFrame:
    """``docs`` with _words and _posterior."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            n = np.diff(split_words(batch.column("text")).first_of_row)
            p = shared.value.posteriors(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("at"), pa.array(n, pa.int64()), pa.array(list(p), pa.list_(pa.float64()))], ["id", "at", "words", "posterior"])

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64(text).alias("at"), text.alias("text"))
    return rows.mapInArrow(judged, "id long, at long, words long, posterior array<double>")


def _rate(pull: list[float]) -> Column:
    """A document's rate after all steps so far: 1 less its posterior's share of the domains' accumulated errors."""
    return F.greatest(F.lit(0.0), F.lit(1.0) - sum((F.col("posterior")[k] * x for k, x in enumerate(pull)), F.lit(0.0)))


def _shared_words(rows: DataFrame, n: int) -> np.ndarray:
    """For each two of ``n`` domains, the sum over documents of words times both posteriors."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n, n))
        for batch in batches:
            p = batch.column("posterior").flatten().to_numpy(zero_copy_only=False).reshape(-1, n)
            total += (p * batch.column("words").to_numpy(zero_copy_only=False)[:, None]).T @ p
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(n * n)), pa.array(total.ravel())], ["cell", "value"])

    out = np.zeros(n * n)
    for cell, value in rows.select("words", "posterior").mapInArrow(summed, "cell long, value double").groupBy("cell").sum("value").collect():
        out[cell] = value
    return out.reshape(n, n)


def _pull_without_loss(shared: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Accumulated errors, none above 0, with which the domains that have a share reach it at the smallest total.

    A domain whose share is already exceeded by what other domains' documents
    bring can't reach it without losing documents; it stays as it is.
    """
    pull, aims = np.zeros(len(share)), np.flatnonzero(share * shared.sum(1) > 0)
    while len(aims):
        both = np.linalg.pinv(shared[np.ix_(aims, aims)], hermitian=True)
        held, wanted = both @ shared[aims].sum(1), both @ (share[aims] / share[aims].sum())
        able = wanted > 1e-9 * abs(wanted).max()
        if able.all():
            pull[aims] = np.minimum(held - (held / wanted).max() * wanted, 0.0)
            break
        aims = aims[able]
    return pull


def mixing_rates(
    docs: DataFrame, labelled: DataFrame, targets: dict[str, float], tolerance: float = 1e-4, rounds: int = 50, text_col: str = "text", keep_all: bool = False
) -> DataFrame:
    """(doc_id, words, posterior, rate, copies) for every row of ``docs``.

    ``targets`` holds each domain's wanted share of all words; domains
    without one keep nothing. The total is the smallest at which no target
    domain must lose words, so shares are reached by repeating documents of
    scarce domains. ``copies`` is the rate rounded up or down by a hash of
    the document, so that its expectation is the rate. Null and empty texts
    have no words, so their rate is 1. Equal rows get equal rates and copies.
    With no labelled rows every rate is 1.

    With ``keep_all`` no rate is below 1, so every document is used. Domains
    without a target then stay as they are, the others reach their shares
    among themselves, and the total is as much larger as that takes: a
    scarce domain's documents are repeated as often as its share asks.
    """
    model = train_domains(labelled)
    rows = written(_memberships(docs, model, text_col), "memberships")
    share = np.array([targets.get(d, 0.0) for d in model.domains])

    def totals(pull: np.ndarray) -> np.ndarray:
        weight = F.col("words") * _rate(pull.tolist())
        sums = rows.agg(*[F.sum(weight * F.col("posterior")[k]) for k in range(len(pull))]).first()
        return np.array([x or 0.0 for x in sums])

    pull = np.zeros(len(share))
    if keep_all and share.sum() > 0:
        pull = _pull_without_loss(_shared_words(rows, len(share)), share)
    elif share.sum() > 0:
        share = share / share.sum()
        held = totals(pull)
        want = share * max((h / s for h, s in zip(held, share, strict=True) if s), default=0.0)
        now, scale = held, np.maximum(held, 1.0)
        for _ in range(rounds):
            error = now - want
            if abs(error).max() <= tolerance * max(want.sum(), 1.0):
                break
            pull = pull + error / scale
            now = totals(pull)
    rate = F.when(F.col("words") == 0, 1.0).otherwise(_rate(pull.tolist()))
    chance = F.pmod(F.xxhash64("id", "at", F.lit("copies")), F.lit(1 << 30)) / float(1 << 30)
    return rows.select(F.col("id").alias("doc_id"), "words", "posterior", rate.alias("rate"), F.floor(rate + chance).cast("int").alias("copies"), F.col("at").alias("text_hash"))


def mixed(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], text_col: str = "text", keep_all: bool = False) -> DataFrame:
    """``docs`` with each row repeated as often as ``mixing_rates`` says; all columns stay."""
    rates = mixing_rates(docs, labelled, targets, text_col=text_col, keep_all=keep_all)
    names = [unused(docs.columns, name) for name in ("_id", "_at", "_copies", "_copy")]
    number, at, times, copy = names
    copies = rates.groupBy(F.col("doc_id").alias(number), F.col("text_hash").alias(at)).agg(F.max("copies").alias(times))
    of_row = F.xxhash64(F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    same = F.col("doc_id").cast("long").eqNullSafe(F.col(number)) & (of_row == F.col(at))
    rows = docs.join(copies, same).where(F.col(times) > 0)
    return rows.withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(times)))).drop(*names)
