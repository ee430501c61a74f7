"""Bounded training samples and hold-out folds that don't depend on row order."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: str, folds: int) -> Column:
    """Which of ``folds`` folds a row's id falls in: the CRC-32 of its decimal text."""
    return F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(folds)).cast("int")


def unused(columns: Iterable[str], name: str) -> str:
    """The name, with underscores before it until none of the columns has it."""
    held = {c.lower() for c in columns}
    while name.lower() in held:
        name = f"_{name}"
    return name


def under_limits(rows: DataFrame, at: Column, group: Column, n: int) -> Column:
    """Which rows hold one of the ``n`` smallest values of the hash ``at`` in their group.

    Groups must be few. Only hashes below a bound set from the group's size
    are looked at, so what is gathered doesn't grow with the table; where too
    few lie below it, the bound is raised. Rows with equal hashes are taken
    together.
    """
    marked = rows.select(group.alias("group"), at.alias("at")).where("group IS NOT NULL")
    sizes = {r["group"]: r["count"] for r in marked.groupBy("group").count().collect()}
    wanted = n + 5 * n**0.5 + 10
    open_to, limit = {g: min(1.0, wanted / size) for g, size in sizes.items()}, {}
    while open_to:
        bounds = {g: min(2**63 - 1, int(share * 2**64) - 2**63) for g, share in open_to.items()}
        found = defaultdict(list)
        for r in marked.where(_in_bounds(F.col("at"), F.col("group"), bounds)).distinct().collect():
            found[r["group"]].append(r["at"])
        limit |= {g: sorted(found[g])[:n][-1] for g, share in open_to.items() if len(found[g]) >= n or (share == 1.0 and found[g])}
        open_to = {g: min(1.0, 4 * share) for g, share in open_to.items() if g not in limit and share < 1.0}
    return _in_bounds(at, group, limit)


def _in_bounds(at: Column, group: Column, bounds: dict) -> Column:
    inside = F.lit(False)
    for value, bound in bounds.items():
        inside = inside | ((group == F.lit(value)) & (at <= F.lit(bound)))
    return F.coalesce(inside, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows_per_class: int) -> list[tuple[str, int]]:
    """The distinct texts of at most ``rows_per_class`` labelled ids of either class, the same ones on every run.

    ``docs`` has doc_id and text, ``labels`` doc_id and a 0/1 column. The ids
    are chosen from ``labels`` alone, by a hash, and only their texts are
    fetched, so classifiers train on a bounded table however large the input
    is and no other text moves. Unlabelled rows, null texts and null ids are
    left out.
    """
    marked = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("label IN (0, 1)").dropna()
    chosen = marked.where(under_limits(marked, F.xxhash64("doc_id"), F.col("label"), rows_per_class)).distinct()
    texts = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id")
    return sorted((r.text, r.label) for r in texts.select("text", "label").distinct().collect())
