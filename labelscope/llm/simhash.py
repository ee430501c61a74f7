"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A document's fingerprint has a bit set where over half of its word shingles'
hashes have it. Two documents link when their fingerprints differ in few
bits; the classes are the connected components of those links.

Fingerprints are searched with BK-trees: a node's children are keyed by their
Hamming distance to it, so a search within radius r of a node at distance d
only follows edges d - r to d + r. One tree of all fingerprints would have to
be sent whole to every task, so the trees are shards: fingerprints within the
radius agree in all but ``radius`` of ``radius + 2`` bit blocks, and each
choice of two blocks gives a shard key. A shard's tree travels only to the
task that searches it, and a large shard is cut into tiles that still bring
every two of its members together once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelscope.llm.components import connected_components
from labelscope.llm.sampling import unused
from labelscope.plans.tables import written

BITS = 64
TILE = 4096


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """The signed 64-bit SimHash of a text; a text without words has 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        hashes = [xxhash.xxh64_intdigest(joined, seed)]
    else:
        ends = [x - 1 for x in accumulate(len(w) + 1 for w in words)]
        starts = [0, *(x + 1 for x in ends)]
        hashed = xxhash.xxh64_intdigest
        hashes = [hashed(joined[a:b], seed) for a, b in zip(starts, ends[shingle - 1 :], strict=False)]
    bits = np.zeros(BITS, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[k : k + (1 << 16)], ">u8")
        bits += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, text_hash, fingerprint) for every row."""
    text = F.col(text_col).cast("string")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(x.as_py(), shingle) for x in batch.column("text")]
            columns = [batch.column("doc_id"), batch.column("text_hash"), pa.array(found, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "fingerprint"])

    return rows.mapInArrow(hashed, "doc_id long, text_hash long, fingerprint long")


class BKTree:
    """A metric tree over integers under Hamming distance."""

    def __init__(self, radius: int):
        self.radius = radius
        self.root: tuple[int, dict] | None = None

    def add(self, code: int) -> list[int]:
        """Insert a code and return the codes already held within the radius."""
        if self.root is None:
            self.root = (code, {})
            return []
        near, todo, radius = [], [self.root], self.radius
        while todo:
            held, children = todo.pop()
            d = (held ^ code).bit_count()
            if d <= radius:
                near.append(held)
            todo.extend(children[k] for k in range(d - radius, d + radius + 1) if k in children)
        held, children = self.root
        while (d := (held ^ code).bit_count()) in children:
            held, children = children[d]
        if d:
            children[d] = (code, {})
        return near


def shard_links(codes: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that join the codes of one shard into the right groups: a forest, not all pairs."""
    tree, parent, links = BKTree(radius), {}, []

    def top(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for code in codes:
        for other in tree.add(code):
            a, b = top(code), top(other)
            if a != b:
                parent[a] = b
                links.append((code, other))
    return links


def _shards(codes: DataFrame, radius: int, tile: int) -> DataFrame:
    """(shard, i, j, code): every two codes within the radius share at least one (shard, i, j)."""
    blocks = radius + 2
    edges = [BITS * k // blocks for k in range(blocks + 1)]
    masks = [sum(((1 << (edges[k + 1] - edges[k])) - 1) << edges[k] for k in two) for two in combinations(range(blocks), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.struct(F.lit(k).alias("n"), F.col("code").bitwiseAND(F.lit(m)).alias("bits")) for k, m in enumerate(signed)])
    rows = codes.select("code", F.explode(keys).alias("shard"))
    sizes = rows.groupBy("shard").count().where("count > 1").withColumn("parts", F.ceil(F.col("count") / tile).cast("int"))
    own = F.pmod(F.xxhash64("code"), F.col("parts")).cast("int")
    spread = rows.join(sizes, "shard").select("shard", "code", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    return spread.select("shard.n", "shard.bits", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "code")


def near_links(codes: DataFrame, radius: int, tile: int = TILE) -> DataFrame:
    """Links (a, b) whose connected components are those of all pairs of distinct codes within the radius."""
    key = ["n", "bits", "i", "j"]
    rows = _shards(codes, radius, tile).repartition(*key).sortWithinPartitions(*key)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_key, held = None, []
        for batch in batches:
            links = []
            for *at, code in zip(*(batch.column(c).to_pylist() for c in (*key, "code")), strict=True):
                if at != held_key:
                    links += shard_links(held, radius)
                    held_key, held = at, []
                held.append(code & (2**64 - 1))
            yield _links(links)
        yield _links(shard_links(held, radius))

    return rows.mapInArrow(search, "a long, b long")


def _links(links: list[tuple[int, int]]) -> pa.RecordBatch:
    ends = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])


def _classes(docs: DataFrame, shingle: int, max_bits: int, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, text_hash, fingerprint, root, component_id) for every row; only ``root`` tells all classes apart."""
    marks = written(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    nodes = marks.groupBy(F.col("fingerprint").alias("node")).agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(near_links(nodes.select(F.col("node").alias("code")), max_bits))
    placed = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    classes = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    of_node = placed.join(classes, "root").select(F.col("node").alias("fingerprint"), "root", "component_id")
    return marks.join(of_node, "fingerprint")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Texts are compared with A to Z in lower case. ``fingerprint`` is 16 hex
    digits; ``component_id`` is the smallest id reachable over links of at
    most ``max_bits`` differing bits, the row's own included. Null and empty
    texts have fingerprint 0 and link like any other. Repeated rows each
    return a row. A null id never names a class unless all its ids are null.
    An empty table gives an empty result.
    """
    return _classes(docs, shingle, max_bits, id_col, text_col).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def without_near_copies(docs: DataFrame, shingle: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each class of near copies, the one with the smallest id; null ids come last.

    Ids need not be unique: unlike texts with one id, or without any, are
    different classes and all stay.
    """
    rows = _classes(docs, shingle, max_bits, id_col, text_col)
    first = rows.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash")).alias("kept"))
    # One set of plain keys finds the rows and removes their repeats, so texts are shuffled once.
    last, number, at = keys = [unused(docs.columns, name) for name in ("_last", "_number", "_at")]
    known = F.coalesce("kept.doc_id", F.lit(0))
    kept = first.select(F.col("kept.last").alias(last), known.alias(number), F.coalesce("kept.text_hash", F.lit(0)).alias(at))
    of_row = F.col(id_col).cast("long")
    marked = docs.withColumns({last: of_row.isNull(), number: F.coalesce(of_row, F.lit(0)), at: F.xxhash64(F.col(text_col).cast("string"))})
    return marked.join(kept, keys, "left_semi").dropDuplicates(keys).drop(*keys)
