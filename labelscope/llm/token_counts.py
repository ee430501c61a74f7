"""Exact token counts of texts of any length.

A huge text is encoded in overlapping chunks. Two neighbouring encodings are
spliced where both have a token boundary that is proven stable: the tokeniser
starts a new piece at any space before a letter, or at a letter after wide
punctuation, whatever stands around it, so tokens on either side can't change.
If the overlap holds no such place, it is widened, up to the whole text.
Memory is bounded by the chunk and the longest stretch without such a place,
and the count equals that of the text encoded at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelscope.llm.tokens import encoder, token_ids

CHUNK = 200_000
OVERLAP = 400


@lru_cache(maxsize=2)
def _token_bytes(path: str) -> np.ndarray:
    """The length in bytes of each token id."""
    held = encoder(path)
    return np.array([len(held.decode_single_token_bytes(k)) for k in range(held.n_vocab)])


def _encoded(raw: bytes, start: int, end: int, path: str) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a byte range and the offset in ``raw`` at which each begins."""
    ids = token_ids(raw[start:end].decode(), path)
    length = _token_bytes(path)[ids]
    return ids, start + np.cumsum(length) - length


def _character(raw: bytes, at: int) -> int:
    """The first byte of the character at or before ``at``."""
    while 0 < at < len(raw) and raw[at] & 0xC0 == 0x80:
        at -= 1
    return at


def _stable(raw: bytes, at: int) -> bool:
    """Whether every encoding begins a token here, whatever stands around.

    That is so for a space before a letter or a printable ASCII character,
    and for a letter after punctuation outside ASCII. ``<`` may open a special
    token, which changes how spaces before it group; ASCII punctuation may
    belong to one, or to a contraction.
    """
    if raw[at] == 0x20:
        after = raw[at + 1 : at + 5].decode(errors="ignore")[:1]
        return after.isalpha() or "!" <= after <= "~" and after != "<"
    if at == 0 or raw[at] & 0xC0 == 0x80:
        return False
    before = raw[_character(raw, at - 1) : at].decode()
    return before > "\x7f" and category(before)[0] == "P" and raw[at : at + 4].decode(errors="ignore")[:1].isalpha()


def long_token_ids(text: str, path: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> Iterator[np.ndarray]:
    """The ids of a text in consecutive parts, equal to those of the whole text."""
    raw = text.encode()
    start, end = 0, _character(raw, min(chunk, len(raw)))
    ids, offsets = _encoded(raw, 0, end, path)
    while end < len(raw):
        width, splice = overlap, None
        while splice is None:
            begin = _character(raw, max(start, end - width))
            new_end = _character(raw, min(len(raw), begin + chunk + width))
            new_ids, new_offsets = _encoded(raw, begin, new_end, path)
            both = np.intersect1d(offsets[offsets > start], new_offsets)
            splice = next((int(x) for x in both[::-1] if _stable(raw, int(x))), None)
            if splice is None and begin == start:
                ids, offsets, end = new_ids, new_offsets, new_end
                break
            width *= 2
        if splice is None:
            continue
        yield ids[: np.searchsorted(offsets, splice)]
        kept = np.searchsorted(new_offsets, splice)
        ids, offsets, start, end = new_ids[kept:], new_offsets[kept:], splice, new_end
    yield ids


def token_counts(docs: DataFrame, vocabulary: str, limit: int = 1024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row; null and empty texts have no tokens."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = [sum(map(len, long_token_ids(t.as_py(), vocabulary))) for t in batch.column("text")]
            size = [len(t.as_buffer()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(size, pa.int64()), pa.array(n, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(counted, f"doc_id {kind}, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
