"""Fill-in-the-middle training texts, cut at line ends.

A text is cut at two of its line ends into prefix, middle and suffix, and the
middle moves to the end behind markers, so that a model learns to write it
from both sides. Which line ends is drawn from a hash of the document's id.

Line ends are found on the UTF-8 bytes of a whole batch, eight at a time: the
bytes are read as 64-bit words, arithmetic marks every line end in a word,
the marks are counted per word, and a binary search over the running count
leads to the word that holds the line end asked for. Characters are counted
the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelscope.llm.words import chunks, text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

_ONES = np.uint64(0x0101010101010101)
_LOW = np.uint64(0x7F7F7F7F7F7F7F7F)
_HIGH = np.uint64(0x8080808080808080)
_ONE, _EIGHT = np.uint64(1), np.uint64(8)


class Marks:
    """Marked bytes of a buffer: how many lie before a place, and where the k-th is.

    ``words`` holds the buffer as 64-bit words with the top bit set in every marked byte.
    """

    def __init__(self, words: np.ndarray):
        self.words = words
        self.upto = np.cumsum(np.bitwise_count(words), dtype=np.int64)

    def before(self, place: np.ndarray) -> np.ndarray:
        word, byte = place >> 3, (place & 7).astype(np.uint64)
        held = np.append(self.words, np.uint64(0))[word]
        inside = np.bitwise_count(held & ((_ONE << (byte * _EIGHT)) - _ONE))
        return np.concatenate([[0], self.upto])[word] + inside

    def place(self, k: np.ndarray) -> np.ndarray:
        """The byte of the k-th mark, counted from 0."""
        word = np.searchsorted(self.upto, k, "right")
        left = self.words[word]
        skip = k - (self.upto[word] - np.bitwise_count(left))
        for n in range(7):
            left = np.where(skip > n, left & (left - _ONE), left)
        return word * 8 + (np.bitwise_count((left & (~left + _ONE)) - _ONE) >> 3)


def _as_words(data: np.ndarray) -> np.ndarray:
    padded = np.zeros(-(-len(data) // 8) * 8, np.uint8)
    padded[: len(data)] = data
    return padded.view("<u8")


def line_ends(data: np.ndarray, limits: np.ndarray) -> Marks:
    """Marks the last byte of every line; a text's end closes its last line."""
    other = _as_words(data) ^ (_ONES * np.uint64(0x0A))
    found = ~(((other & _LOW) + _LOW) | other | _LOW)
    last = limits[1:][np.diff(limits) > 0] - 1
    np.bitwise_or.at(found, last >> 3, np.uint64(0x80) << ((last & 7).astype(np.uint64) * _EIGHT))
    return Marks(found)


def characters(data: np.ndarray) -> Marks:
    """Marks the first byte of every character."""
    words = _as_words(data)
    return Marks(~(words & ~(words << _ONE)) & _HIGH)


def _cut(batch: pa.RecordBatch, rate: int, spm_share: int) -> pa.RecordBatch:
    """The output columns of one batch of (doc_id, text, h1, h2, h3, h4)."""
    data, limits = text_bytes(batch.column("text"))
    h1, h2, h3, h4 = (batch.column(c).to_numpy() for c in ("h1", "h2", "h3", "h4"))
    ends = line_ends(data, limits)
    lines_before = ends.before(limits)
    n = np.diff(lines_before)
    cuts = np.sort([h1 % (n + 1), h2 % (n + 1)], axis=0)
    last = np.maximum(lines_before[:-1] + cuts - 1, 0)
    at = np.where(cuts > 0, ends.place(last) + 1, limits[:-1]) if len(ends.words) else cuts
    marked = pc.match_substring_regex(batch.column("text"), "<[PSM]>").fill_null(False).to_numpy(zero_copy_only=False)
    plain = (n == 0) | marked | (h3 % 100 >= rate)
    spm = h4 % 100 < spm_share
    chars = characters(data)
    length = np.diff([chars.before(limits[:-1]), *chars.before(at)], axis=0)

    raw, out = data.tobytes(), []
    p, s, m = PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode()
    for row, (start, one, two, end) in enumerate(zip(limits[:-1].tolist(), *at.tolist(), limits[1:].tolist(), strict=True)):
        if plain[row]:
            out.append(raw[start:end])
        elif spm[row]:
            out.append(b"".join([s, raw[two:end], p, raw[start:one], m, raw[one:two]]))
        else:
            out.append(b"".join([p, raw[start:one], s, raw[two:end], m, raw[one:two]]))
    form = np.where(plain, "plain", np.where(spm, "spm", "psm"))
    columns = {
        "doc_id": batch.column("doc_id"),
        "n": pa.array(n, pa.int64()),
        "form": pa.array(form, pa.string()),
        "prefix_chars": pa.array(length[0], pa.int64(), mask=plain),
        "middle_chars": pa.array(length[1], pa.int64(), mask=plain),
        "output": pa.array(out, pa.binary()).cast(pa.string()),
    }
    return pa.RecordBatch.from_pydict(columns)


def fill_in_middle(
    docs: DataFrame, seed: int = 7, rate: int = 100, spm_share: int = 50, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) for every row of ``docs``.

    ``n`` counts the text's lines, each with its line feed. Of the texts,
    ``rate`` per cent are cut; ``spm_share`` per cent of those put the suffix
    first (form ``spm``), the others the prefix (``psm``). All else is
    ``plain``: the text as it was, without lengths. So are empty and null
    texts and any that already holds a marker. Rows with equal ids are cut
    at the same draws; a null id counts as an empty one. Texts are taken
    whole, however long; repeated rows each give a row.
    """
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring("_key", 8 * k + 1, 8), 16, 10).cast("long").alias(f"h{k + 1}") for k in range(4)]
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"), key.alias("_key"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            yield _cut(part, rate, spm_share)

    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string"
    return rows.select("doc_id", "text", *draws).mapInArrow(cut, schema)


def restored(rows: DataFrame, form: str = "form", output: str = "output", into: str = "text") -> DataFrame:
    """Add the text that ``fill_in_middle`` started from, rebuilt from its form and output alone."""
    parts = F.split(F.col(output), f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    psm, spm = (F.concat(*[F.get(parts, F.lit(k)) for k in order]) for order in ((1, 3, 2), (2, 3, 1)))
    return rows.withColumn(into, F.when(F.col(form) == "psm", psm).when(F.col(form) == "spm", spm).otherwise(F.col(output)))
