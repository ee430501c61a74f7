"""SentencePiece ids of whole texts, and texts from ids, by merging all words of a batch at once.

A text is cut where the vocabulary rules out any merge, which leaves words
with the spaces before them. Each distinct word of a batch is encoded once.
All words lie end to end in flat arrays of symbols. In every round, each word
finds its best-ranked pair of neighbouring symbols and merges all places that
hold it, from the left; the arrays are then closed up. Words without a pair
left are done.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelscope.llm.words import chunks, text_bytes

SPACE = "▁"
NEVER = np.iinfo(np.int32).max
# Merging takes some 50 bytes of memory for each byte of text.
BATCH_BYTES = 1_000_000


class Vocabulary:
    """What merging needs of a SentencePiece BPE model: pieces, ranked pairs, bytes."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        count = model.get_piece_size()
        self.byte = np.zeros(256, np.int32)
        self.skipped = np.zeros(count, bool)
        self.is_byte = np.zeros(count, bool)
        piece, score, held = {}, {}, []
        for k in range(count):
            text = model.id_to_piece(k)
            if model.is_byte(k):
                value = int(text[1:-1], 16)
                self.byte[value], self.is_byte[k] = k, True
                held.append(bytes([value]))
            elif model.is_unknown(k):
                held.append(" ⁇ ".encode())
            elif model.is_control(k):
                self.skipped[k] = True
                held.append(b"")
            else:
                piece[text], score[text] = k, model.get_score(k)
                held.append(text.replace(SPACE, " ").encode())
        self.opens_with_space = np.array([x.startswith(b" ") for x in held]) & ~self.is_byte
        self.opens_with_space[model.unk_id()] = False
        self.piece_size = np.array([len(x) for x in held], np.int64)
        self.piece_start = np.cumsum(self.piece_size) - self.piece_size
        self.piece_bytes = np.frombuffer(b"".join(held), np.uint8)

        order = {s: rank for rank, s in enumerate(sorted({-x for x in score.values()}))}
        rank = {text: order[-x] for text, x in score.items()}
        pairs = sorted(
            (piece[text[:k]] * count + piece[text[k:]], rank[text], piece[text])
            for text in piece
            for k in range(1, len(text))
            if text[:k] in piece and text[k:] in piece
        )
        self.count = count
        self.pair, pair_rank, merged = (np.array(x) for x in zip(*pairs, strict=True))
        self.pair_rank = np.append(pair_rank, NEVER).astype(np.int32)
        self.merged = np.append(merged, -1).astype(np.int32)

        self.of_character = np.full(0x110000, -1, np.int32)
        for text, k in piece.items():
            if len(text) == 1:
                self.of_character[ord(text)] = k
        # Neighbouring characters that occur together in a piece; class 0 occurs in no longer piece.
        longer = [x for x in piece if len(x) > 1]
        self.kind = np.zeros(0x110000, np.int32)
        for n, c in enumerate(sorted({c for x in longer for c in x})):
            self.kind[ord(c)] = n + 1
        self.meets = np.zeros((self.kind.max() + 1,) * 2, bool)
        for x in longer:
            at = self.kind[[ord(c) for c in x]]
            self.meets[at[:-1], at[1:]] = True
        self.run = self._space_run(longer, rank)

    def _space_run(self, longer: list[str], rank: dict[str, int]) -> int:
        """The length at which a run of spaces closes, so that longer runs repeat it; 0 if none does.

        This holds where spaces meet only in pieces of nothing else, those
        merge after all others, and every doubling up to the longest exists.
        """
        runs = [x for x in longer if SPACE * 2 in x]
        top = max(map(len, runs), default=0)
        last = max(rank.values())
        doubled = all(SPACE * 2**k in rank for k in range(1, top.bit_length())) and top & (top - 1) == 0
        return top if top and doubled and all(set(x) == {SPACE} and rank[x] == last for x in runs) else 0

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The place of each pair in ``pair_rank`` and ``merged``; the last place stands for no merge."""
        key = left.astype(np.int64) * self.count + right
        at = np.searchsorted(self.pair, key)
        known = (self.pair[np.minimum(at, len(self.pair) - 1)] == key) & (left >= 0) & (right >= 0)
        return np.where(known, at, len(self.pair)).astype(np.int32)


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """The model's tables, built once in each worker."""
    return Vocabulary(path)


def _gather(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Indexes of all members of the ranges, in order."""
    first = np.cumsum(size) - size
    return np.arange(int(size.sum())) + np.repeat(start - first, size)


def _merge(symbol: np.ndarray, word: np.ndarray, held: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Merge until no pair remains; returns the surviving symbols and the place each one began at."""
    place = np.arange(len(symbol), dtype=np.int32)
    done: list[tuple[np.ndarray, np.ndarray]] = []

    def pairs(left: np.ndarray, right: np.ndarray, joined: np.ndarray) -> np.ndarray:
        return np.where(joined, held.find(left, right), np.int32(len(held.pair)))

    inside = np.append(word[1:] == word[:-1], False)
    pair = pairs(symbol, np.append(symbol[1:], -1), inside)
    while len(symbol):
        rank = held.pair_rank[pair]
        first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        size = np.diff(np.append(first, len(word)))
        best = np.minimum.reduceat(rank, first)
        open_word = best != NEVER
        if not open_word.all():
            over = ~np.repeat(open_word, size)
            done.append((place[over], symbol[over]))
            place, symbol, word, pair, rank = (x[~over] for x in (place, symbol, word, pair, rank))
            size, best = size[open_word], best[open_word]
            if not len(symbol):
                break
        limit = np.repeat(best, size)

        at = np.flatnonzero(rank == limit)
        new_run = np.append(True, np.diff(at) != 1)
        run_start = at[np.maximum.accumulate(np.where(new_run, np.arange(len(at)), 0))]
        at = at[(at - run_start) % 2 == 0]
        at = _in_turn(at, symbol, word, pair, limit, held)

        symbol[at] = held.merged[pair[at]]
        keep = np.ones(len(symbol), bool)
        keep[at + 1] = False
        touched = np.zeros(len(symbol) + 1, bool)
        touched[at] = True
        touched[at - 1] = True
        touched[at - 2] = True  # the neighbour, if the symbol between has just been merged into it
        place, symbol, word, pair = (x[keep] for x in (place, symbol, word, pair))
        changed = np.flatnonzero(touched[:-1][keep])
        after = np.minimum(changed + 1, len(symbol) - 1)
        pair[changed] = pairs(symbol[changed], symbol[after], (word[changed] == word[after]) & (after > changed))
    if not done:
        return symbol, place
    place, symbol = (np.concatenate(x) for x in zip(*done, strict=True))
    order = np.argsort(place, kind="stable")
    return symbol[order], place[order]


def _in_turn(at: np.ndarray, symbol: np.ndarray, word: np.ndarray, pair: np.ndarray, limit: np.ndarray, held: Vocabulary) -> np.ndarray:
    """Keep only a word's first merge where it makes a pair that must merge before the word's next one."""
    made = held.merged[pair[at]]
    after = np.minimum(at + 2, len(symbol) - 1)
    right = held.pair_rank[held.find(made, symbol[after])]
    right[(at + 2 >= len(symbol)) | (word[after] != word[at])] = NEVER
    before = np.maximum(at - 1, 0)
    left_symbol = symbol[before]
    close = np.append(False, at[1:] - at[:-1] == 2)
    left_symbol[close] = made[np.flatnonzero(close) - 1]
    left = held.pair_rank[held.find(left_symbol, made)]
    left[(at == 0) | (word[before] != word[at])] = NEVER
    early = np.minimum(left, right) <= limit[at]
    if not early.any():
        return at
    first = np.append(True, word[at][1:] != word[at][:-1])
    return at[first | ~np.isin(word[at], word[at][early])]


def _encode_words(words: pa.Array, held: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words end to end, and how many each has."""
    data, limits = text_bytes(words)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32).astype(np.int64)
    first_byte = np.flatnonzero((data & 0xC0) != 0x80)
    points[points == 0x20] = ord(SPACE)
    of_word = np.searchsorted(limits, first_byte, "right") - 1
    kind = held.kind[points]
    apart = np.append(True, (of_word[1:] != of_word[:-1]) | ~held.meets[kind[:-1], kind[1:]])[: len(points)]
    symbol, place = _merge(held.of_character[points], np.cumsum(apart, dtype=np.int32), held)

    # A character without a piece becomes the pieces of its bytes.
    unknown = symbol < 0
    width = np.diff(np.append(first_byte, len(data)))[place]
    size = np.where(unknown, width, 1)
    ids = np.repeat(symbol, size)
    ids[np.repeat(unknown, size)] = held.byte[data[_gather(first_byte[place[unknown]], width[unknown])]]
    return ids, np.bincount(of_word[place], size, len(words)).astype(np.int64)


def _cut_words(data: np.ndarray, limits: np.ndarray, run: int) -> np.ndarray:
    """Where words begin: at each first space of a run, at each text, and inside runs after every ``run`` spaces."""
    space = data == 0x20
    starts = np.zeros(len(data) + 1, bool)
    starts[limits] = True
    opens = space & ~np.append(False, space[:-1])[: len(space)]
    opens |= space & starts[:-1]
    starts[:-1] |= opens
    if run:
        first = np.flatnonzero(opens)
        ends = np.flatnonzero(space & np.append(~space[1:] | starts[1:-1], True)[: len(space)])
        pieces = (ends - first) // run
        long = pieces > 0
        starts[np.repeat(first[long], pieces[long]) + run * (_gather(np.zeros(long.sum(), np.int64), pieces[long]) + 1)] = True
    return np.flatnonzero(starts[:-1])


def encode(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts end to end, and each text's limits in them."""
    held = vocabulary(path)
    texts = pc.replace_substring(texts.cast(pa.large_string()).fill_null(""), SPACE, " ")
    texts = pc.if_else(pc.equal(texts, ""), texts, pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string())))
    data, limits = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
    start = _cut_words(data, limits, held.run)
    offsets = np.append(start, len(data)).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).dictionary_encode()
    ids, size = _encode_words(words.dictionary.cast(pa.large_string()), held)
    which = words.indices.to_numpy()
    total = np.concatenate([[0], np.cumsum(size[which])])
    return ids[_gather((np.cumsum(size) - size)[which], size[which])], total[np.searchsorted(start, limits)]


def _replace_one(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�", error.start + 1


codecs.register_error("replace-each-byte", _replace_one)


def decode(ids: np.ndarray, limits: np.ndarray, path: str) -> pa.Array:
    """The texts of ids that lie end to end.

    Bytes that form no character give one U+FFFD each. Begin and end ids give
    nothing, so they don't part the bytes of one character.
    """
    held = vocabulary(path)
    size = held.piece_size[ids]
    start = held.piece_start[ids]
    # The space put before each text goes again.
    said = np.flatnonzero(~held.skipped[ids])
    first = np.searchsorted(said, limits[:-1])
    there = first < len(said)
    opening = said[first[there]]
    opening = opening[(opening < limits[1:][there]) & held.opens_with_space[ids[opening]]]
    start[opening] += 1
    size[opening] -= 1
    data = held.piece_bytes[_gather(start, size)]
    offsets = np.concatenate([[0], np.cumsum(size)])[limits]
    texts = pa.Array.from_buffers(pa.large_binary(), len(limits) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    try:
        return texts.cast(pa.large_string())
    except pa.ArrowInvalid:
        return pa.array([t.as_py().decode(errors="replace-each-byte") for t in texts], pa.large_string())


def encoded(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, ids) for every row: the ids that the ``sentencepiece`` library gives, without begin or end.

    ``model`` is the path of a BPE model with byte pieces that takes texts as
    they are. Null and empty texts have no ids; repeated rows each give a row.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def encode_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, limit=BATCH_BYTES):
            ids, limits = encode(part.column("text"), model)
            lists = pa.ListArray.from_arrays(pa.array(limits, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "ids"])

    return rows.mapInArrow(encode_rows, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decoded(rows: DataFrame, model: str, ids_col: str = "ids", into: str = "text") -> DataFrame:
    """Add the text of each row's ids, as the library decodes them; null ids give an empty text."""
    from pyspark.sql.types import StringType, StructType

    columns = [c for c in rows.columns if c != into]

    def decode_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 1000):
                yield decoded_part(whole.slice(first, 1000))

    def decoded_part(batch: pa.RecordBatch) -> pa.RecordBatch:
        lists = batch.column(ids_col)
        size = pc.list_value_length(lists).fill_null(0).to_numpy()
        text = decode(lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(size)]), model)
        return pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), text.cast(pa.string())], [*columns, into])

    kept = rows.select(*columns)
    return kept.mapInArrow(decode_rows, StructType([*kept.schema.fields]).add(into, StringType()))
