"""SentencePiece ids and texts against the library itself."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from labelscope.llm import pieces, queries
from labelscope.llm.tokens import vocabulary_path
from labelscope.sources.files import read_table


@pytest.fixture(scope="module")
def path():
    return vocabulary_path(name="piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


def invented(library):
    """Made-up texts: pieces in random order, runs of spaces, rare characters, long words, special strings."""
    rng = np.random.default_rng(3)
    known = [library.id_to_piece(k) for k in range(259, library.get_piece_size())]
    mixed = ["".join(rng.choice(known, int(rng.integers(1, 25)))).replace("▁", str(rng.choice([" ", "▁", "", "  "]))) for _ in range(3000)]
    spaces = [a + " " * k + b for k in range(70) for a, b in (("", "the"), ("x", ""), ("x▁", "("), ("\n", "汉"))]
    letters = ["".join(rng.choice(list("ab-= "), int(rng.integers(1, 60)))) for _ in range(2000)]
    long = ["".join(rng.choice(list("abcdefgh"), 50_000)), "汉字" * 50_000, " " * 200_001, "é" * 100_000]
    return [*mixed, *spaces, *letters, *long, "", " ", None, "a\x00b", "<s>hi</s> <unk> <0x0A>", "ﬁ \xa0x\t\r\n", "ａ é"]


def test_ids_and_texts_equal_the_library(library, path):
    texts = invented(library)
    ids, limits = pieces.encode(pa.array(texts), path)
    wanted = library.encode([t or "" for t in texts])
    assert [ids[a:b].tolist() for a, b in zip(limits, limits[1:])] == wanted
    assert pieces.decode(ids, limits, path).to_pylist() == [library.decode(x) for x in wanted]


def test_texts_of_any_ids(library, path):
    rng = np.random.default_rng(4)
    lists = [rng.choice([0, 300, 259, 28705, 3 + 0x20, 3 + 0xE6, 3 + 0xB1, 3 + 0x89, 500], int(rng.integers(0, 8))).tolist() for _ in range(2000)]
    limits = np.cumsum([0, *map(len, lists)])
    found = pieces.decode(np.array([k for x in lists for k in x]), limits, path).to_pylist()
    assert found == [library.decode(x) for x in lists]


def test_rows_keep_their_texts(spark, path):
    rows = [(1, "one  two\n", 5), (None, None, None), (2, "", 5), (1, "one  two\n", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids long")
    found = pieces.decoded(pieces.encoded(docs, path), path).collect()
    assert sorted((r.doc_id or 0, r.text) for r in found) == [(0, ""), (1, "one  two\n"), (1, "one  two\n"), (2, "")]
    assert pieces.decoded(pieces.encoded(docs.limit(0), path), path).count() == 0


def test_digests_of_a_stored_table(spark, small_dir, library):
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    wanted = {}
    for r in read_table(spark, small_dir, "documents").collect():
        ids = library.encode(r.text or "")
        wanted[r.doc_id] = (r.doc_id, len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids)))
    assert {r.doc_id: tuple(r) for r in queries.piece_ids_and_texts(spark, small_dir).collect()} == wanted
