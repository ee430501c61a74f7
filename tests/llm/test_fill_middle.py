"""Fill-in-the-middle texts against plain Python string cutting."""

import hashlib
import re

import numpy as np
import pytest

from labelscope.llm import fill_middle, queries
from labelscope.sources.files import read_table


def plainly(doc_id, text, seed, rate, spm_share):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return doc_id, len(lines), "plain", None, None, text
    one, two = sorted(x % (len(lines) + 1) for x in h[:2])
    p, m, s = ("".join(x) for x in (lines[:one], lines[one:two], lines[two:]))
    form, output = ("spm", f"<S>{s}<P>{p}<M>{m}") if h[3] % 100 < spm_share else ("psm", f"<P>{p}<S>{s}<M>{m}")
    return doc_id, len(lines), form, len(p), len(m), output


def invented():
    """Made-up texts: short and long lines, wide characters, markers, nulls, repeated rows."""
    rng = np.random.default_rng(5)
    parts = np.array(["a", "é", "汉", "\n", "\n\n", "😀 b", "line\n", "\r\n", "<P", "<S", ">", "\x0b", "\x8a", "Ċ"])
    rows = [(k, "".join(rng.choice(parts, int(rng.integers(0, 60)))), "x") for k in range(400)]
    odd = [(None, "a\nb\nc", None), (7, None, "x"), (7, "", "x"), (8, "\n", "x"), (9, "see <M> here\nand", "x"), (10, "汉\n" * 300_000 + "end", "x")]
    return [*rows, *odd, rows[3]]


@pytest.mark.parametrize(("rate", "spm_share"), [(100, 50), (60, 0)])
def test_cuts_equal_plain_cutting_and_can_be_undone(spark, rate, spm_share):
    rows = invented()
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string").repartition(3)
    found = fill_middle.restored(fill_middle.fill_in_middle(docs, 11, rate, spm_share)).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[5])
    assert sorted([tuple(r)[:6] for r in found], key=key) == sorted([plainly(i, t, 11, rate, spm_share) for i, t, _ in rows], key=key)
    assert sorted(r.text for r in found) == sorted(t or "" for _, t, _ in rows)


def test_an_empty_table_gives_no_rows(spark):
    assert fill_middle.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_digests_of_a_stored_table(spark, small_dir):
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    wanted = {}
    for r in read_table(spark, small_dir, "documents").collect():
        *head, output = plainly(r.doc_id, r.text, 7, 100, 50)
        wanted[r.doc_id] = (*head, digest(output), digest(r.text or ""))
    assert {r.doc_id: tuple(r) for r in queries.fill_in_middle_texts(spark, small_dir).collect()} == wanted
