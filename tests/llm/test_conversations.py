"""Conversation repair against a plain search over all edits."""

import hashlib
import re
from functools import lru_cache

import numpy as np
import pytest

from labelscope.llm import conversations


def cheapest(rows):
    """(cost, letters, turns) of the cheapest edits, the first in alphabetical order, by trying all of them."""
    after = {"": "u", "s": "u", "u": "a", "a": "u"}
    names = {"u": "user", "a": "assistant"}

    @lru_cache(None)
    def best(k, state, inserted):
        found = []
        if k == len(rows) and state in ("", "a"):
            found.append((0, "", ()))
        if inserted < 3:
            c, e, t = best(k, after[state], inserted + 1)
            found.append((c + 3, "I" + e, ((names[after[state]], ""), *t)))
        if k < len(rows):
            role, text, fault = rows[k]
            c, e, t = best(k + 1, state, 0)
            found.append((c + 4, "D" + e, t))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                if role[:1] == after[state] or (role[:1] == "s" and state == ""):
                    c, e, t = best(k + 1, role[:1], 0)
                    found.append((c + extra, "K" + e, ((role, text), *t)))
                c, e, t = best(k + 1, after[state], 0)
                found.append((c + 3 + extra, "R" + e, ((names[after[state]], text), *t)))
        return min(found, key=lambda x: x[:2]) if found else (10**6, "", ())

    return best(0, "", 0)


def plainly(turns):
    turns = sorted(((t, r or "", x or "") for t, r, x in turns), key=lambda x: (x[0] is not None, x[0] or 0, x[1], x[2]))
    rows, seen = [], set()
    for _, role, text in turns:
        last = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last[-1] not in ".!?" else "sound"
        seen.add((role, text))
        rows.append((role, text, fault))
    numbers = [t for t, _, _ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, letters, kept = cheapest(tuple(rows))
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in kept).encode()).hexdigest()
    return gaps, *(sum(r[2] == f for r in rows) for f in ("blank", "duplicate", "truncated")), illegal, cost, letters, digest


def invented(n=250, seed=2):
    """Made-up turns, many of them blank, repeated, cut off or spoken by an unknown role; one conversation is long."""
    rng = np.random.default_rng(seed)
    roles, texts = ["system", "user", "assistant", "user", "assistant", "tool", "User", None], ["Yes.", "no", "Why?", " \n", "", "Go! \t", None, "é.."]
    rows = []
    for c in range(n):
        length = 150 if c == 9 else int(rng.integers(1, 12))
        for k in range(length):
            role = str(rng.choice(["user", "assistant"])) if rng.random() < 0.6 else roles[int(rng.integers(len(roles)))]
            text = f"Turn {rng.integers(200)}{rng.choice(['.', '', '?'])}" if rng.random() < 0.7 else texts[int(rng.integers(len(texts)))]
            turn = None if rng.random() < 0.05 else int(k + 2 * (rng.random() < 0.1))
            rows += [(None if c == 5 else c, turn, role, text, "x")] * (2 if rng.random() < 0.1 else 1)
    return rows


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_repairs_equal_a_plain_search(spark, coalesce):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, coalesce)
    try:
        turns = spark.createDataFrame(invented(), "conv_id long, turn int, role string, text string, part string")
        found = conversations.summaries(*conversations.repairs(turns), spark.createDataFrame([(3,), (999,)], "conv_id long")).collect()
    finally:
        spark.conf.unset(setting)
    grouped = {}
    for c, *turn, _ in invented():
        grouped.setdefault(c, []).append(turn)
    wanted = {c: plainly(t) for c, t in grouped.items()} | {999: (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())}
    assert {r[0]: tuple(r)[1:] for r in found} == wanted


def test_an_empty_table_gives_no_repairs(spark):
    pieces, rows = conversations.repairs(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))
    assert (pieces.count(), rows.count(), conversations.summaries(pieces, rows).count()) == (0, 0, 0)
