"""The text operators against plain Python over small texts and tables."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from labelscope.llm import mixing, packing, pseudonyms, quality_rules, repeated_passages, simhash, token_counts, vector_search
from labelscope.llm.tokens import vocabulary_path
from labelscope.sources.files import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, words long, id string"


def invented(n=60, seed=1):
    """Made-up documents with shared passages, copies, odd spacing, nulls and repeated rows."""
    rng = np.random.default_rng(seed)
    words = ["ba", "né", "ko", "tri", "x|", "#", "Lu", "mop", "to.", "aa"]
    prose = lambda k: " ".join(rng.choice(words, k))
    shared, rows = [prose(60), prose(37)], []
    for k in range(n):
        text = prose(int(rng.integers(0, 90)))
        if k % 3 == 0:
            text = f"{text} \t{shared[k % 2]}\n{prose(20)}"
        if k % 7 == 0:
            text = "\n".join(["to to to to " * 12, "same line", "same line", text])
        rows.append((k, text, "en", k, "x"))
    return [*rows, rows[3], (100, rows[4][1], None, None, None), (None, None, None, None, None), (101, "", "en", 1, ""), (102, " \n ", "en", 1, "")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(invented(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def real(spark, mid_dir):
    return read_table(spark, mid_dir, "documents")


def without_repeats(rows, window):
    texts = [(i, WORD.findall(t or "")) for i, t in rows]
    seen = Counter(tuple(w[k : k + window]) for _, w in texts for k in range(len(w) - window + 1))
    out = []
    for i, w in texts:
        gone = {k + j for k in range(len(w) - window + 1) if seen[tuple(w[k : k + window])] > 1 for j in range(window)}
        out.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return Counter(out)


@pytest.mark.parametrize("window", [9, 35])
def test_repeated_passages_go_to_the_word(docs, window):
    found = Counter(tuple(r) for r in repeated_passages.without_repeats(docs, window).collect())
    assert found == without_repeats([(r.doc_id, r.text) for r in docs.collect()], window)


def test_repeated_passages_of_whole_documents(real):
    found = Counter((r.doc_id, r.n_words, r.n_removed, hashlib.sha256(r.text.encode()).hexdigest()) for r in repeated_passages.without_repeats(real).collect())
    expected = without_repeats([(r.doc_id, r.text) for r in real.collect()], 35)
    assert found == Counter((i, n, gone, hashlib.sha256(t.encode()).hexdigest()) for i, n, gone, t in expected)


def rule_counts(text):
    words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
    runs = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
    twice = {k + j for k in range(len(words) - 7) if runs[tuple(words[k : k + 8])] > 1 for j in range(8)}
    failed = len(words) < 20 or 100 * len(twice) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(twice), failed


@pytest.mark.parametrize("table", ["docs", "real"])
def test_quality_rule_counts(table, request):
    rows = request.getfixturevalue(table)
    found = quality_rules.filtered(rows).collect()
    assert Counter(tuple(r)[:7] for r in found) == Counter((r.doc_id, *rule_counts(r.text)) for r in rows.collect())
    assert not any(r.kept and r.base_failed for r in found)


def test_quality_rules_do_not_depend_on_their_order(docs, monkeypatch):
    verdicts = []
    for order in (sorted(quality_rules.rules()), sorted(quality_rules.rules(), reverse=True)):
        monkeypatch.setattr(quality_rules, "rule_order", lambda sample, tests, order=order: order)
        verdicts.append(Counter((r.doc_id, r.kept) for r in quality_rules.filtered(docs).collect()))
    assert verdicts[0] == verdicts[1]


def test_quality_rules_keep_good_texts(real, spark, mid_dir):
    labels = read_table(spark, mid_dir, "labels")
    rows = quality_rules.filtered(real).join(labels, "doc_id").where("NOT base_failed").collect()
    good = [r.kept for r in rows if r.quality == 1]
    assert np.mean(good) > 0.99


def fingerprint(text):
    words = [w.decode() for w in re.findall(rb"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or "").encode())]
    runs = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def classes(marks, radius):
    """The smallest id each row can reach, by comparing all pairs."""
    top = {m: m for _, m in marks}

    def find(x):
        while top[x] != x:
            x = top[x]
        return x

    held = sorted(top)
    for a in held:
        for b in held:
            if a < b and (a ^ b).bit_count() <= radius:
                top[find(a)] = find(b)
    least = defaultdict(list)
    for i, m in marks:
        least[find(m)] += [i] if i is not None else []
    return Counter((i, f"{m:016x}", min(least[find(m)])) for i, m in marks)


@pytest.mark.parametrize("table", ["docs", "real"])
def test_near_duplicate_classes(table, request):
    rows = request.getfixturevalue(table)
    found = Counter(tuple(r) for r in simhash.near_duplicates(rows).collect())
    assert found == classes([(r.doc_id, fingerprint(r.text)) for r in rows.collect()], 2)


def test_unlike_texts_that_share_an_id_are_no_copies(spark):
    # Made-up texts; the second row of each text is a copy.
    texts = ["one two three four", "red green blue grey", "north east south west"]
    rows = [(i, t) for i in (7, None) for t in texts[:2]] + [(None, texts[2])] * 2 + [(7, texts[0])]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect()), key=str) == [(7, texts[0]), (7, texts[1]), (None, texts[2])]


@pytest.mark.parametrize("tile", [4, 4096])
def test_links_in_shards_join_what_all_pairs_join(spark, tile):
    rng = np.random.default_rng(5)
    codes, code = set(), 12345
    for _ in range(300):
        code ^= (1 << int(rng.integers(64))) ^ (1 << int(rng.integers(64)))
        codes |= {code} if rng.random() < 0.9 else {int(rng.integers(2**63))}
    frame = spark.createDataFrame([(c - (1 << 64) if c >> 63 else c,) for c in codes], "code long")
    links = simhash.near_links(frame, 2, tile).collect()
    assert all(((r.a ^ r.b) & (2**64 - 1)).bit_count() <= 2 for r in links)
    top = {c: c for c in codes}

    def find(x):
        while top[x] != x:
            x = top[x]
        return x

    for r in links:
        top[find(r.a & (2**64 - 1))] = find(r.b & (2**64 - 1))
    expected = classes([(c, c) for c in codes], 2)
    groups = defaultdict(set)
    for c in codes:
        groups[find(c)].add(c)
    assert {min(g) for g in groups.values()} == {least for _, _, least in expected}


def test_chunked_token_ids_equal_those_of_the_whole_text():
    from tokenizers import Tokenizer

    path = vocabulary_path()
    whole = Tokenizer.from_file(path)
    odd = "né 12 don't  \n\n x<|endoftext|>  <|endoftext|> y\t日本語 " * 30 + "z" * 500 + "  word" * 100
    for text in ("", "a", odd, "z" * 700, " " * 900):
        expected = whole.encode(text, add_special_tokens=False).ids
        for chunk, overlap in ((50, 7), (333, 40), (10**6, 400)):
            assert [int(k) for part in token_counts.long_token_ids(text, path, chunk, overlap) for k in part] == expected


def test_token_ids_around_a_million_spaces():
    from tokenizers import Tokenizer

    path = vocabulary_path()
    text = "one two" + " " * 1_000_001 + "three four"
    found = [int(k) for part in token_counts.long_token_ids(text, path) for k in part]
    assert found == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_token_counts(docs):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(vocabulary_path())
    found = token_counts.token_counts(docs, vocabulary_path(), limit=50).collect()
    size = lambda t: (len((t or "").encode()), len(whole.encode(t or "", add_special_tokens=False).ids))
    expected = [(r.doc_id, *size(r.text)) for r in docs.collect()]
    assert Counter(map(tuple, found)) == Counter((*x, x[2] > 50) for x in expected)


@pytest.mark.parametrize("size", [1, 64, 2048])
def test_packing_is_gapless_and_tight(docs, size):
    from tokenizers import Tokenizer

    rows = packing.packed(docs, vocabulary_path(), size).collect()
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for held in sequences.values():
        assert [o for o, _ in sorted(held)] == [sum(n for _, n in sorted(held)[:k]) for k in range(len(held))]
        assert sum(n for _, n in held) <= size
    assert len(sequences) <= -(-sum(r.length for r in rows) // size) * 1.05 + 1
    whole = Tokenizer.from_file(vocabulary_path())
    expected = Counter()
    for d in docs.collect():
        ids = [*whole.encode(d.text or "", add_special_tokens=False).ids, 0]
        first = len(ids) % size or size
        for piece, at in enumerate([0, *range(first, len(ids), size)]):
            part = np.array(ids[at : first if at == 0 else at + size], "<u4")
            expected[d.doc_id, piece, at, len(part), zlib.crc32(part.tobytes())] += 1
    assert Counter(tuple(r)[:5] for r in rows) == expected


def test_mixing_reaches_its_targets(real):
    labelled = real.selectExpr("text", "lang AS domain")
    targets = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}
    rows = mixing.mixing_rates(real, labelled, targets).collect()
    sums = sum(np.array(r.posterior) * r.words * r.rate for r in rows)
    assert np.allclose(sums / sums.sum(), [targets[d] for d in sorted(targets)], atol=2e-3)
    assert all(r.rate >= 0 and abs(r.copies - r.rate) < 1 for r in rows)
    truth = {r.doc_id: r.lang for r in real.collect()}
    assert np.mean([sorted(targets)[int(np.argmax(r.posterior))] == truth[r.doc_id] for r in rows if r.words > 20]) > 0.97
    used = mixing.mixed(real, labelled, targets)
    assert used.columns == real.columns and used.count() == sum(r.copies for r in rows)


@pytest.mark.parametrize("targets", [{"en": 0.55, "de": 0.16, "fr": 0.16, "es": 0.13}, {"en": 0.5, "de": 0.3, "fr": 0.2}])
def test_mixing_can_keep_every_document(real, targets):
    rows = mixing.mixing_rates(real, real.selectExpr("text", "lang AS domain"), targets, keep_all=True).collect()
    assert min(r.rate for r in rows) >= 1 and min(r.copies for r in rows) >= 1
    names = ["de", "en", "es", "fr"]
    before, after = (sum(np.array(r.posterior) * r.words * k(r) for r in rows) for k in (lambda r: 1, lambda r: r.rate))
    aimed = [names.index(d) for d in targets]
    assert np.allclose(after[aimed] / after[aimed].sum(), list(targets.values()), atol=1e-6)
    assert all(after[k] < 1.1 * before[k] for k in range(4) if k not in aimed)


def test_pipeline_keeps_languages_without_a_share(real, monkeypatch):
    monkeypatch.setattr(corpus_pipeline.queries, "LANGUAGE_SHARES", {"en": 0.6, "de": 0.2, "fr": 0.2})
    used = corpus_pipeline.mix_languages(real.sparkSession, real, "")
    assert used.select("doc_id").distinct().count() == real.select("doc_id").distinct().count()


def test_mixing_keeps_odd_rows(docs, spark):
    rows = mixing.mixing_rates(docs, docs.selectExpr("text", "lang AS domain"), {"en": 1.0}).collect()
    assert len(rows) == docs.count() and all(r.copies == 1 for r in rows)
    assert mixing.mixed(docs, docs.selectExpr("text", "lang AS domain"), {"en": 1.0}).count() == docs.count()


def test_pseudonyms_keep_format_and_links(spark):
    # All values here are made up for the test.
    texts = [
        "call +1 (275) 555-5927 or a.b@c.example.com 4539578763621486 10.0.0.1.",
        "again 4539578763621486, 4539-5787-6362-1486 and +1 (275) 555-5927 on 1987-02-28",
        "left alone: 4539578763621487 999.1.1.1 1987-02-31 v1.2.3 12-34",
        'token = "40d78a45c418324758e099eb7cb89bc0f5fa9f62"',
        None,
        "",
    ]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    a, b, c, d, e, f = (r.text for r in pseudonyms.pseudonymised(frame, "key").orderBy("doc_id").collect())
    assert (c, e, f) == (texts[2], None, "")
    shape = lambda t: re.sub(r"\d", "9", t)
    assert shape(b) == shape(texts[1]) and len(d) == len(texts[3])
    for private in ("555-5927", "a.b@", "4539578763621486", "10.0.0.1", "1987-02-28", "4539-5787", "40d78a"):
        assert private not in a + b + d
    card = re.search(r"\d{16}", a)[0]
    assert card in b and re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}", a)[0] in b
    assert sum(sum(divmod(int(x) * (1 + k % 2), 10)) for k, x in enumerate(reversed(card))) % 10 == 0


def test_phone_numbers_in_every_form(spark):
    # All numbers here are made up for the test.
    same = ["+14155550123", "415-555-0123", "415.555.0123", "(415) 555-0123", "+1 (415) 555-0123", "1-415-555-0123", "+1.415.555.0123", "2.(415) 555-0123"]
    other = ["+493012345678", "+49 30 12345678", "+33 6 12 34 56 78", "+44 (0)20 7946 0958", "+49 1234 5678 9012 3456 7890", "+1 23 45"]
    kept = ["10.415.555.0123", "2415-555-0123", "415-555-01234", "+12345 points", "978-0-306-40615-7"]
    frame = spark.createDataFrame([(k, f"call {x}.") for k, x in enumerate(same + other + kept)], "doc_id long, text string")
    found = [r.text[5:-1] for r in pseudonyms.pseudonymised(frame, "key").orderBy("doc_id").collect()]
    shape = lambda t: re.sub(r"\d", "9", t)
    assert [shape(x) for x in found] == [shape(x) for x in same + other + kept]
    assert len({re.sub(r"\D", "", x)[-10:] for x in found[: len(same)]}) == 1
    assert not set(found[: len(same + other)]) & set(same + other)
    assert found[len(same + other) :] == kept


def test_numbers_with_checks_and_dates_in_every_notation(spark):
    # All values here are made up for the test, or published examples.
    replaced = ["123-45-6789", "DE89370400440532013000", "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "NO9386011117947", "2001:db8::8a2e:370:7334", "fe80:0:0:0:1:2:3:4"]
    dates = ["1987-02-28", "28/02/1987", "02/28/1987", "28.02.1987", "Feb 28, 1987", "February 28, 1987", "28 Feb 1987", "28 February 1987"]
    kept = ["000-45-6789", "DE89370400440532013001", "face::add", "12:34:56", "31/02/1987", "1.28.02.1987", "ABCD 1234 5678", "99/99/1999"]
    frame = spark.createDataFrame([(k, f"on {x}, then") for k, x in enumerate(replaced + dates + kept)], "doc_id long, text string")
    found = [r.text[3:-6] for r in pseudonyms.pseudonymised(frame, "key").orderBy("doc_id").collect()]
    shape = lambda t: re.sub(r"[0-9a-f]", "9", t)
    assert [shape(x) for x in found[: len(replaced)]] == [shape(x) for x in replaced]
    assert not set(found) & set(replaced + dates) and found[len(replaced + dates) :] == kept
    for x in found[1:5]:
        x = x.replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in x[4:] + x[:4])) % 97 == 1
    assert found[1] == found[2].replace(" ", "")
    forms = ["%Y-%m-%d", "%d/%m/%Y", "%m/%d/%Y", "%d.%m.%Y", "%b %d, %Y", "%B %d, %Y", "%d %b %Y", "%d %B %Y"]
    assert len({datetime.strptime(x, form) for x, form in zip(found[len(replaced) :], forms)}) == 1


def test_pseudonyms_never_collide(spark):
    from pyspark.sql import functions as F

    new = pseudonyms.permuted(F.col("id"), F.lit(17), F.lit(43), "key", "test")
    assert sorted(r[0] for r in spark.range(17 * 43).select(new).collect()) == list(range(17 * 43))


def test_nearest_vectors_recall_and_scores(spark, small_dir):
    vectors = read_table(spark, small_dir, "embeddings")
    x = {r.vec_id: np.array(r.embedding, float) for r in vectors.collect()}
    found = defaultdict(list)
    for r in vector_search.nearest(vectors, vectors.where("vec_id % 20 = 0"), 20).orderBy("query_id", "rank").collect():
        assert abs(r.score - x[r.query_id] @ x[r.vec_id]) < 1e-12
        found[r.query_id].append(r.vec_id)
    hits = []
    for q, near in found.items():
        best = sorted((-(x[q] @ v), i) for i, v in x.items() if i != q)[:20]
        hits.append(len({i for _, i in best} & set(near)) / 20)
    assert len(found) == sum(i % 20 == 0 for i in x) and np.mean(hits) >= 0.9


def test_nearest_vectors_leave_out_unusable_rows(spark):
    nan = float("nan")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.5]), (1, [1.0, 0.5]), (2, [1.0, 0.5]), (3, None), (4, [0.0, 0.0]), (5, [nan, 1.0]), (6, [None, 1.0]), (None, [1.0, 1.0]), (7, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert [tuple(r) for r in vector_search.nearest(table, table.where("vec_id = 0"), 5).collect()] == [(0, 1, 1, 1.0), (0, 2, 2, 1.0)]
    assert vector_search.nearest(table.limit(0), table.limit(0), 5).count() == 0


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    path = vocabulary_path()
    assert not repeated_passages.without_repeats(none).count()
    assert not quality_rules.filtered(none).count()
    assert not packing.packed(none, path).count()
    assert not token_counts.token_counts(none, path).count()
    assert not mixing.mixed(none, none.selectExpr("text", "lang AS domain"), {"en": 1.0}).count()
    assert not pseudonyms.pseudonymised(none, "key").count()
    assert not simhash.near_duplicates(none).count()




def test_long_words_that_powers_of_a_base_confuse_differ():
    import pyarrow as pa

    from labelscope.llm.words import split_words, word_hashes

    # The Thue-Morse word and its mirror image have equal polynomial hashes modulo 2^64.
    one = "".join("ab"[k.bit_count() % 2] for k in range(4096))
    words = [w[:n] for n in (1024, 2048, 4096) for w in (one, one.translate({97: 98, 98: 97}))]
    assert len(set(word_hashes(split_words(pa.array([" ".join(words)]))).tolist())) == 6


@pytest.mark.parametrize("unit", ["我们今天去公园，然后回家。", "Сегодня мы идём в парк. ", "a 'sé ，'s<|endoftext|>。<|endoftext|>b "])
def test_long_wide_texts_are_encoded_about_once(unit, monkeypatch):
    rng = np.random.default_rng(8)
    text = "".join(unit[: int(n)] for n in rng.integers(1, len(unit) + 1, 60_000))
    seen, encode = [], token_counts.token_ids
    monkeypatch.setattr(token_counts, "token_ids", lambda part, path: seen.append(len(part)) or encode(part, path))
    parts = list(token_counts.long_token_ids(text, vocabulary_path(), chunk=50_000))
    assert np.concatenate(parts).tolist() == encode(text, vocabulary_path()).tolist()
    assert sum(seen) < 1.5 * len(text)


def test_rules_are_ordered_by_rejections_per_cost(spark):
    # Made-up texts: both rules reject the same ones, but one of them sorts every word to do so.
    texts = [(i, " ".join(f"w{(i * 7 + k) % 997}" for k in range(2000)) + "!" * (i % 2)) for i in range(200)]
    sample = quality_rules.written(quality_rules.measured(spark.createDataFrame(texts, "doc_id long, text string")), "sample")
    cheap = F.endswith(F.col("text"), F.lit("!"))
    dear = (F.length(F.array_join(F.array_sort(F.transform("words", lambda w: F.sha2(w, 256))), "")) > 0) & cheap
    tests = {"never": F.col("n_words") < 0, "dear": dear, "cheap": cheap}
    assert quality_rules.rule_order(sample, tests) == ["cheap", "dear", "never"]


def test_rule_samples_are_bounded_however_often_an_id_repeats(spark):
    ids = [None] * 500 + [7] * 500 + list(range(1000, 3000))
    docs = spark.createDataFrame([(i, "text") for i in ids], "doc_id long, text string")
    found = [r.doc_id for r in quality_rules.drawn(docs, 100).collect()]
    assert len(found) == len(set(found)) and 80 <= len(found) <= 101
