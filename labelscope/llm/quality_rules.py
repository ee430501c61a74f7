"""Rule-based quality filter as a short-circuit cascade of SQL expressions.

Rules differ in what they cost and in how many texts they reject. Both are
measured on a bounded sample, and the rules are then tried in the order of
rejections per cost: a text that fails one is not put to the rest. The order
changes the work, never the verdict.
"""

from __future__ import annotations

from collections.abc import Callable
from time import perf_counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelscope.llm.sampling import under_limits
from labelscope.plans.tables import written

SPACE = "[\\x20\\x09-\\x0D]"
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
RUN = 8
MOST_COPIES = 2048


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def repeated_run_words(words: Column, run: int = RUN) -> Column:
    """How many words lie in a run of ``run`` words that the text holds twice or more."""

    def hashes(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(w) - run + 1), lambda k: F.xxhash64(F.slice(w, k, run)))

    def covered(h: Column) -> Column:
        return F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(_let(F.sort_array(F.transform(h, lambda x, k: F.struct(x.alias("h"), k.alias("k")))), twice))

    def twice(s: Column) -> Column:
        same = F.filter(s, lambda x, k: F.coalesce(F.get(s, k - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False)))
        start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))
        step = lambda a, k: F.struct((a["n"] + k + run - F.greatest(a["end"], k)).alias("n"), (k + run).alias("end"))
        return F.aggregate(F.sort_array(F.transform(same, lambda x: x["k"])), start, step, lambda a: a["n"])

    return F.when(F.size(words) < run, F.lit(0).cast("long")).otherwise(_let(_let(words, hashes), covered))


def measured(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, text, words, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words) for every row."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))
    rows = rows.withColumn("words", F.filter(F.split("text", SPACE + "+"), lambda w: w != ""))
    lines = F.filter(F.split("text", "\n"), lambda x: F.length(_without(x, SPACES)) > 0)
    return rows.select(
        "doc_id",
        "text",
        "words",
        F.size("words").cast("long").alias("n_words"),
        F.length(_without(F.col("text"), SPACES)).cast("long").alias("word_chars"),
        (F.length("text") - F.length(_without(F.col("text"), SYMBOLS))).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_run_words(F.col("words")).alias("n_repeat_words"),
    )


def rules() -> dict[str, Column]:
    """What rejects a text, over the columns of ``measured``."""
    n = F.col("n_words")
    letters = F.length(F.regexp_replace("text", r"[^\p{L}]", ""))
    capitals = F.length(F.regexp_replace("text", r"[^\p{Lu}]", ""))
    return {
        "many symbols": F.col("n_symbols") * 10 > n * 2,
        "words too short or long": (F.col("word_chars") < 2 * n) | (F.col("word_chars") > 15 * n),
        "repeated lines": F.col("n_dup_lines") * 10 > F.size(F.split("text", "\n")) * 5,
        "mostly capitals": capitals * 2 > letters,
        "few different words": F.size(F.array_distinct("words")) * 5 < n,
    }


def seconds_per_pass(sample: DataFrame, test: Column) -> float:
    """What one pass of a rule over the sample takes, without the job around it.

    The sample is judged once and then several times over in one job. What
    the second takes longer is the rule's alone: starting a job, planning it
    and reading the rows cost both the same. The copies grow until the rule
    outweighs all that.
    """

    def timed(copies: int) -> float:
        rows = sample.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(copies))))
        began = perf_counter()
        rows.agg(F.count_if(test)).first()
        return perf_counter() - began

    timed(1)  # compiles the rule
    once, copies = timed(1), 4
    while (took := timed(copies)) < 2 * once and copies < MOST_COPIES:
        copies *= 8
    return max(took - once, 1e-6) / (copies - 1)


def rule_order(sample: DataFrame, tests: dict[str, Column]) -> list[str]:
    """The rules by rejections per second on the sample, the best first; those that reject nothing come last."""
    rejected = sample.agg(*[F.count_if(t).alias(name) for name, t in tests.items()]).first().asDict()
    value = {name: n and n / seconds_per_pass(sample, tests[name]) for name, n in rejected.items()}
    return sorted(tests, key=lambda name: -value[name])


def drawn(docs: DataFrame, rows: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text) of about ``rows`` documents, chosen by a hash of their ids; of each id one row."""
    at = F.xxhash64(F.col(id_col).cast("string"))
    chosen = docs.where(under_limits(docs, at, F.lit(0), rows))
    return chosen.groupBy(id_col).agg(F.first(text_col).alias(text_col))


def filtered(docs: DataFrame, sample_rows: int = 1000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept) for every row.

    A text fails at once if it has under 20 words or if over 30 % of its
    words lie in repeated runs; the cascade judges the others. Null and empty
    texts have no words and fail. Repeated rows each return a row.
    """
    tests = rules()
    sample = written(measured(drawn(docs, sample_rows, id_col, text_col), id_col, text_col), "rule-sample")
    cascade = F.lit(True)
    for name in reversed(rule_order(sample, tests)):
        cascade = F.when(tests[name], F.lit(False)).otherwise(cascade)
    rows = measured(docs, id_col, text_col)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rows = rows.withColumn("base_failed", failed)
    kept = F.when(F.col("base_failed"), F.lit(False)).otherwise(cascade)
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"))
