"""Bounded samples, and columns whose names clash with those that the operators add."""

from pyspark.sql import functions as F

import corpus_pipeline
from labelscope.llm import mixing, queries, simhash
from labelscope.llm.sampling import labelled_sample, under_limits, unused


def test_a_sample_holds_the_smallest_hashes_of_each_group(spark):
    rows = spark.range(5000).withColumn("group", F.when(F.col("id") < 30, "few").when(F.col("id") < 4000, "many"))
    at = F.xxhash64("id")
    found = {}
    for r in rows.where(under_limits(rows, at, F.col("group"), 100)).withColumn("at", at).collect():
        found.setdefault(r.group, set()).add(r.at)
    of = {g: sorted(r.at for r in rows.where(F.col("group") == g).select(at.alias("at")).collect()) for g in ("few", "many")}
    assert found == {"few": set(of["few"]), "many": set(of["many"][:100])}


def test_equal_rows_are_sampled_together(spark):
    rows = spark.range(5000).select(F.lit(1).alias("id"))
    assert rows.where(under_limits(rows, F.xxhash64("id"), F.lit(0), 10)).count() == 5000


def test_labelled_texts_with_a_clashing_column(spark):
    docs = spark.createDataFrame([(k, f"text {k % 50}", "x") for k in range(300)] + [(None, None, "x")], "doc_id long, text string, label string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(0, 400)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    found = labelled_sample(docs, labels, "toxic", 40)
    assert len(found) == len(set(found)) and 0 < len(found) <= 80
    assert labelled_sample(docs.limit(0), labels, "toxic", 40) == []


def test_clashing_columns_stay(spark):
    # Made-up documents: two copies, one without text, columns named as those added on the way.
    texts = ["one two three four five", "one two three four five", "seven eight nine ten", None]
    names = ["_id", "_at", "_kept", "_copies", "_copy", "_last", "_number"]
    docs = spark.createDataFrame([(k, t, *[k] * len(names)) for k, t in enumerate(texts)], "doc_id long, text string, " + ", ".join(f"{n} long" for n in names))
    kept = simhash.without_near_copies(docs)
    assert kept.columns == docs.columns and sorted(tuple(r) for r in kept.collect()) == sorted(tuple(r) for r in docs.where("doc_id != 1").collect())
    mix = mixing.mixed(docs, docs.select("text", F.lit("en").alias("domain")), {"en": 1.0})
    assert mix.columns == docs.columns and mix.count() == 4
    assert unused(docs.columns, "_AT") == "__AT"


def test_documents_without_words_are_used_once(spark):
    # Made-up documents: German is scarce, and some texts are empty.
    rows = [(k, "the house and the garden", "en") for k in range(30)] + [(40, "das haus und der garten", "de"), (50, "", "de"), (51, None, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    rates = mixing.mixing_rates(docs, docs.select("text", F.col("lang").alias("domain")), {"en": 0.5, "de": 0.5}, keep_all=True)
    assert {r.doc_id: r.copies for r in rates.collect() if r.words == 0} == {50: 1, 51: 1}


def test_the_pseudonym_key_is_never_a_known_one(spark):
    other = spark.newSession()
    assert queries.pseudonym_key(spark) == queries.pseudonym_key(spark) != queries.pseudonym_key(other)


def test_the_pipeline_returns_the_place_of_every_document_it_keeps(spark, small_dir):
    places = corpus_pipeline.run(spark, small_dir).collect()
    assert {"doc_id", "sequence_id", "offset", "length"} <= set(places[0].asDict())
    assert 0 < len({r.doc_id for r in places}) <= spark.read.parquet(f"{small_dir}/documents.parquet").count()
