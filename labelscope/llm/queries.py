"""The text operators applied to the tables of a data folder.

Each function takes (spark, folder), reads ``<folder>/<table>.parquet`` whole
and returns one result table with production parameters.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelscope.llm import fill_middle, mixing, packing, pieces, pseudonyms, quality_model, quality_rules, repeated_passages, simhash, token_counts, toxicity, vector_search
from labelscope.llm.sampling import fold
from labelscope.llm.tokens import vocabulary_path
from labelscope.sources.files import read_table

PSEUDONYM_KEY = "labelscope.pseudonym.key"
# The share of all words each language should have in a training mix.
LANGUAGE_SHARES = {"en": 0.55, "de": 0.16, "fr": 0.16, "es": 0.13}


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is, by a model that has not seen the held-out fifth of the labels."""
    docs = read_table(spark, folder, "documents")
    known = read_table(spark, folder, "labels").where(fold("doc_id", 5) != 0)
    scores = toxicity.with_scores(docs.select("doc_id", "text"), toxicity.train_toxicity(docs, known), "score")
    return scores.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in passages of 35 words found elsewhere, and a digest of the rest."""
    rows = repeated_passages.without_repeats(read_table(spark, folder, "documents"))
    return rows.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text"), 256).alias("kept_sha256"))


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules, and the counts behind it."""
    return quality_rules.filtered(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token sequences of at most 2,048, with each piece's place."""
    return packing.packed(read_table(spark, folder, "documents"), vocabulary_path())


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The bytes and tokens of every document."""
    return token_counts.token_counts(read_table(spark, folder, "documents"), vocabulary_path())


def language_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often to use every document so that languages reach their shares of all words."""
    docs = read_table(spark, folder, "documents")
    return mixing.mixing_rates(docs, labelled_languages(spark, folder), LANGUAGE_SHARES)


def labelled_languages(spark: SparkSession, folder: str) -> DataFrame:
    """(text, domain): documents with a stated language, to learn it from."""
    return read_table(spark, folder, "documents").select("text", F.col("lang").alias("domain"))


def pseudonym_key(spark: SparkSession) -> str:
    """The secret key of the session's ``labelscope.pseudonym.key``, or a random one kept there until the session ends.

    Set it to link equal values across sessions.
    """
    if not spark.conf.get(PSEUDONYM_KEY, None):
        spark.conf.set(PSEUDONYM_KEY, secrets.token_hex(32))
    return spark.conf.get(PSEUDONYM_KEY)


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with personal data replaced by format-preserving pseudonyms."""
    return pseudonyms.pseudonymised(read_table(spark, folder, "documents"), pseudonym_key(spark))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies of every document, by SimHash fingerprints at most 2 bits apart."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), shingle=3, max_bits=2)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = read_table(spark, folder, "embeddings")
    return vector_search.nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0), 20)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How good every document is, by a model that has not seen the held-out quarter of the labels."""
    docs = read_table(spark, folder, "documents")
    known = read_table(spark, folder, "labels").where(fold("doc_id", 4) != 2)
    scores = quality_model.quality_scores(docs, quality_model.train_quality(docs, known))
    return scores.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def fill_in_middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut and reordered for fill-in-the-middle training, with digests of it and of the text rebuilt from it."""
    rows = fill_middle.restored(fill_middle.fill_in_middle(read_table(spark, folder, "documents")))
    digests = [F.sha2(F.col(c), 256).alias(f"{name}_sha256") for c, name in (("output", "output"), ("text", "restored"))]
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)


def piece_ids_and_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How many SentencePiece ids every document has, with digests of the ids and of the text they stand for."""
    model = vocabulary_path(name="piece_bpe_32k.model")
    rows = pieces.decoded(pieces.encoded(read_table(spark, folder, "documents"), model), model)
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    digests = [F.sha2(listed, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256")]
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), *digests)
