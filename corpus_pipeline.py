"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and returns those it
keeps, with the same columns; the last returns their places in sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelscope.llm import mixing, packing, pseudonyms, queries, simhash, toxicity
from labelscope.llm.sampling import unused
from labelscope.llm.tokens import vocabulary_path
from labelscope.plans.tables import written
from labelscope.sources.files import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose toxicity score is under 0.5. The model learns from the folder's labelled documents.

    Null and empty texts hold nothing toxic and stay.
    """
    model = toxicity.train_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    score = unused(docs.columns, "_toxicity")
    return toxicity.with_scores(docs, model, score).where(F.col(score) < 0.5).drop(score)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return simhash.without_near_copies(docs, shingle=3, max_bits=2)


def pseudonymise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts and keep every document; null texts stay null."""
    named = pseudonyms.pseudonymised(docs, queries.pseudonym_key(spark))
    return named.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents until the languages with a share have it among themselves; every document stays."""
    return mixing.mixed(docs, docs.select("text", F.col("lang").alias("domain")), queries.LANGUAGE_SHARES, keep_all=True)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the documents into sequences of at most 2,048 tokens; null and empty texts are one end token."""
    return packing.packed(docs, vocabulary_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("personal data", pseudonymise),
    ("mixing", mix_languages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table, writing each result before the next stage reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), f"stage-{name.replace(' ', '-')}")
    return docs
