"""From raw documents to the encoded texts of a training mix.

Toxic documents go, one document of each near-duplicate group stays, secrets
are blanked out, sources are brought to their target weights, and what remains
is encoded. Each stage reads what the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm import bpe, secret_scan, simhash, source_mix, toxicity
from eddy.llm.texts import table
from eddy.session import fresh_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]  # of documents, returned by all but the last stage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that a model trained on the labelled ones does not find toxic.

    Documents without text stay. Other columns than those of documents go.
    """
    labels = table(spark, sf_dir, "labels").select("doc_id", "toxic")
    scored = toxicity.with_toxicity(docs.select(COLUMNS), toxicity.train(docs, labels=labels))
    return scored.where(F.col("score") < toxicity.THRESHOLD).select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    Documents without words are one group.
    """
    groups = simhash.near_duplicate_groups(docs)
    kept = groups.where("doc_id = component_id").select("doc_id")
    return docs.select(COLUMNS).join(kept, "doc_id", "left_semi")


def blank_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret and ``n_chars`` counted again."""
    clean = secret_scan.redact_secrets(docs.select(COLUMNS))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix reads them: not at all, once or twice.

    Where the mix takes only some words of a document, its last copy ends
    after these. Documents without words are not part of any mix.
    """
    mix = source_mix.mix_sources(docs).where("taken > 0").select("doc_id", "size", "taken")
    left = F.col("taken") - F.col("size") * F.col("earlier")
    part = left < F.col("size")
    copies = F.sequence(F.lit(0), F.ceil(F.col("taken") / F.col("size")).cast("int") - 1)
    return (
        docs.select(COLUMNS)
        .join(mix, "doc_id")
        .withColumn("earlier", F.explode(copies))
        .withColumn("text", F.when(part, source_mix.first_words(F.col("text"), left)).otherwise(F.col("text")))
        .withColumn("n_chars", F.when(part, F.length("text").cast("long")).otherwise(F.col("n_chars")))
        .select(COLUMNS)
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix, with their count and digests of ids and decoded text."""
    return bpe.with_checked_ids(docs, bpe.default_vocabulary(), carry=["doc_id", "source"])


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", blank_secrets),
    ("source mix", mix_to_weights),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``, each over the written result of the last."""
    docs, folder = table(spark, sf_dir, "documents"), fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
