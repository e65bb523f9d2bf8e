"""Turn raw documents into packed training sequences, stage by stage.

Low-quality texts and near copies go, credentials are blacked out, the sources
are mixed to their weights, and what remains is packed.  Each stage is written
before the next one starts, so a run can go on from the last finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pqrforge.llm import mixing, packing, quality, secrets, simhash
from pqrforge.llm.queries import GOOD_SCORE, held_out
from pqrforge.llm.tables import read, stored


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``_key`` that is never null and tells texts with one id apart."""
    return docs.withColumn("_key", F.xxhash64("doc_id", "text"))


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = read(spark, tables_dir, "labels").filter(~held_out())
    network = quality.fit(read(spark, tables_dir, "documents"), labels)
    scored = quality.score_quality(docs, network)
    return scored.filter(F.col("score") >= GOOD_SCORE).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    rows = keyed(docs)
    groups = simhash.near_copies(rows.select(F.col("_key").alias("doc_id"), "text"), shingle_words=4, max_bits=4)
    kept = groups.select(F.col("doc_id").alias("_key"), "component_id").join(rows.select("_key", "doc_id").distinct(), "_key") \
        .groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_key")).alias("first")).select("first._key")
    return rows.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).select(*docs.columns)


def black_out_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    return secrets.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or drop documents so that each source has its share of the words."""
    rows = keyed(docs)
    copies = mixing.mix(rows.withColumn("doc_id", F.col("_key"))).filter("copies > 0") \
        .select(F.col("doc_id").alias("_key"), F.expr("sequence(1, copies)").alias("_copy"))
    return rows.join(copies, "_key").withColumn("_copy", F.explode("_copy")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the texts' tokens into training sequences; each piece carries its token ids."""
    return packing.pack(packing.token_pieces(docs, with_ids=True))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-copy removal", keep_one_of_near_copies),
    ("secret scan", black_out_secrets),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed pieces."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
