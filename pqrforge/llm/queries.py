"""The corpus operators applied to the tables of a corpus folder.

Each function takes the session and the folder and covers the whole table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pqrforge.llm import (filter_audit, html_text, inner_product, licenses, mixing, neighbours, packing, private, quality, secrets,
                          sharding, simhash, vector_codes)
from pqrforge.llm.tables import read

#: A text counts as good from this score on.
GOOD_SCORE = 0.7


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of at most 1024 tokens."""
    return packing.pack(packing.token_pieces(read(spark, tables_dir, "documents")))


def group_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the group of near copies it is in."""
    return simhash.near_copies(read(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)


def extract_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each page, without what its site repeats."""
    return html_text.extract_text(read(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def find_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that documents name, with the passage that names them."""
    return licenses.scan_licenses(read(spark, tables_dir, "documents"))


def replace_private_data(spark: SparkSession, tables_dir: str, key: str = "corpus") -> DataFrame:
    """Each document with surrogates for its personal data.

    Whoever knows ``key`` can test guesses about the originals: set a secret one.
    """
    return private.replace_private(read(spark, tables_dir, "documents"), key)


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The places of credentials in each document, and counts and a checksum of the basic kinds."""
    found = secrets.secret_spans(read(spark, tables_dir, "documents"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["kind"].isin(*secrets.BASE_KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, secrets.BASE_KINDS), F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every hundredth vector, the ten nearest found by cross-polytope hashing."""
    vectors = read(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest(vectors, vectors.filter("vec_id % 100 = 0").withColumnRenamed("vec_id", "query_id"), k=10)


def largest_inner_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every fiftieth vector, the five with the largest inner product, exactly."""
    vectors = read(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return inner_product.largest_products(
        vectors, vectors.filter("vec_id % 50 = 0").withColumnRenamed("vec_id", "query_id"), k=5)


def held_out() -> Column:
    """A quarter of all documents, by their id, is never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of each document, learned from the labels of three quarters of them."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    network = quality.fit(docs, read(spark, tables_dir, "labels").filter(~held_out()))
    return quality.score_quality(docs, network).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    mixed = mixing.mix(read(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def audit_filter_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each filter removes in each language, in every order of the filters."""
    return filter_audit.audit_filters(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of each document in eight shards of nearly equal bytes."""
    return sharding.shard(read(spark, tables_dir, "documents"), shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def compress_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector's code of four bytes with its error, and a checksum of the codebooks."""
    coded, books = vector_codes.compress(read(spark, tables_dir, "embeddings"))
    digits = F.array_join(F.transform("code", lambda entry: F.lpad(F.lower(F.hex(entry)), 2, "0")), "")
    return vector_codes.group_errors(coded).select(
        "vec_id", digits.alias("code"), "error", "label_error",
        F.lit(hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()).alias("codebooks_sha256"))
