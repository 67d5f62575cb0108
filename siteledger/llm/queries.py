"""The text operators applied to the tables of a data folder.

Each function reads whole tables, runs one operator and returns a short digest
of its results for every document: counts, and hashes of the texts or ids that
the operator returned.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.llm import personal_data, quality, whitening
from siteledger.llm.decontamination import benchmark_matches
from siteledger.llm.sentencepiece_codec import decode, encode
from siteledger.llm.sharding import assign_shards
from siteledger.llm.simhash import near_duplicates
from siteledger.llm.substring_dedup import remove_repeated_passages
from siteledger.llm.suffix_dedup import remove_repeated_bytes
from siteledger.llm.token_counts import count_tokens

SHARDS = 8
TOKEN_LIMIT = 512


def texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")


def tokenizer_file(name: str) -> str:
    """A tokenizer's path in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """The fifth of the documents that no classifier learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document with a SentencePiece model and decode it again."""
    model = tokenizer_file("piece_bpe_32k.model")
    rows = decode(encode(texts(spark, sf_dir), model).drop("text"), model)
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def quality_model(spark: SparkSession, docs: DataFrame, sf_dir: str) -> quality.RuleModel:
    """The rule ensemble learnt from the labels that are not held out."""
    return quality.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet").filter(~held_out()))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for quality; 1 is predicted from 0.3 on."""
    docs = texts(spark, sf_dir)
    return (quality.classify(docs, quality_model(spark, docs, sf_dir))
            .select("doc_id", held_out().alias("held_out"), "score", "predicted"))


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count every document's tokens, and mark those over the limit of a context."""
    docs = texts(spark, sf_dir).withColumn("n_bytes", F.octet_length(F.coalesce("text", F.lit(""))).cast("long"))
    return (count_tokens(docs, tokenizer_file("byte_bpe_50k.json"))
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deal all documents out to shards of equally many rows."""
    text = F.coalesce("text", F.lit(""))
    docs = texts(spark, sf_dir).select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return (assign_shards(docs, "doc_id", SHARDS, ties=["size", "text_crc32"])
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Give every document its SimHash fingerprint and group of near duplicates."""
    return near_duplicates(texts(spark, sf_dir), shingle=3, max_bits=3).select("doc_id", "fingerprint", "component_id")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages of 50 words that an earlier document has."""
    return (remove_repeated_passages(texts(spark, sf_dir), width=50)
            .select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")))


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove strings of 50 bytes that an earlier document has."""
    return (remove_repeated_bytes(texts(spark, sf_dir), width=50)
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256")))


def benchmark_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the documents that contain ten words in a row of a benchmark item."""
    return (benchmark_matches(texts(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"), width=10)
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding's coordinates on the 16 main components, scaled to variance 1."""
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding")
    model = whitening.fit(rows, components=16)
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return (whitening.whiten(rows, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("at")).alias("explained"), F.lit(model.identity_error).alias("identity_error")))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every document has personal data: counts of what the patterns find, and all spans."""
    docs = texts(spark, sf_dir)
    rows = personal_data.find_personal_data(docs, personal_data.fit(docs)).select("doc_id", "found")
    base = F.filter("found", lambda s: s.pattern)

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return rows.select("doc_id", *map(count, personal_data.KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
