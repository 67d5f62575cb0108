"""Prepare a corpus for training: filter it, remove repeats and benchmark text, and encode it.

Each stage works on all documents that the stage before it kept. Its result is
written to the session's shared folder and read back, so that a lost executor
costs no more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.llm import queries
from siteledger.llm.decontamination import benchmark_matches
from siteledger.llm.quality import classify
from siteledger.llm.repeats import stored
from siteledger.llm.sentencepiece_codec import decode, encode
from siteledger.llm.simhash import near_duplicates
from siteledger.llm.substring_dedup import remove_repeated_passages


def packed(docs: DataFrame, *more: Column) -> DataFrame:
    """``doc_id``, ``text``, and all other columns in one, so that columns an operator adds cannot clash with them."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("__none"), *rest).alias("__rest"), *more)


def own_columns(docs: DataFrame) -> list[Column]:
    """The columns of ``docs``, in their order, from its packed form."""
    return [F.col(c) if c in ("doc_id", "text") else F.col(f"__rest.`{c}`").alias(c) for c in docs.columns]


def unpacked(frame: DataFrame, docs: DataFrame) -> DataFrame:
    return frame.select(*own_columns(docs))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    return unpacked(classify(packed(docs), queries.quality_model(spark, docs, sf_dir)).filter("predicted = 1"), docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that are near duplicates, keep the one with the smallest id.

    If several rows have that id, or no row has one, the first row in the files stays.
    """
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_metadata.file_path", "_metadata.row_index").alias("__row")
    groups = near_duplicates(packed(docs, place), doc_id="__row", shingle=3, max_bits=3)
    return unpacked(groups.filter("__row <=> component_id"), docs)


def remove_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages that an earlier document has, and leave the rest of each text as it was.

    A document goes if nothing of it is left. ``n_chars``, where there is one, counts the new text.
    """
    kept = remove_repeated_passages(packed(docs), width=50, layout=True).filter("n_removed = 0 or n_removed < n_words")
    cut = F.col("n_removed") > 0
    rows = unpacked(kept.withColumn("text", F.when(cut, F.col("kept_text")).otherwise(F.col("text"))), docs)
    return rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else rows


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that contain ten words in a row of a benchmark item."""
    return unpacked(benchmark_matches(packed(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet")).filter("not contaminated"), docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's SentencePiece ids, their number, and whether they decode to the same text.

    The new columns are ``ids``, ``n_tokens`` and ``reversible``, with an underscore added as long as the name is taken.
    """
    model = queries.tokenizer_file("piece_bpe_32k.model")
    rows = decode(encode(packed(docs), model), model)
    taken, names = {c.casefold() for c in docs.columns}, []
    for name in ("ids", "n_tokens", "reversible"):
        while name in taken:
            name += "_"
        names.append(name)
    new = (F.col("ids"), F.size("ids"), F.col("decoded") == F.coalesce("text", F.lit("")))
    return rows.select(*own_columns(docs), *(c.alias(name) for c, name in zip(new, names)))


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", remove_passages),
    ("benchmark text", remove_benchmark_text),
    ("token ids", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus")
    return docs
