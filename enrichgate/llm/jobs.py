"""Corpus jobs over a folder of tables: each applies one operator with its usual settings to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichgate.llm import (
    bpe, collocations, decontaminate, language_model, merkle, near_duplicates, packing, quality, repeats, secrets, shards, topk,
)
from enrichgate.sources.tables import read_table


def tokenizer_content(name: str = "byte_bpe_50k.json") -> str:
    """Content of a tokenizer file, given by its path or its name in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def held_out(doc_id: Column) -> Column:
    """The quarter of all documents whose labels no model sees."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode it again: token counts and digests of the ids and of the decoded text."""
    content = tokenizer_content()
    tokens = bpe.encode(read_table(spark, folder, "documents"), content)
    return bpe.decode(tokens, content).select(
        "doc_id",
        F.floor(F.octet_length("token_ids") / 4).alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector among all others."""
    vectors = topk.integer_vectors(read_table(spark, folder, "embeddings"))
    return topk.top_inner_products(vectors.where("id % 50 = 0"), vectors, 5)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of near duplicates and the number of documents it is linked to."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much more likely each document is under the documents labelled good than under all documents."""
    texts = read_table(spark, folder, "documents").select("doc_id", "text")
    good = read_table(spark, folder, "labels").groupBy("doc_id").agg(F.min((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("is_target"))
    return language_model.score(texts, good.where("is_target").select("doc_id"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the fixed patterns' spans, and all spans."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(secrets.BASE_KINDS))
    return secrets.find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id", *map(count, secrets.BASE_KINDS),
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"), count("named"),
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a uniform shuffle into eight shards whose row counts differ by one at most."""
    raw = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(raw) + 1).cast("long").alias("size"), F.crc32(raw).alias("text_crc32"), F.lit("rows").alias("law")
    )
    return shards.shuffle_into_shards(rows, 8).withColumn("grown_shard", F.lit(None).cast("int"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark questions, also with other numbers, names or units."""
    return decontaminate.leaked_questions(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def quality_model(spark: SparkSession, folder: str):
    """Weights learnt from the quality labels that aren't held out."""
    labels = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    return quality.train(read_table(spark, folder, "documents"), labels.select("doc_id", F.col("quality").alias("label")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, and whether it is good enough to keep."""
    scored = quality.score(read_table(spark, folder, "documents"), quality_model(spark, folder))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= quality.GOOD).cast("int").alias("predicted")
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages that start earlier in the corpus are removed."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return repeats.remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def sealed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A Merkle manifest of all documents, one tree for each language, and a trial of it: where the CRC-32 of the id
    is divisible by 7, one more character is claimed, and only those rows must fail their proof."""
    docs = read_table(spark, folder, "documents")
    altered = F.col("n_chars").isNotNull() & (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0)

    def leaf(n_chars: Column) -> Column:
        return merkle.record_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    leaves = docs.select("doc_id", "lang", leaf(F.col("n_chars")).alias("leaf"), F.when(altered, leaf(F.col("n_chars") + 1)).alias("altered"))
    return merkle.manifest(leaves, "leaf", "lang", "doc_id").select(
        "doc_id", "leaf", "subroot", "root", F.sha2(merkle.siblings(F.col("witness")).cast("binary"), 256).alias("proof_sha256"),
        merkle.folded(F.coalesce("altered", "leaf"), F.col("witness")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return collocations.phrases(read_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of a document in training sequences of 4,096 tokens, with a checksum of its tokens."""
    pieces = packing.pack(read_table(spark, folder, "documents"), tokenizer_content("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", F.floor(F.octet_length("token_ids") / 4).alias("length"), F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset",
    )
