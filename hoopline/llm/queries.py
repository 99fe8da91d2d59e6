"""The corpus jobs over a folder of Parquet tables, with production settings.

Each takes the session and the folder and returns one row per document unless
it says otherwise.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.llm import (
    byte_bpe,
    decontamination,
    exact_dedup,
    hard_negatives,
    katz,
    language_id,
    multiset_hash,
    ranked_search,
    secret_scan,
    simhash,
    token_counts,
    toxicity,
)
from hoopline.llm.texts import in_blocks, in_fold, per_text, read_documents


def default_ranks() -> dict[bytes, int]:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def _hex_digest(column: str) -> Column:
    return F.sha2(F.coalesce(column, F.lit("")), 256)


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents contain passages of the benchmark table, and how many of their words."""
    benchmark = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    found = decontamination.contamination(read_documents(spark, source_dir), benchmark)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials found in each document."""
    return secret_scan.find_secrets(read_documents(spark, source_dir)).select(
        "doc_id", "n_assign", "n_access", "n_hex", _hex_digest("base_spans").alias("base_sha256"), "spans")


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token ids of each document and the text decoded from them, both as digests."""
    ranks = spark.sparkContext.broadcast(default_ranks())

    def start():
        encode = byte_bpe.encoder(ranks.value)
        tokens = {rank: token for token, rank in ranks.value.items()}
        names = {rank: str(rank) for rank in tokens}

        def digests(text: str | None) -> tuple[int, str, str]:
            ids, listed, decoded = encode(text or ""), hashlib.sha256(), hashlib.sha256()
            for i, block in enumerate(in_blocks(map(names.__getitem__, ids), 8192)):
                listed.update(((" " if i else "") + " ".join(block)).encode())
            for part in byte_bpe.decode_stream(ids, tokens):
                decoded.update(part.encode())
            return len(ids), listed.hexdigest(), decoded.hexdigest()

        return digests

    encode = per_text(start, "n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    return read_documents(spark, source_dir).select("doc_id", encode("text").alias("e")).select("doc_id", "e.*")


def token_count_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each context limit would keep of the documents: a row per distinct document length."""
    return token_counts.context_limits(token_counts.token_lengths(read_documents(spark, source_dir), default_ranks()))


def edit_likeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of each document before and after an edit, and how alike they are.

    The edit replaces the last third with the start of the next document in
    descending order of ids.
    """
    def own(text: str | None) -> tuple[bytes]:
        return (multiset_hash.as_bytes(multiset_hash.of_text(text or "")),)

    def compare(values: tuple[bytes, bytes, bytes]) -> tuple[bytes, float, float]:
        changed = multiset_hash.of_text(values[0].decode("utf-8", "replace"))
        before, following = map(multiset_hash.from_bytes, values[1:])
        return (multiset_hash.as_bytes(changed), multiset_hash.likeness(before, changed),
                multiset_hash.likeness(before, following))

    fingerprint = per_text(lambda: own, "value binary")
    likeness = per_text(lambda: compare, "changed binary, near_edited double, near_next double")
    documents = read_documents(spark, source_dir).select("doc_id", "text", fingerprint("text")["value"].alias("own"))
    size = F.length("text")
    third = F.floor(size / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - third), F.substring("next_text", F.lit(1), third))
    pairs = multiset_hash.with_next(documents, "own").select(
        "doc_id", size.cast("bigint").alias("n_chars"), edited.alias("edited"), "own", "next_own")
    return pairs.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), F.lower(F.hex("own")).alias("fingerprint"),
        likeness(F.array(F.encode("edited", "UTF-8"), "own", "next_own")).alias("c")).select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", F.lower(F.hex("c.changed")).alias("edited_fingerprint"),
        "c.near_edited", "c.near_next")


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: fingerprints of three-word shingles linked at up to two bits."""
    found = simhash.near_duplicates(read_documents(spark, source_dir), shingle=3, radius=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of each document, learnt from two thirds of those that name one."""
    documents = read_documents(spark, source_dir)
    held_out = in_fold("doc_id", 3, 1)
    found = language_id.identify(documents, language_id.fit(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def toxicity_model(documents: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel | None:
    """Learns from the labelled documents outside the held-out third."""
    learnt = ~in_fold("doc_id", 3, 1)
    return toxicity.fit(documents.where(learnt), labels.where(learnt))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """How toxic each document is, and which ones to reject."""
    documents = read_documents(spark, source_dir)
    model = toxicity_model(documents, spark.read.parquet(f"{source_dir}/labels.parquet"))
    return (documents.select("doc_id", in_fold("doc_id", 3, 1).alias("held_out"), toxicity.toxicity(model).alias("score"))
            .withColumn("predicted", (F.col("score") >= toxicity.REJECT).cast("int")))


def document_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """The log probability of each document under a language model of six sevenths of them."""
    return katz.score(read_documents(spark, source_dir), in_fold("doc_id", 7, 2))


def document_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents are equal but for white space, and which one of them stays."""
    found = exact_dedup.find_copies(spark, f"{source_dir.rstrip('/')}/documents.parquet")
    return found.withColumnRenamed("digest", "text_sha256")


def benchmark_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, word for word."""
    return ranked_search.ranked(read_documents(spark, source_dir), spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def mined_negatives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding.  A seventh of the labels is shifted by one, as wrong labels would be."""
    rows = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    shifted = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(rows.withColumn("label", shifted), F.col("vec_id") % 50 == 0)
