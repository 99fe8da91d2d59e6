"""Turns a table of documents into token ids for training, in five stages.

Toxic documents are left out, one document of each group of near duplicates
is kept, documents with benchmark passages are left out, credentials are
blotted out, and what remains is encoded.  Every stage reads the table that
the one before it wrote, so a lost executor repeats one stage at most.

Documents may lack an id or repeat one.  Columns beyond ``doc_id`` and
``text`` are carried along to the last stage, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopline.llm import byte_bpe, decontamination, queries, secret_scan, simhash, toxicity
from hoopline.llm.texts import read_documents
from hoopline.session import fresh_path


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leaves out the documents that the toxicity model rejects."""
    model = queries.toxicity_model(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    return docs.where(toxicity.toxicity(model) < toxicity.REJECT)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates.

    A document is known by its id and a hash of its text, so those without an
    id (which come after all others) and different texts under one id are
    told apart.  The list of kept documents is written first: then its size
    is known, and texts are moved only if it is too large for a broadcast.
    """
    name = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text_hash"))
    found = simhash.near_duplicates(docs.select(name.alias("doc_id"), "text"), shingle=3, radius=2)
    path = fresh_path(spark, "kept-documents")
    (found.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
     .groupBy("doc_id.doc_id", "doc_id.text_hash").agg(F.count(F.lit(1)).alias("copies")).write.parquet(path))

    def listed(rule: str) -> DataFrame:
        kept = spark.read.parquet(path).where(rule).toDF("_id", "_hash", "_copies")
        same = docs["doc_id"].eqNullSafe(kept["_id"]) & (F.xxhash64(docs["text"]) == kept["_hash"])
        return docs.join(kept, same, "left_semi")

    return listed("copies = 1").union(listed("copies > 1").dropDuplicates(["doc_id", "text"]))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leaves out the documents that share a passage with the benchmark."""
    return decontamination.without_contaminated(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def blot_out_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replaces the credentials in each text."""
    return docs.withColumn("text", secret_scan.redacted("text"))


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The token ids of each document: ``doc_id, ids, n_tokens``."""
    return byte_bpe.encode_documents(docs, queries.default_ranks()).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("secrets", blot_out_secrets),
    ("token ids", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applies the stages to the documents of a folder, each written before the next begins."""
    docs = read_documents(spark, source_dir)
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
