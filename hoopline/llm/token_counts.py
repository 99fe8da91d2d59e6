"""Token totals for every context limit, from an exact histogram of document lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopline.llm.byte_bpe import encoder
from hoopline.llm.texts import per_text
from hoopline.session import materialize

BLOCK = 1024  # lengths that one task adds up in order


def token_lengths(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """The number of tokens of every whole text: ``doc_id, n_tokens``.  A missing text has none."""
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def start():
        encode = encoder(shared.value)
        return lambda text: (len(encode(text or "")),)

    count = per_text(start, "n_tokens bigint")
    return documents.select("doc_id", count("text").alias("c")).select("doc_id", "c.n_tokens")


def context_limits(lengths: DataFrame) -> DataFrame:
    """What a limit on the context keeps, for every length that occurs.

    ``lengths`` has ``n_tokens``, a row per document; rows without it are
    left out.  Returns a row per distinct length ``context_limit``:
    ``n_docs`` of that length, ``n_docs_longer``, ``share_within`` (of the
    documents, those not longer; the length is that quantile),
    ``tokens_within`` (in those documents) and ``tokens_truncated`` (in all,
    each cut to the limit).  Between two lengths nothing but
    ``tokens_truncated`` changes, and that by ``n_docs_longer`` per token, so
    the rows answer every limit.  No rows come from an empty table.

    The sums run over blocks of lengths first, so no task holds all lengths.
    """
    histogram = materialize(lengths.where("n_tokens is not null").groupBy("n_tokens")
                            .agg(F.count(F.lit(1)).alias("n_docs"))
                            .withColumn("block", F.floor(F.col("n_tokens") / BLOCK)))
    longer = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = (histogram.groupBy("block")
              .agg(F.sum("n_docs").alias("d"), F.sum(F.col("n_docs") * F.col("n_tokens")).alias("t"))
              .select("block", F.coalesce(F.sum("d").over(longer), F.lit(0)).alias("docs_above"),
                      F.coalesce(F.sum("t").over(longer), F.lit(0)).alias("tokens_above")))
    total = histogram.agg(F.sum("n_docs").alias("all_docs"), F.sum(F.col("n_docs") * F.col("n_tokens")).alias("all_tokens"))
    within = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    docs = F.col("docs_above") + F.coalesce(F.sum("n_docs").over(within), F.lit(0))
    tokens = F.col("tokens_above") + F.coalesce(F.sum(F.col("n_docs") * F.col("n_tokens")).over(within), F.lit(0))
    return (histogram.join(blocks, "block").select("*", docs.alias("n_docs_longer"), tokens.alias("tokens_longer"))
            .join(F.broadcast(total))  # one row
            .select(F.col("n_tokens").alias("context_limit"), "n_docs", "n_docs_longer",
                    (1 - F.col("n_docs_longer") / F.col("all_docs")).alias("share_within"),
                    (F.col("all_tokens") - F.col("tokens_longer")).alias("tokens_within"),
                    (F.col("all_tokens") - F.col("tokens_longer") + F.col("n_docs_longer") * F.col("n_tokens"))
                    .alias("tokens_truncated")))
