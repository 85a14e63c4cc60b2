"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes the session, the previous stage's output and the input directory. All stages except
the last only filter rows, without modifying them. Null text is treated as an empty string
throughout, and every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.llm import jobs
from edgeloom.llm.bpe import token_count
from edgeloom.llm.exact_dedup import drop_exact_duplicates
from edgeloom.llm.jaccard_join import JaccardJoin
from edgeloom.llm.session import apply_corpus_defaults
from edgeloom.llm.toxicity import drop_toxic, fit_toxicity
from edgeloom.llm.workers import trigger_executor_gc
from edgeloom.plans.scratch import LoopState


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop every document it flags."""
    trigger_executor_gc(apply_corpus_defaults(spark))
    model = fit_toxicity(jobs.build_training_set(docs, sf_dir, "toxic"))
    return drop_toxic(docs, model, jobs.TOXICITY_THRESHOLD)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest id even if that row is repeated."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate group. Rows with no words or no id are kept."""
    trigger_executor_gc(apply_corpus_defaults(spark))
    return JaccardJoin().drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the tokens to match the target mix. A null source or language is its own group."""
    apply_corpus_defaults(spark)
    return jobs.TRAINING_MIXTURE.draw(jobs.select_mixture_columns(docs)).select(
        "document.*"
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as packed ``token_ids`` and flag whether they decode back to its text."""
    trigger_executor_gc(apply_corpus_defaults(spark))
    metadata_cols = ["doc_id", "lang", "source"]
    token_ids = F.col("tokens.ids")
    tokens = jobs.load_tokenizer(spark).round_trip("text").alias("tokens")
    return docs.select(*metadata_cols, "text", tokens).select(
        *metadata_cols,
        token_ids.alias("token_ids"),
        token_count(token_ids).alias("n_tokens"),
        F.expr("tokens.decoded = coalesce(text, '') AS round_trips"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("source_mixing", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result to the shared directory."""
    corpus = LoopState(jobs.read_table(spark, sf_dir, "documents"))
    for _, stage in STAGES:
        corpus.advance(stage(spark, corpus.rows, sf_dir))
    return corpus.rows
