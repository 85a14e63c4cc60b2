"""Jobs that run the corpus operators with production settings on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic)
and ``pages`` (page_id, url, html). Jobs that can be expressed in plain SQL are followed by a
reference query, which the tests use to validate their output.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.llm.bpe import Codec, Tokenizer, token_count
from edgeloom.llm.classifier import LinearModel, TrainingSet
from edgeloom.llm.exact_dedup import StreamingDeduplicator
from edgeloom.llm.jaccard_join import JaccardJoin
from edgeloom.llm.licenses import LicenseScanner
from edgeloom.llm.mixing import (
    MarginalTarget,
    MixtureSampler,
    topic_by_keywords,
    word_count,
)
from edgeloom.llm.pii import PiiDetector, redact
from edgeloom.llm.pii_candidates import PII_KINDS
from edgeloom.llm.pii_examples import generate_synthetic_examples
from edgeloom.llm.quality import fit_quality
from edgeloom.llm.session import apply_corpus_defaults
from edgeloom.llm.toxicity import fit_toxicity
from edgeloom.llm.warc import WarcWriter, index_payloads, read_warc
from edgeloom.plans.scratch import new_scratch_path
from edgeloom.sources.tables import FolderTables

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Sample half of the tokens, weighting sources equally and upweighting rarer languages and topics.
TRAINING_MIXTURE = MixtureSampler(
    [
        MarginalTarget("topic", exponent=0.9),
        MarginalTarget("lang", {"en": 0.55, "de": 0.16, "fr": 0.16, "es": 0.11}),
        MarginalTarget("source", exponent=0),
    ],
    budget=0.5,
)

# Documents have no topic column, so the topic is derived from these keywords.
TOPIC_KEYWORDS = {
    "legal": ["licen", "copyright", "rights reserved"],
    "technical": [" = ", "://", "();"],
    "contact": ["@", "phone", "address"],
}

_HELD_OUT_FILTER = "crc32(CAST(doc_id AS STRING)) % 5 = 0"


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag the 20% held out from training."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_toxicity(build_training_set(documents, data_dir, "toxic"))
    return _build_score_report(documents, model, TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality and flag the 20% held out from training."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_quality(build_training_set(documents, data_dir, "quality"))
    return _build_score_report(documents, model, QUALITY_THRESHOLD)


def exact_copies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flag the row to keep per exact-duplicate group. Reusing ``out_dir`` ingests only new files."""
    state_dir = out_dir or new_scratch_path(spark, "exact-copies")
    deduplicator = StreamingDeduplicator(
        spark, f"{data_dir}/documents.parquet", state_dir
    ).catch_up()
    return deduplicator.verdicts().withColumnsRenamed(
        {"id": "doc_id", "digest": "text_sha256"}
    )


_LOWERED_SQL = """
WITH RECURSIVE lowered AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                             'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents)"""

EXACT_COPIES_SQL = f"""{_LOWERED_SQL}
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC) = 1 AS kept, sha256(text) AS text_sha256
FROM lowered WINDOW copies AS (PARTITION BY text)
"""


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, read them back, and return a per-page payload index."""
    archive_dir = (
        f"{out_dir}/archives" if out_dir else new_scratch_path(spark, "archives")
    )
    WarcWriter().write(read_table(spark, data_dir, "pages"), archive_dir)
    index_df = index_payloads(read_warc(spark, archive_dir))
    return index_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest
    FROM pages),
marked AS (
    SELECT *, min(page_id) OVER (PARTITION BY payload_digest) AS first_id,
           payload_bytes >= 100 AND page_id > first_id AS revisits
    FROM payloads)
SELECT page_id, payload_bytes, payload_digest, if(revisits, 'revisit', 'response') AS record_type,
       if(revisits, first_id, NULL) AS refers_to
FROM marked
"""


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each text; return token counts and digests of the ids and decoded bytes."""
    documents = read_table(spark, data_dir, "documents")
    tokens = load_tokenizer(spark, tokenizer_dir).round_trip("text").alias("tokens")
    return documents.select("doc_id", tokens).select(
        "doc_id",
        token_count(F.col("tokens.ids")).alias("n_tokens"),
        F.sha2("tokens.ids", 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated training-mixture probability and whether it was sampled."""
    metadata_df = select_mixture_columns(read_table(spark, data_dir, "documents")).drop(
        "document"
    )
    sampling_df = TRAINING_MIXTURE.decide(metadata_df)
    return sampling_df.selectExpr(
        *metadata_df.columns, "rate AS probability", "copies > 0 AS kept"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity >= 0.8 on 5-word shingles."""
    components_df = JaccardJoin().components(read_table(spark, data_dir, "documents"))
    return components_df.withColumnRenamed("id", "doc_id")


NEAR_COPIES_SQL = rf"""{_LOWERED_SQL},
worded AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM lowered),
shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(words[i:i + 4], ' ')
                                    FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM worded WHERE len(words) > 0),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM (shingles JOIN sizes USING (doc_id)) a
    JOIN (shingles JOIN sizes USING (doc_id)) b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 80 * (a.n_shingles + b.n_shingles - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, links.other FROM reached JOIN links ON one = reached.other)
SELECT doc_id, n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each text. Counts cover canonical forms only; ``spans`` lists every match."""
    documents = read_table(spark, data_dir, "documents")
    spans = F.col("found")
    detector = PiiDetector.fit(generate_synthetic_examples(spark))
    canonical_spans = F.filter(spans, lambda span: span["is_base"])

    def count_spans(kind: str) -> Column:
        return F.size(
            F.filter(canonical_spans, lambda span: span["kind"] == kind)
        ).cast("bigint")

    def format_spans(span_array: Column) -> Column:
        formatted = F.transform(
            span_array, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return documents.select(
        "doc_id", "text", detector.spans("text").alias("found")
    ).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in PII_KINDS),
        F.sha2(format_spans(canonical_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
        F.sha2(redact("text", spans), 256).alias("redacted_sha256"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best licence match with its evidence, plus all detected licences."""
    documents = read_table(spark, data_dir, "documents")
    matches_df = documents.select(
        "doc_id", LicenseScanner(spark).matches("text").alias("found")
    )
    best_match_exprs = (
        f"get(found, 0).{name} AS {name}"
        for name in ("license", "terms", "dice", "passage")
    )
    return matches_df.selectExpr(
        "doc_id",
        *best_match_exprs,
        "array_join(sort_array(found.license), ',') AS licenses",
    )


ALL_JOBS = (
    toxicity_scores,
    quality_scores,
    exact_copies,
    archived_pages,
    token_round_trip,
    source_mixture,
    near_copies,
    personal_data,
    license_findings,
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Apply the corpus defaults to the Spark session and read an input table."""
    return FolderTables(apply_corpus_defaults(spark), data_dir).read(table_name)


def build_training_set(
    documents: DataFrame, data_dir: str, label_column: str
) -> TrainingSet:
    """Build a training set from the documents and their labels, excluding the 20% holdout."""
    labels_df = read_table(documents.sparkSession, data_dir, "labels")
    return TrainingSet(
        documents, labels_df.filter(f"NOT {_HELD_OUT_FILTER}"), label_column
    )


def load_tokenizer(spark: SparkSession, tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the multilingual tokenizer from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    vocab_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Tokenizer(spark, Codec.from_rank_file(Path(vocab_dir) / RANK_FILE))


def select_mixture_columns(documents: DataFrame) -> DataFrame:
    """Select the columns used for mixture sampling, plus the full row as a ``document`` struct."""
    return documents.select(
        "doc_id",
        "source",
        "lang",
        topic_by_keywords("text", TOPIC_KEYWORDS).alias("topic"),
        word_count("text").alias("n_tokens"),
        F.struct("*").alias("document"),
    )


def _build_score_report(
    documents: DataFrame, model: LinearModel, threshold: float
) -> DataFrame:
    score = model.score(documents.sparkSession, "text").alias("score")
    scored_df = documents.select(
        "doc_id", F.expr(f"{_HELD_OUT_FILTER} AS held_out"), score
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
