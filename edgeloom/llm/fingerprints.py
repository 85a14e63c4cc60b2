"""Document fingerprinting with spot signatures, using only DataFrame operations.

A signature is a common word (the anchor) plus the chain of content words that follows it. Anchors
are frequent in prose and rare in menus and advertisements, so signatures capture a document's main
content rather than its boilerplate (Theobald et al., "SpotSigs", 2008). Signature sets are
partitioned by size; only sets in the same or adjacent partitions can meet the similarity threshold.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.llm.columns import column, let, sanitise_text
from edgeloom.llm.linking import (
    JaccardThreshold,
    merge_similar_components,
    group_equal_sets,
    sort_items_by_frequency,
    build_prefix_postings,
)
from edgeloom.plans.combine import aggregate
from edgeloom.plans.scratch import materialize, materialize_and_clean_up

# Articles, demonstratives and forms of "to be" in English, German, French and Spanish.
ANCHORS = frozenset("""
    a an the this that is are was were be been
    der die das den dem des ein eine ist sind
    le la les un une du est sont
    el los las una del es
    """.split())

# Additional function words in the same languages. Chains skip both these and the anchors.
STOP_WORDS = frozenset("""
    and or of to in on at by for from with as it not
    und oder von zu mit auf für im als sich nicht
    et ou de en que qui pour par dans avec sur pas au
    y o se por con para no su al lo
    """.split())


@dataclass(frozen=True)
class SpotSigs:
    """Matches sets of ``chain_length``-word signatures at a Jaccard ``similarity`` threshold."""

    similarity: float = 0.8
    chain_length: int = 3
    anchors: frozenset[str] = ANCHORS
    stop_words: frozenset[str] = STOP_WORDS

    def signatures(self, text: Column | str) -> Column:
        """Return the full text's sorted, distinct signature hashes, ignoring case and punctuation.

        The start of the text also counts as an anchor. If there is no other spot signature (e.g. in
        an unsupported language), fall back to word shingles. Text that is null or has no words
        yields no signatures.
        """
        # The leading space produces an empty first token, which marks the start of the text.
        padded_text = F.concat(F.lit(" "), F.lower(sanitise_text(text)))
        words = F.split(padded_text, r"[^\p{L}\p{N}\p{M}]+")
        return F.sort_array(F.array_distinct(let(words, self._signatures)))

    def length_partition(self, size: Column) -> Column:
        """Map a set size to a partition index that differs by at most 1 for sets that can match."""
        return F.floor(F.log(size + 1) / (1e-6 - log(self.similarity))).cast("int")

    def near_duplicates(
        self, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return ``id``, ``n_signatures`` and ``class_id`` (the connected component's smallest id).

        Texts without signatures never match. For duplicate ids, the row with the most signatures
        is used. Rows with a null id are excluded.
        """
        doc_id = column(id_column)
        signatures = self.signatures(text_column)
        sets_df = documents.filter(doc_id.isNotNull()).select(
            doc_id.alias("id"), signatures.alias("items")
        )
        return materialize_and_clean_up(
            documents.sparkSession, lambda: self._classes(materialize(sets_df))
        )

    def _signatures(self, words: Column) -> Column:
        def build_fallback_shingles() -> Column:
            return let(
                F.array_remove(words, ""),
                lambda tokens: F.transform(
                    tokens,
                    lambda _, i: F.xxhash64(F.slice(tokens, i + 1, self.chain_length)),
                ),
            )

        return let(
            self._spots(words),
            lambda signatures: F.when(F.size(signatures) > 1, signatures).otherwise(
                F.concat(signatures, build_fallback_shingles())
            ),
        )

    def _spots(self, words: Column) -> Column:
        skip_words = sorted({"", *self.anchors, *self.stop_words})
        skip_positions = F.transform(
            words, lambda word, i: F.when(word.isin(skip_words), i)
        )

        def build_signature(
            content_words: Column, position: Column, num_skipped: Column
        ) -> Column:
            anchor = words[position]
            start = position - num_skipped
            has_chain = anchor.isin("", *sorted(self.anchors)) & (
                start < F.size(content_words)
            )
            chain = F.slice(content_words, start + 1, self.chain_length)
            return F.when(has_chain, F.xxhash64(anchor, chain))

        return let(
            F.filter(words, lambda word: ~word.isin(skip_words)),
            lambda content_words: F.array_compact(
                F.transform(
                    F.array_compact(skip_positions),
                    lambda pos, i: build_signature(content_words, pos, i),
                )
            ),
        )

    def _classes(self, df: DataFrame) -> DataFrame:
        threshold = JaccardThreshold.of(self.similarity)
        items = F.col("items")
        df = df.withColumns({"size": F.size(items), "digest": fingerprint(items)})
        deduped_df = aggregate(df, "id", best="max(struct(size, digest))").select(
            "id", "best.*"
        )
        members_df = materialize(group_equal_sets(deduped_df))
        representatives_df = members_df.filter("id = component AND size > 0")
        sets_df = df.join(representatives_df, ["id", "digest"], "semi").dropDuplicates(
            ["id", "digest"]
        )
        ordered_df = materialize(
            sort_items_by_frequency(
                materialize(sets_df.select("id", "items")), threshold
            )
        )
        # Replicate each set into the next partition so that adjacent partitions share a join key.
        base_partition = self.length_partition(F.col("size"))
        postings_df = (
            build_prefix_postings(ordered_df, threshold)
            .withColumn(
                "partition", F.explode(F.array(base_partition, base_partition + 1))
            )
            .withColumn("key", F.xxhash64("key", "partition"))
            .drop("partition")
        )
        components_df = merge_similar_components(
            members_df.drop("digest"),
            postings_df,
            partial(_compute_overlaps, ordered_df),
            threshold,
        )
        return components_df.selectExpr(
            "id", "bigint(size) AS n_signatures", "component AS class_id"
        )


def fingerprint(signatures: Column) -> Column:
    """Return a hex-encoded SHA-256 digest that identifies a sorted set of signatures."""
    return F.sha2(F.array_join(signatures.cast("array<string>"), ","), 256)


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two signature sets, or 1 if both are empty."""
    total_size = F.size(left) + F.size(right)
    return let(
        F.size(F.array_intersect(left, right)),
        lambda overlap: F.when(
            total_size > 0, overlap / (total_size - overlap)
        ).otherwise(1.0),
    )


def _compute_overlaps(ordered: DataFrame, pairs: DataFrame) -> DataFrame:
    sets_df = ordered.select("id", "shared.item")
    return (
        pairs.selectExpr("*", "a.id AS a_id", "b.id AS b_id")
        .join(sets_df.toDF("a_id", "a_items"), "a_id")
        .join(sets_df.toDF("b_id", "b_items"), "b_id")
        .selectExpr("a", "b", "size(array_intersect(a_items, b_items)) AS overlap")
    )
