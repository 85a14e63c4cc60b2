"""Test ML jobs for held-out accuracy, data leakage and robustness to bad input."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

from edgeloom.jobs import learning, structure
from tests import brute
from tests.awkward import HUB
from tests.support import connect_duckdb, query, rows_of


def pairwise_auc(positive_scores, negative_scores) -> float:
    differences = np.subtract.outer(positive_scores, negative_scores)
    return (differences > 0).mean() + (differences == 0).mean() / 2


def held_out(result, folder: str, labels_sql: str) -> list[tuple]:
    labels = dict(query(folder, labels_sql))
    rows = result.collect()
    assert all(row.held_out == (row[0] % 5 == 0) for row in rows)
    return [
        (row[2], labels[row[0]])
        for row in rows
        if row.held_out and labels[row[0]] is not None
    ]


def write_modified_copy(folder: str, target: Path, table: str, select_sql: str) -> str:
    with connect_duckdb(folder) as connection:
        for path in Path(folder).glob("*.parquet"):
            source_sql = select_sql if path.stem == table else f"FROM {path.stem}"
            connection.execute(f"COPY ({source_sql}) TO '{target / path.name}'")
    return str(target)


def split_edges_at_cutoff(folder: str) -> tuple[dict, dict]:
    ids, edges = brute.load_social_graph(
        folder, f"created_at < DATE '{learning.LINK_CUTOFF}'"
    )
    before = brute.neighbours(ids, [edge for edge in edges if edge[2]])
    after = brute.neighbours(ids, [edge for edge in edges if edge[2] is False])
    return before, {person: after[person] - before[person] for person in ids}


def test_segment_classification_meets_accuracy_threshold(spark, larger_sample):
    result = learning.node_classification(spark, larger_sample)
    pairs = held_out(result, larger_sample, "SELECT person_id, segment FROM persons")
    assert np.mean([predicted == actual for predicted, actual in pairs]) >= 0.7


def test_spam_classification_meets_auc_threshold(spark, larger_sample):
    result = learning.hetero_node_classification(spark, larger_sample)
    pairs = held_out(result, larger_sample, "SELECT post_id, spam FROM posts")
    spam, non_spam = (
        [score for score, label in pairs if label is is_spam]
        for is_spam in (True, False)
    )
    assert pairwise_auc(spam, non_spam) >= 0.82


def test_edge_strength_regression_meets_rmse_threshold(spark, larger_sample):
    result = learning.edge_strength_regression(spark, larger_sample)
    pairs = held_out(result, larger_sample, "SELECT edge_id, strength FROM knows")
    predicted, actual = np.array(pairs).T
    assert math.sqrt(np.mean((predicted - actual) ** 2)) <= 0.7 * actual.std()


@pytest.mark.parametrize(
    ("job", "table", "key", "label", "false_value", "valid"),
    [
        (
            learning.node_classification,
            "persons",
            "person_id",
            "segment",
            "9",
            "IN (-3, 1, 4)",
        ),
        (
            learning.hetero_node_classification,
            "posts",
            "post_id",
            "spam",
            "true",
            "BETWEEN 0 AND 1",
        ),
        (
            learning.edge_strength_regression,
            "knows",
            "edge_id",
            "strength",
            "1",
            "BETWEEN 0 AND 1",
        ),
    ],
)
def test_predictions_are_valid_and_ignore_held_out_labels(
    spark, awkward, tmp_path, job, table, key, label, false_value, valid
):
    select_sql = f"SELECT * REPLACE (if({key} % 5 = 0, {false_value}, {label}) AS {label}) FROM {table}"
    baseline_df = job(spark, awkward)
    relabelled_df = job(
        spark, write_modified_copy(awkward, tmp_path, table, select_sql)
    )
    assert baseline_df.filter(
        f"({baseline_df.columns[2]} {valid}) IS NOT TRUE"
    ).isEmpty()
    assert [row[2] for row in rows_of(relabelled_df)] == pytest.approx(
        [row[2] for row in rows_of(baseline_df)]
    )


def test_link_prediction_meets_hit_rate_threshold(spark, larger_sample):
    old_neighbours, new_neighbours = split_edges_at_cutoff(larger_sample)
    rows = learning.link_prediction(spark, larger_sample).collect()
    hits = {
        row.person_id
        for row in rows
        if row.candidate_id in new_neighbours[row.person_id]
    }
    assert len(hits) >= 0.4 * sum(
        bool(old_neighbours[person] and new_neighbours[person])
        for person in old_neighbours
    )


def test_link_prediction_ranks_ten_non_neighbours_per_connected_person(spark, folder):
    old_neighbours, _ = split_edges_at_cutoff(folder)
    predictions = defaultdict(list)
    for person, *entry in rows_of(learning.link_prediction(spark, folder)):
        predictions[person].append(entry)
    assert set(predictions) == {
        person for person in old_neighbours if old_neighbours[person]
    }
    for person, entries in predictions.items():
        ranks, candidates, scores = map(list, zip(*entries))
        assert ranks == list(range(1, 11))
        assert (
            len(
                set(candidates)
                & set(old_neighbours) - old_neighbours[person] - {person}
            )
            == 10
        )
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )


def test_link_prediction_ignores_edges_after_cutoff(spark, awkward, tmp_path):
    pre_cutoff_sql = f"FROM knows WHERE created_at < DATE '{learning.LINK_CUTOFF}'"
    pre_cutoff_df = learning.link_prediction(
        spark, write_modified_copy(awkward, tmp_path, "knows", pre_cutoff_sql)
    )
    assert rows_of(pre_cutoff_df) == rows_of(learning.link_prediction(spark, awkward))


def test_neighbours_have_closer_embeddings_than_non_neighbours(spark, larger_sample):
    adjacency = brute.neighbours(*brute.load_social_graph(larger_sample))
    rows = learning.node_embeddings(spark, larger_sample).collect()
    vectors = {row.person_id: np.array(row.embedding) for row in rows}
    rng = random.Random(1)
    connected_ids = sorted(person for person in adjacency if adjacency[person])
    positives = rng.sample(
        sorted((a, b) for a in connected_ids for b in adjacency[a]), 2000
    )
    negatives = [
        (a, b)
        for a, b in (rng.sample(connected_ids, 2) for _ in positives)
        if b not in adjacency[a]
    ]
    similarities = (
        [vectors[a] @ vectors[b] for a, b in pairs] for pairs in (positives, negatives)
    )
    assert pairwise_auc(*similarities) >= 0.8


def test_embeddings_have_unit_or_zero_norm(spark, awkward):
    adjacency = brute.neighbours(*brute.load_social_graph(awkward))
    rows = rows_of(learning.node_embeddings(spark, awkward))
    assert [row[:2] for row in rows] == sorted(
        (v, len(neighbours)) for v, neighbours in adjacency.items()
    )
    for _, degree, vector in rows:
        assert len(vector) == 16
        assert math.hypot(*vector) == pytest.approx(min(degree, 1))


@pytest.mark.parametrize(
    ("tables", "least_modularity"), [("larger_sample", 0.5), ("awkward", 0.1)]
)
def test_communities_are_dense_and_connected(spark, request, tables, least_modularity):
    folder = request.getfixturevalue(tables)
    ids, edges = brute.load_social_graph(folder)
    adjacency = brute.neighbours(ids, edges)
    components = brute.weak_components(ids, edges)
    rows = rows_of(structure.communities(spark, folder))
    members = defaultdict(set)
    assert [row[:2] for row in rows] == sorted(
        (v, len(neighbours)) for v, neighbours in adjacency.items()
    )
    for person, _, community in rows:
        members[community].add(person)
    total_degree = sum(map(len, adjacency.values()))
    modularity = 0
    for community, group in members.items():
        assert community == min(group)
        assert len({components[person] for person in group}) == 1
        modularity += (
            sum(len(adjacency[person] & group) for person in group) / total_degree
        )
        modularity -= (
            sum(len(adjacency[person]) for person in group) / total_degree
        ) ** 2
    assert modularity >= least_modularity


@pytest.mark.parametrize(
    ("tables", "most_cut"), [("larger_sample", 0.5), ("awkward", 0.875)]
)
def test_shards_are_balanced_with_low_edge_cut(spark, request, tables, most_cut):
    folder = request.getfixturevalue(tables)
    adjacency = brute.neighbours(*brute.load_social_graph(folder))
    rows = structure.balanced_partition(spark, folder).collect()
    shards = {row.person_id: row.shard for row in rows}
    sizes = Counter(shards.values())
    assert set(shards) == set(adjacency) and set(sizes) == set(range(8))
    assert max(sizes.values()) - min(sizes.values()) <= 1
    for person, degree, shard, remote_count in rows:
        assert degree == len(adjacency[person])
        assert remote_count == sum(
            shards[neighbour] != shard for neighbour in adjacency[person]
        )
    assert sum(row.remote_neighbours for row in rows) <= most_cut * sum(
        map(len, adjacency.values())
    )


def test_hub_account_has_highest_anomaly_score(spark, awkward):
    scores = dict(
        rows_of(learning.anomalous_vertices(spark, awkward), "person_id", "score")
    )
    assert set(scores) == set(brute.load_social_graph(awkward)[0])
    assert all(map(math.isfinite, scores.values()))
    assert max(scores, key=scores.get) == HUB


def test_cloned_account_is_among_top_anomalies(spark, larger_sample, tmp_path):
    adjacency = brute.neighbours(*brute.load_social_graph(larger_sample))
    clone_id, original_id = (
        min(p for p in adjacency if len(adjacency[p]) == degree) for degree in (0, 12)
    )
    # Add synthetic edges that give the clone the same neighbours as the original.
    cloned_edges_sql = f"""FROM knows UNION ALL BY NAME
        SELECT -unnest(range(1, 13)) AS edge_id, {clone_id} AS from_id,
               unnest({sorted(adjacency[original_id])}) AS to_id"""
    folder = write_modified_copy(larger_sample, tmp_path, "knows", cloned_edges_sql)
    top_anomalies = (
        learning.anomalous_vertices(spark, folder)
        .sort("score", ascending=False)
        .take(40)
    )
    assert (clone_id, "copied_ties") in [
        (row.person_id, row.reason) for row in top_anomalies
    ]
