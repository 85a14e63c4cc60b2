"""Salted many-to-many joins that spread hot keys across tasks.

Adaptive query execution splits a join by input size, but a key with a moderate number of rows on
both sides can still produce a huge output. These joins are split by output size instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from edgeloom.plans.parallel import choose_task_count
from edgeloom.plans.scratch import materialize

MATCHES_PER_TILE = 250_000


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    key_stats: DataFrame,
    total_matches: float,
    all_keys: bool = False,
) -> DataFrame:
    """Join on ``key``, salting a hot key's left rows and replicating its right rows per salt.

    ``key_stats`` has one row per key to join, with its output row count in ``matches``. These
    counts sum to ``total_matches``. Any other columns are added to the result.

    With ``all_keys``, ``key_stats`` neither filters keys nor adds columns, and must also have each
    key's input row count in ``rows``. Only hot keys are then looked up, which avoids one shuffle
    per side as long as Spark can broadcast them.
    """
    key_stats = key_stats.selectExpr(
        "*", f"ceil(matches / {MATCHES_PER_TILE}) AS tiles"
    )
    if all_keys:
        # A hot key with no matches gets no salts (tiles = 0), so it is dropped before the shuffle.
        hot_keys = key_stats.filter(f"greatest(matches, rows) > {MATCHES_PER_TILE}")
        hot_keys = materialize(hot_keys.select(key, "tiles"))
        left, right = (
            df.join(hot_keys, key, "left").fillna(1, "tiles").filter("tiles > 0")
            for df in (left, right)
        )
    else:
        key_stats = key_stats.filter("tiles > 0").drop("matches")
        left, right = left.join(key_stats, key), right.join(
            key_stats.select(key, "tiles"), key
        )
    salted = left.selectExpr("*", "pmod(xxhash64(*), tiles) AS tile")
    replicated = right.selectExpr("*", "explode(sequence(0, tiles - 1)) AS tile")
    task_count = choose_task_count(left.sparkSession, int(total_matches))
    salted, replicated = (
        df.drop("tiles").repartition(task_count, key, "tile")
        for df in (salted, replicated)
    )
    return salted.join(replicated, [key, "tile"]).drop("tile")
