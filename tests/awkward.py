"""A small network of edge cases and invalid rows. All data, even malformed text, is synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import data_folder

PERSONS = [-15, 0, 5, 2**62 + 1, *range(2**33, 2**33 + 56)]
HUB = PERSONS[9]
UNKNOWN_ID = 777
POSTS = list(range(0, 150, 3))
PLACES = list(range(1, 13))
TOPICS = ["", "null", "7", "007", "Jazz", "jazz", "jazz ", "café", "café", "～", "🌿"]

_NUMBERS = [0.0, 0.25, 0.25, 0.5, 1.0, 1.5, -1.0, nan, inf, -inf, None]
_MICROSECOND = timedelta(microseconds=1)
# Timestamps at, just before and just after year, week, day and daylight saving time boundaries.
_TIMES = [
    start + timedelta(days=days) + micros * _MICROSECOND
    for start in (
        datetime(2023, 1, 1),
        datetime(2024, 1, 1),
        datetime(2024, 3, 9, 2, 30),
    )
    for days in (0, 1, 7, 182)
    for micros in (-1, 0, 1)
]

_LINES = [
    "from_id,to_id,strength,created_at",
    " from_id,to_id,strength,created_at",
    "",
    "0;5;1;",
    "0,5,1",
    "0,5,1,,",
    "0,5,,",
    " 000 , 005 , 0.50 , 2024-03-10 02:30:00 ",
    "0,777,1,2024-02-29 23:59:59",
    "-15,5,1,",
    "0\t,5,1,",
    "0,5\n,1,",
    "٥,5,1,",
    "1234567890123456789,5,1,",
    "0,5,NaN,",
    "0,5,1.,",
    "0,5,1e3,",
    "0,5,1,2023-02-29 00:00:00",
    "0,5,1,2024-01-01 24:00:00",
    "0,5,1,2024-1-1 00:00:00",
    "0,5,1,2024-01-01T00:00:00",
]

_CATALOG = [
    ("social", "vertex", "persons", *[None] * 6, ["age", "age", None, "verified"]),
    (
        "social",
        "edge",
        "knows",
        "from_id",
        "to_id",
        "persons",
        "person_id",
        None,
        None,
        ["muted"],
    ),
    ("tags", "vertex", "posts", *[None] * 6, ["body", "View_Count"]),
    ("tags", "vertex", "topics", *[None] * 6, None),
    (
        "tags",
        "edge",
        "post_topics",
        "post_id",
        "topic",
        "posts",
        "post_id",
        "topics",
        "topic",
        [],
    ),
    ("stale", "vertex", "forums", *[None] * 6, ["title"]),
    (
        "stale",
        "edge",
        "Knows",
        "from_id",
        "to_id",
        "persons",
        "person_id",
        None,
        None,
        [],
    ),
    ("stale", "edge", "knows", "from_id", None, "persons", "person_id", None, None, []),
    (
        "stale",
        "edge",
        "knows",
        "from_id",
        "messages",
        "persons",
        "person_id",
        None,
        None,
        [],
    ),
    (
        "stale",
        "edge",
        "knows",
        "from_id",
        "to_id",
        "persons",
        "person_id",
        "likes",
        None,
        [],
    ),
]


def generate_edge_case_rows() -> dict[str, list[dict]]:
    """Generate rows for every input table. Omitted columns are null."""
    rng = random.Random(7)
    return {
        **_generate_vertices(rng),
        **_generate_edges(rng),
        **_generate_feeds(rng),
        **_generate_control_tables(),
        **_generate_sales_tables(rng),
    }


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write each table to Parquet using the schema of the matching sample table."""
    for name, rows in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows, _schema(name)), folder / f"{name}.parquet"
        )
    return str(folder)


def _schema(table: str) -> pa.Schema:
    return pq.read_schema(f"{data_folder('sf0.001')}/{table}.parquet").remove_metadata()


def _rows(rng: random.Random, key_col: str | None, keys, **choices: list) -> list[dict]:
    """Generate one row per key, in random order, sampling the other columns from ``choices``."""
    rows = [
        {key_col: key, **{name: rng.choice(values) for name, values in choices.items()}}
        for key in keys
    ]
    return rng.sample(rows, len(rows))


def _generate_vertices(rng: random.Random) -> dict[str, list[dict]]:
    persons = _rows(
        rng,
        "person_id",
        PERSONS,
        handle=["ada", "Ada", "", None],
        age=[-1, 17, 18, 39, 40, 999, None],
        tier=[0, 3, None],
        logins=[0, 2**31 - 1, None],
        fingerprint=[2**53 + 1, -(2**63), None],
        activity=_NUMBERS,
        reputation=_NUMBERS,
        verified=[True, *[False] * 6, None],
        balance=[Decimal("0.07"), Decimal("-9999999999.99"), None],
        joined_at=_TIMES,
        place_id=[*PLACES, UNKNOWN_ID, None],
        taste=[None, [], [0.5, None, nan], [inf] * 12],
        segment=[-3, 1, 4, None],
    )
    posts = _rows(
        rng,
        "post_id",
        POSTS,
        author_id=[*PERSONS[:12], UNKNOWN_ID, None],
        created_at=_TIMES,
        view_count=[0, -4, 90, None],
        sentiment=_NUMBERS,
        has_link=[True, False, None],
        spam=[True, False, None],
    )
    # A long chain, an orphan, a self-reply, and a cycle with a tail.
    post_parents = {0: None, 90: UNKNOWN_ID, 105: 105, 120: 126, 141: None, 147: 0}
    for post in posts:
        post["reply_to"] = post_parents.get(post["post_id"], post["post_id"] - 3)
    places = _rows(
        rng, "place_id", PLACES, place_name=["a", "A"], kind=["town"], area_km2=_NUMBERS
    )
    place_parents = {1: None, 6: 8, 10: UNKNOWN_ID, 12: 12}
    for place in places:
        place["parent_id"] = place_parents.get(place["place_id"], place["place_id"] - 1)
    topics = _rows(rng, "topic", TOPICS, moderated=[True, False, None])
    return {"persons": persons, "posts": posts, "places": places, "topics": topics}


def _generate_edges(rng: random.Random) -> dict[str, list[dict]]:
    person_ids = [*PERSONS[:40], UNKNOWN_ID, None]
    endpoint_pairs = [
        *((HUB, rng.choice(person_ids)) for _ in range(110)),
        *((rng.choice(person_ids), HUB) for _ in range(40)),
        *((rng.choice(person_ids), rng.choice(person_ids)) for _ in range(80)),
        *((rng.choice(PERSONS[:9]), rng.choice(PERSONS[:9])) for _ in range(80)),
        *zip(PERSONS[39:45], PERSONS[40:46]),
        *zip(PERSONS[47:52], [*PERSONS[48:52], PERSONS[48]]),
        (PERSONS[53], PERSONS[53]),
    ]
    knows = _rows(
        rng,
        "edge_id",
        range(len(endpoint_pairs)),
        strength=_NUMBERS,
        messages=[0, 3, -2, 2**31 - 1, None],
        latency=[0, 0, 1, 2, 9, 2**31 - 1, -1, None],
        muted=[True, False, False, None],
        channel=[
            "friend's pick",
            "friend's pick",
            "Friend's pick ",
            "broadcast",
            "",
            None,
        ],
        created_at=[*_TIMES, None],
    )
    for edge, (source, target) in zip(knows, endpoint_pairs):
        edge.update(from_id=source, to_id=target)
    post_ids = [*POSTS[:20], *[POSTS[0]] * 10, UNKNOWN_ID, None]
    likes = _rows(
        rng,
        None,
        range(150),
        person_id=[*PERSONS[:12], *[HUB] * 6, UNKNOWN_ID, None],
        post_id=post_ids,
        liked_at=[*_TIMES[12:15], None],
        stars=[1, 5, None],
        dwell=[0.5, nan, None],
        rowid=[0, 1, None],
    )
    tags = _rows(rng, None, range(90), post_id=post_ids, topic=[*TOPICS, "JAZZ", None])
    return {
        "knows": knows,
        "likes": likes + likes[:20],
        "post_topics": tags + tags[:10],
    }


def _generate_feeds(rng: random.Random) -> dict[str, list[dict]]:
    endpoint_ids = [*PERSONS[:3], HUB, 901, UNKNOWN_ID, None]
    changes = _rows(
        rng,
        "change_id",
        range(220),
        op=["add", "add", "add", "update", "delete", "touch", "ADD"],
        edge_id=[*range(40), *range(1000, 1020)],
        changed_at=_TIMES[21:30],
        from_id=endpoint_ids,
        to_id=[*endpoint_ids, *endpoint_ids, *PERSONS[48:58:3]],
        strength=_NUMBERS,
    )
    updates = _rows(
        rng,
        "update_id",
        range(90),
        person_id=[*PERSONS[:8], *[HUB] * 6, -99, 901, 902, 903, None],
        updated_at=_TIMES[:3],
        handle=["", "bo", None],
        age=[20, 21, None],
        reputation=_NUMBERS,
        verified=[True, False, None],
    )
    return {
        "knows_changes": changes + changes[:31],
        "person_updates": updates + updates[:13],
    }


def _generate_control_tables() -> dict[str, list[dict]]:
    endpoint_ids = [
        HUB,
        PERSONS[0],
        PERSONS[20],
        PERSONS[45],
        PERSONS[47],
        PERSONS[50],
        UNKNOWN_ID,
        None,
    ]
    pairs = [(source, target) for source in endpoint_ids for target in endpoint_ids]
    pairs += zip(PERSONS, PERSONS[3:])
    hop_limits = [2, None, 0, 6, -1, 1, 3]
    requests = [
        {
            "request_id": i,
            "from_id": source,
            "to_id": target,
            "max_hops": hop_limits[i % len(hop_limits)],
        }
        for i, (source, target) in enumerate(pairs)
    ]
    lines = [
        {"line_id": i, "file_name": "a.csv", "raw_text": text}
        for i, text in enumerate(_LINES)
    ]
    columns = (
        "entry_id graph_name kind member_table src_key dst_key src_ref_table src_ref_col "
        "dst_ref_table dst_ref_col property_names"
    ).split()
    catalog = [
        dict(zip(columns, (i, *entry), strict=True)) for i, entry in enumerate(_CATALOG)
    ]
    return {"path_requests": requests, "edge_lines": lines, "graph_catalog": catalog}


def _generate_sales_tables(rng: random.Random) -> dict[str, list[dict]]:
    keys = [30, 10, 20, 50, 40]
    foreign_keys = [*keys, UNKNOWN_ID, None]
    line_items = _rows(
        rng,
        None,
        range(120),
        l_orderkey=[*keys, 10, 10, UNKNOWN_ID],
        l_partkey=foreign_keys,
        l_suppkey=foreign_keys,
        l_linenumber=[1, 2, 3, 5, None],
    )
    events = _rows(
        rng,
        "event_id",
        [*range(60), *range(20)],
        ts=[*_TIMES, None],
        user_id=[1, 1, 2, 3, None],
    )
    return {
        "customer": _rows(rng, "c_custkey", keys),
        "supplier": _rows(rng, "s_suppkey", keys),
        "part": [
            {"p_partkey": key, "p_size": size}
            for key, size in zip(keys, [1, 10, 11, None, 4])
        ],
        "orders": _rows(rng, "o_orderkey", keys, o_custkey=foreign_keys),
        "lineitem": line_items + line_items[:10],
        "events": events,
    }
