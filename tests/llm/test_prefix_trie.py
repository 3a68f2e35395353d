"""Test the prefix trie against a reference that enumerates every prefix. All chat turns are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loamline.llm.prefix_trie import MAX_SUBTREE_TURNS, build_trie, with_ends_digest
from loamline.session import fixed_setting
from tests.checking import assert_same_rows, collect_rows
from tests.llm.texts import make_df

TURN_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)
COMPARED_COLUMNS = "conv_id depth parent_conv_id n_convs n_children n_leaves saved_bytes ends_sha256".split()


def reference_trie(conversations):
    """Yield ``COMPARED_COLUMNS`` for each node, given lists of (role, text) keyed by conversation ID."""
    conv_ids_by_node = defaultdict(list)
    children = defaultdict(set)
    leaf_counts = {}
    saved_bytes = {}
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids_by_node[tuple(turns[:depth])].append(conv_id)
    for node in filter(None, conv_ids_by_node):
        children[node[:-1]].add(node)
    for node in sorted(conv_ids_by_node, key=len, reverse=True):
        node_saved_bytes = (
            (len(conv_ids_by_node[node]) - 1) * len(node[-1][1].encode()) if node else 0
        )
        leaf_counts[node] = sum(map(leaf_counts.get, children[node])) or 1
        saved_bytes[node] = node_saved_bytes + sum(map(saved_bytes.get, children[node]))
        conv_ids, parent_conv_id = conv_ids_by_node[node], (
            conv_ids_by_node[node[:-1]][0] if node else None
        )
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(node)
        )
        totals = (
            len(conv_ids),
            len(children[node]),
            leaf_counts[node],
            saved_bytes[node],
        )
        yield conv_ids[0], len(node), parent_conv_id, *totals, sha256(
            terminal_ids.encode()
        ).hexdigest()


def assert_matches_reference_trie(spark, conversations, **trie_options):
    rows = [
        (conv_id, position, *turn)
        for conv_id, turns in conversations.items()
        for position, turn in enumerate(turns)
    ]
    conv_ids_df = make_df(spark, [(conv_id,) for conv_id in conversations], TURN_SCHEMA)
    trie = build_trie(
        make_df(spark, rows[::-1], TURN_SCHEMA), conv_ids_df, **trie_options
    )
    assert_same_rows(
        with_ends_digest(trie).select(*COMPARED_COLUMNS), reference_trie(conversations)
    )


@pytest.mark.parametrize("limit", [3, 40, MAX_SUBTREE_TURNS])
def test_highly_branched_trie_is_independent_of_subtree_limit(spark, limit):
    rng = random.Random(limit)
    turns = [("user", "hi"), ("user", "né?"), ("assistant", "hi")]
    conv_ids = [*range(-20, 400), 2**63 - 1, -(2**63)]
    conversations = {
        conv_id: rng.choices(turns, [6, 2, 1], k=rng.randint(0, 6))
        for conv_id in conv_ids
    }
    with (
        fixed_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"),
        fixed_setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        assert_matches_reference_trie(spark, conversations, max_subtree_turns=limit)


def test_handles_heavily_duplicated_and_long_branching_conversations(spark):
    long_conversation = [("user", f"step {i}") for i in range(1500)]
    conversations = {
        conv_id: [("system", "be brief"), ("user", "hi")] for conv_id in range(3000)
    }
    conversations |= {
        5000 + depth: [*long_conversation[:depth], ("user", "stop")]
        for depth in range(0, 1500, 25)
    }
    assert_matches_reference_trie(
        spark,
        conversations | {4000: long_conversation, 4001: [("user", "é" * 1_000_000)]},
    )


def test_handles_nulls_ties_duplicates_and_extra_columns(spark):
    rows = [(1, 0, "b", "x"), (1, None, None, None), (1, 0, "a", "y"), (1, 0, "a", "y")]
    rows += [(2, 5, "", ""), (2, 9, "ay", ""), (None, 0, "a", "y")]
    conflicting_columns = dict.fromkeys(
        ["path", "node", "turns", "hash", "a.b"], F.lit("x")
    )
    trie = build_trie(
        make_df(spark, rows, TURN_SCHEMA).withColumns(conflicting_columns)
    )
    expected_conversations = {
        1: [("", ""), ("a", "y"), ("a", "y"), ("b", "x")],
        2: [("", ""), ("ay", "")],
    }
    assert_same_rows(
        with_ends_digest(trie).select(*COMPARED_COLUMNS),
        reference_trie(expected_conversations),
    )
    depths = trie.ends.join(trie.nodes.select("node", "depth"), "node").drop("node")
    assert sorted(collect_rows(depths)) == [(1, 4), (2, 2)]


def test_tied_turns_are_ordered_deterministically(spark):
    rows = [(1, 0, "a", "x"), (1, 0, "a", "y"), (2, 0, "a", "y"), (2, 0, "a", "x")]
    nodes = build_trie(make_df(spark, rows, TURN_SCHEMA)).nodes
    assert sorted(collect_rows(nodes.select("depth", "n_convs"))) == [
        (0, 2),
        (1, 2),
        (2, 2),
    ]


@pytest.mark.parametrize("conversations", [{}, {3: [], 10: []}])
def test_handles_empty_input_and_empty_conversations(spark, conversations):
    assert_matches_reference_trie(spark, conversations)
