"""Tests for the conversation prefix trie. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest

from kinsift.llm import prefix_trie as trie_module
from kinsift.llm.prefix_trie import build_prefix_trie
from tests.llm.corpus import sorted_rows, with_clashing_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def group_turns_by_conversation(rows):
    """Map each conversation ID to its ordered ``(role, text)`` turns."""
    conversations = defaultdict(list)
    normalized_rows = [
        (c, n is not None, n or 0, role or "", text or "") for c, n, role, text in rows
    ]
    for conv_id, _, _, *content in sorted(
        row for row in normalized_rows if row[0] is not None
    ):
        conversations[conv_id].append(tuple(content))
    return dict(conversations)


def brute_force_trie(conversations):
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
            children[tuple(turns[:depth])].update(
                [tuple(turns[: depth + 1])] * (depth < len(turns))
            )
    leaf_counts, bytes_saved = {}, {}
    for node in sorted(ids_by_prefix, key=len, reverse=True):
        ids, n_bytes = ids_by_prefix[node], len(node[-1][1].encode()) if node else 0
        leaf_counts[node] = sum(leaf_counts[child] for child in children[node]) or 1
        bytes_saved[node] = (len(ids) - 1) * n_bytes + sum(
            bytes_saved[child] for child in children[node]
        )
        terminal_ids = ",".join(
            str(i) for i in ids if len(conversations[i]) == len(node)
        ).encode()
        yield (
            *(
                ids[0],
                len(node),
                ids_by_prefix[node[:-1]][0] if node else None,
                len(ids),
            ),
            *(
                len(children[node]),
                leaf_counts[node],
                bytes_saved[node],
                hashlib.sha256(terminal_ids).hexdigest(),
            ),
        )


def make_turns_df(spark, rows):
    return with_clashing_columns(spark.createDataFrame(rows, TURNS_SCHEMA))


def shared_prefix_rows():
    """Generate conversations from a few distinct turns so that prefixes are shared at every depth.

    About a third of the conversations are identical.
    """
    rng, rows = random.Random(0), []
    distinct_turns = [
        ("user", "hi"),
        ("user", "é?"),
        ("bot", "hi"),
        ("us", "erhi"),
        ("bot", ""),
    ]
    for conv_id in rng.sample(range(-100, 2000), 600):
        turns = rng.choices(distinct_turns, [9, 3, 1, 1, 1], k=rng.randint(1, 7))
        turns = distinct_turns[:2] if rng.random() < 1 / 3 else turns
        rows += [(conv_id, 10 * n, *turn) for n, turn in enumerate(turns)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize(
    "block, max_merged", [(10_000, 100_000), (1, 100_000), (7, 20)]
)
def test_trie_is_independent_of_batch_size_and_merge_levels(
    spark, as_if_large, configure, monkeypatch, block, max_merged
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", block)
    monkeypatch.setattr(trie_module, "MAX_MERGED", max_merged)
    monkeypatch.setattr(trie_module, "FIRST_SPAN_BITS", 4)
    monkeypatch.setattr(trie_module, "FAN_IN_BITS", 15)
    rows = shared_prefix_rows()
    conversations = group_turns_by_conversation(rows)
    trie = build_prefix_trie(make_turns_df(spark, rows))
    expected = sorted_rows(brute_force_trie(conversations))
    assert sorted_rows(trie.every_prefix()) == expected

    nodes = {row.node: row for row in trie.nodes.collect()}
    empty_digest = hashlib.sha256().hexdigest()
    expected_nodes = [
        row[:2]
        for row in expected
        if row[1] == 0 or row[4] > 1 or row[-1] != empty_digest
    ]
    assert sorted_rows(
        (node.conv_id, node.depth) for node in nodes.values()
    ) == sorted_rows(expected_nodes)
    assert all(
        nodes[n.parent].conv_id == n.parent_conv_id for n in nodes.values() if n.depth
    )
    ending_rows = trie.endings.collect()
    terminal_depths = [
        (conv_id, nodes[node].depth) for node, ids in ending_rows for conv_id in ids
    ]
    assert sorted(terminal_depths) == [
        (conv_id, len(turns)) for conv_id, turns in conversations.items()
    ]
    assert max(len(ids) for _, ids in ending_rows) <= block


def test_handles_nulls_ties_duplicates_long_turns_and_empty_conversations(spark):
    long_text = "é" * 600_000
    rows = [
        (1, None, None, None),
        (1, 0, "user", long_text),
        (2, -5, "", ""),
        (2, 0, "user", long_text),
    ]
    rows += [
        (2, 0, "user", long_text),
        (3, None, "", ""),
        (3, 1, "user", long_text + "."),
    ]
    rows += [(None, 0, "user", "of no conversation")]
    rows += [(4, turn, "user", text) for turn in (None, 7) for text in "edcba"]
    rows += [(5, turn, "user", text) for turn, text in enumerate("abcdeabcd")]
    rows += [
        (conv_id, n, "user", str(n % 3))
        for conv_id in (6, 7)
        for n in range(300 + conv_id)
    ]
    conv_ids_df = spark.createDataFrame(
        [(1,), (10,), (9,), (9,), (None,)], "conv_id int"
    )
    actual = build_prefix_trie(make_turns_df(spark, rows), conv_ids_df).every_prefix()
    assert sorted_rows(actual) == sorted_rows(
        brute_force_trie(group_turns_by_conversation(rows) | {9: [], 10: []})
    )


def test_handles_single_conversation_and_empty_input(spark):
    rows = [(3, 0, "user", "hi")]
    assert sorted_rows(
        build_prefix_trie(make_turns_df(spark, rows)).every_prefix()
    ) == sorted_rows(brute_force_trie(group_turns_by_conversation(rows)))
    assert build_prefix_trie(make_turns_df(spark, [])).every_prefix().collect() == []
