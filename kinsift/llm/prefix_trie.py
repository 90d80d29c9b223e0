"""Build a trie of shared conversation prefixes and compute the savings from prefix sharing.

Conversations are sorted by the digests of their turns. Each adjacent pair is connected by an edge
whose depth is the length of their longest common prefix, in turns. Union-find processes the edges in
descending depth order, and each union of two components yields a branching node at that depth.

Each task runs this on blocks of the sorted data. A node's conversations are contiguous, so only the
ancestors of a block's first and last conversation can span other blocks; these nodes are *open*.
All other nodes are final, and their statistics are aggregated into their open ancestor. Open nodes
from adjacent blocks are then merged with the same union-find, level by level, until none remain.
Identical conversations are ordered by id, so duplicates cannot produce an oversized block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    posexplode,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from kinsift.llm.groups import frugal_workspace
from kinsift.operators.skew import KeyStats
from kinsift.sources.scratch import Workspace, save
from kinsift.sources.shipping import ship_library

# Maximum number of open nodes for the final single-task merge.
MAX_MERGED = 100_000

# Above that limit, each task merges the open nodes in a span of 2**FIRST_SPAN_BITS sort positions.
# The span grows by a factor of 2**FAN_IN_BITS at each subsequent level.
FIRST_SPAN_BITS, FAN_IN_BITS = 23, 8

# A path encodes each turn as a 16-byte digest followed by its text length.
_DIGEST_BYTES, _TURN_BYTES = 16, 20

_STAT_COLUMNS = ("conv_id", "n_convs", "n_children", "n_leaves")
_FOREST_SCHEMA = pa.schema(
    {
        name: pa.int64()
        for name in ("place", *_STAT_COLUMNS, "saved_below", "depth", "parent_conv_id")
    }
    | {name: pa.binary() for name in ("path", "node", "parent")}
    | {name: pa.list_(pa.int64()) for name in ("saved_bytes", "ending_ids")}
)
_OPEN_NODE_COLUMNS = ("path", "place", *_STAT_COLUMNS, "saved_below")


class Trie(NamedTuple):
    """A compressed trie whose ``nodes`` are the root, branching nodes and terminal nodes.

    Each node has ``node`` and ``parent`` keys and a ``depth`` in turns. ``n_convs`` counts the
    conversations with the node's prefix; ``conv_id`` is their minimum id, and ``parent_conv_id``
    is the parent's. ``n_children`` counts direct children and ``n_leaves`` the leaves in its
    subtree. For each turn on the edge from the parent, ``saved_bytes`` holds the text bytes that
    prefix sharing saves at and below that turn. ``ends_sha256`` is the digest of the ascending,
    comma-separated ids of the conversations that end at the node. ``endings`` lists those ids by
    ``node``, in bounded-size ``ending_ids`` chunks.
    """

    nodes: DataFrame
    endings: DataFrame

    def every_prefix(self) -> DataFrame:
        """Return one row per distinct prefix, including those along compressed edges."""
        is_node = "step = size(saved_bytes) - 1"
        exploded_df = self.nodes.select(
            "*", posexplode("saved_bytes").alias("step", "saved")
        )
        return exploded_df.selectExpr(
            "conv_id",
            "depth - size(saved_bytes) + step + 1 AS depth",
            "if(step = 0, parent_conv_id, conv_id) AS parent_conv_id",
            "n_convs",
            f"if({is_node}, n_children, 1) AS n_children",
            "n_leaves",
            "saved AS saved_bytes",
            f"if({is_node}, ends_sha256, sha2('', 256)) AS ends_sha256",
        )


def build_prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """Build the prefix trie from ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are compared by the first 128 bits of a SHA-256 over role and text. A null role or text is
    treated as empty, and long texts are not truncated. Only digests are shuffled, and each
    conversation is stored as a single value of 20 bytes per turn. Turns are ordered by ``turn``,
    nulls first, with ties broken by role and text; a duplicate row counts as an additional turn.
    ``conversations`` may supply extra ``conv_id`` values, and those without turns end at the root.
    Rows with a null ``conv_id`` are dropped and other columns are ignored. If there are no
    conversations, the trie is empty and has no root.
    """
    ship_library(turns.sparkSession)
    schema = from_arrow_schema(_FOREST_SCHEMA)
    n_open = count("path")
    with frugal_workspace(turns.sparkSession) as workspace:
        paths_df = _build_paths(turns, conversations, workspace)
        sort_cols = ("path", "conv_id")
        sorted_df = paths_df.repartitionByRange(*sort_cols).sortWithinPartitions(
            *sort_cols
        )
        indexed_df = sorted_df.withColumn("place", monotonically_increasing_id())
        levels = [
            save(indexed_df.mapInArrow(_build_block_forests, schema), n_open=n_open)
        ]
    while n_remaining := levels[-1].figures["n_open"]:
        span_bits = FIRST_SPAN_BITS + FAN_IN_BITS * (len(levels) - 1)
        is_last = n_remaining <= MAX_MERGED or span_bits >= 63
        merged_df = _merge_open_nodes(levels[-1].rows, None if is_last else span_bits)
        levels.append(save(merged_df, n_open=n_open))
    return _assemble_trie(*(level.rows for level in levels))


@dataclass(slots=True, eq=False)
class _Node:
    """A trie node with statistics over its finalised children and the conversations ending at it.

    ``place`` is the sort position of one of these conversations.
    """

    path: bytes
    place: int | None = None
    conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_below: int = 0
    ending_ids: list[int] = field(default_factory=list)
    children: list[dict] = field(default_factory=list)
    is_open: bool = False

    @property
    def depth(self) -> int:
        return len(self.path) // _TURN_BYTES

    def absorb(self, other: _Node) -> None:
        """Merge in ``other``, a partial aggregate for the same node."""
        if other.n_convs and (not self.n_convs or other.conv_id < self.conv_id):
            self.conv_id, self.place = other.conv_id, other.place
        self.n_convs += other.n_convs
        self.n_children += other.n_children
        self.n_leaves += other.n_leaves
        self.saved_below += other.saved_below
        self.ending_ids += other.ending_ids
        self.children += other.children
        self.is_open |= other.is_open


class _Forest:
    """Builds the trie ``rows`` for a run of adjacent nodes; only open nodes keep a ``path``."""

    def __init__(self, nodes: list[_Node], has_neighbours: bool):
        self.rows: list[dict] = []
        nodes[0].is_open = nodes[-1].is_open = has_neighbours
        depths = [
            _common_prefix_length(prev.path, curr.path)
            for prev, curr in pairwise(nodes)
        ]
        uf_parents = list(range(len(nodes)))

        def find(index: int) -> int:
            while uf_parents[index] != index:
                uf_parents[index] = index = uf_parents[uf_parents[index]]
            return index

        for edge in sorted(range(len(depths)), key=depths.__getitem__, reverse=True):
            left, right = find(edge), find(edge + 1)
            nodes[left] = self._ancestor(nodes[left], depths[edge])
            nodes[left].absorb(self._ancestor(nodes[right], depths[edge]))
            uf_parents[right] = left
        self._emit(self._ancestor(nodes[0], 0), parent=None)

    def _ancestor(self, node: _Node, depth: int) -> _Node:
        """Return the ancestor at ``depth``; a deeper ``node`` is locally complete and is emitted."""
        if node.depth == depth:
            return node
        parent = _Node(node.path[: depth * _TURN_BYTES], is_open=node.is_open)
        self._emit(node, parent)
        return parent

    def _emit(self, node: _Node, parent: _Node | None) -> None:
        row = {
            name: getattr(node, name)
            for name in (*_OPEN_NODE_COLUMNS, "depth", "ending_ids")
        }
        row["node"] = xxhash.xxh3_128_digest(node.path)
        if node.n_convs:
            self.rows.append(row)
        if node.is_open:
            return
        for child in node.children:
            child["parent_conv_id"] = node.conv_id
        lengths = _text_lengths(node.path[len(parent.path) :]) if parent else [0]
        savings = [
            node.saved_below + (node.n_convs - 1) * n for n in accumulate(lengths[::-1])
        ]
        row |= {
            "path": None,
            "n_leaves": node.n_leaves or 1,
            "saved_bytes": savings[::-1],
        }
        if parent:
            row["parent"] = xxhash.xxh3_128_digest(parent.path)
            subtree_stats = (
                node.place,
                node.conv_id,
                node.n_convs,
                1,
                row["n_leaves"],
                savings[-1],
            )
            parent.absorb(_Node(parent.path, *subtree_stats, children=[row]))


def _common_prefix_length(one: bytes, other: bytes) -> int:
    n_bytes = min(len(one), len(other))
    offsets = range(0, n_bytes, _TURN_BYTES)
    mismatches = (
        i for i in offsets if one[i : i + _TURN_BYTES] != other[i : i + _TURN_BYTES]
    )
    return next(mismatches, n_bytes) // _TURN_BYTES


def _text_lengths(path: bytes) -> list[int]:
    offsets = range(0, len(path), _TURN_BYTES)
    return [int.from_bytes(path[i + _DIGEST_BYTES : i + _TURN_BYTES]) for i in offsets]


def _build_paths(
    turns: DataFrame, conversations: DataFrame | None, workspace: Workspace
) -> DataFrame:
    """Build the ``path`` for each ``conv_id``. Texts are collected only to break ordering ties."""
    content_cols = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    turns_df = turns.select(col("conv_id").cast("long"), "turn", *content_cols)
    digest_expr = f"left(sha2(concat(octet_length(role), ':', role, text), 256), {2 * _DIGEST_BYTES})"
    turns_df = turns_df.toDF("conv_id", "turn", "role", "text").selectExpr(
        "*", f"unhex({digest_expr} || lpad(hex(octet_length(text)), 8, '0')) AS step"
    )
    if conversations is not None:
        conv_ids_df = conversations.select(col("conv_id").cast("long"))
        turns_df = turns_df.unionByName(conv_ids_df, allowMissingColumns=True)
    turns_df = turns_df.where("conv_id IS NOT NULL")

    def aggregate_paths(df: DataFrame, *sort_cols: str) -> DataFrame:
        entry = when(col("step").isNotNull(), struct(*sort_cols, "step"))
        steps_df = df.groupBy("conv_id").agg(
            sort_array(collect_list(entry)).alias("steps")
        )
        is_tied = (
            "one.turn <=> get(steps, n + 1).turn AND one.step != get(steps, n + 1).step"
        )
        return steps_df.selectExpr(
            "binary(array_join(cast(steps.step AS array<string>), '')) AS path",
            "conv_id",
            f"array_distinct(filter(steps, (one, n) -> {is_tied}).turn) AS tied",
        )

    first_pass = workspace.save(
        aggregate_paths(turns_df, "turn"), n_tied=count_if(size("tied") > 0)
    )
    if not first_pass.figures["n_tied"]:
        return first_pass.rows.drop("tied")
    tied_df = turns_df.join(
        first_pass.rows.where("size(tied) > 0").drop("path"), "conv_id"
    ).selectExpr(
        "*",
        "if(exists(tied, one -> one <=> turn), struct(role, text), NULL) AS content",
    )
    resolved_df = workspace.save(aggregate_paths(tied_df, "turn", "content")).rows
    return first_pass.rows.where("size(tied) = 0").union(resolved_df).drop("tied")


def _build_block_forests(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in filter(len, blocks):
        terminals = [
            _Node(**row, n_convs=1, ending_ids=[row["conv_id"]])
            for row in block.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(
            _Forest(terminals, has_neighbours=True).rows, _FOREST_SCHEMA
        )


def _merge_open_nodes(forests_df: DataFrame, span_bits: int | None) -> DataFrame:
    """Merge open nodes per span of sort positions, or globally if ``span_bits`` is None."""

    def merge_span(table: pa.Table) -> pa.Table:
        nodes = [
            _Node(**row)
            for row in table.select(_OPEN_NODE_COLUMNS).sort_by("place").to_pylist()
        ]
        return pa.Table.from_pylist(
            _Forest(nodes, span_bits is not None).rows, _FOREST_SCHEMA
        )

    span_id = lit(0) if span_bits is None else shiftright("place", span_bits)
    open_df = forests_df.where("path IS NOT NULL").select(
        *_OPEN_NODE_COLUMNS, span_id.alias("span")
    )
    return open_df.groupBy("span").applyInArrow(merge_span, forests_df.schema)


def _assemble_trie(blocks: DataFrame, *merge_levels: DataFrame) -> Trie:
    """Union all levels and backfill ``parent_conv_id`` for children of previously open nodes."""
    terminal_df = blocks.where("size(ending_ids) > 0")
    ids_csv = array_join(col("ending_ids").cast("array<string>"), ",")
    chunks_df = (
        terminal_df.where("path IS NOT NULL")
        .select("node", "ending_ids")
        .repartition("node")
    )
    sorted_df = chunks_df.sortWithinPartitions("node", col("ending_ids")[0]).select(
        "node", ids_csv
    )
    digests_df = sorted_df.toDF("node", "ids").mapInArrow(
        _digest_pieces, "node binary, digest string"
    )

    merged_df = blocks.where("false")
    for level_df in merge_levels:
        merged_df = merged_df.union(level_df.where("path IS NULL"))
    nodes_df = blocks.where("path IS NULL").unionByName(
        merged_df.join(digests_df, "node", "left"), allowMissingColumns=True
    )
    parents_df = merged_df.selectExpr(
        "node AS parent", "conv_id AS smallest", "n_children AS n_asking"
    )
    backfilled_df = KeyStats.of(parents_df, "n_asking").attach(
        nodes_df.where("parent_conv_id IS NULL"),
        ["parent"],
        spread_by=["node"],
        how="left",
    )
    nodes_df = nodes_df.where("parent_conv_id IS NOT NULL").unionByName(
        backfilled_df, True
    )
    result_df = nodes_df.select(
        *("node", "parent", "depth", *_STAT_COLUMNS, "saved_bytes"),
        coalesce("parent_conv_id", "smallest").alias("parent_conv_id"),
        coalesce("digest", sha2(ids_csv, 256)).alias("ends_sha256"),
    )
    return Trie(result_df, terminal_df.select("node", "ending_ids"))


def _digest_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each node's id chunks incrementally in one task, since SHA-256 is sequential."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for node, chunks in groupby(rows, itemgetter("node")):
        digest = hashlib.sha256(next(chunks)["ids"].encode())
        for chunk in chunks:
            digest.update(f",{chunk['ids']}".encode())
        yield pa.record_batch({"node": [node], "digest": [digest.hexdigest()]})
