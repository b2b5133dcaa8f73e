"""Build a prefix trie of conversations as a burst trie (Heinz, Zobel and Williams, 2002).

Conversations that start with the same turns can share model computation for those turns. The trie
identifies the shared prefixes and the number of words they save.

All conversations start as suffixes in one container under the root. An oversized container is
*burst*: its root becomes a *burst node*, and its suffixes are split into one container per next
turn. This bounds container size however common a prefix is. The remaining containers are
partitioned into shards, sorted and scanned to build nodes, and burst nodes are aggregated from the
containers below them. Texts are hashed to ids during the input scan and never shuffled.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import accumulate, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    element_at,
    expr,
    first,
    greatest,
    lag,
    lead,
    left,
    lit,
    octet_length,
    posexplode,
    regexp_count,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    when,
)

from tickerloom.execution import materialize
from tickerloom.llm.corpus import map_partition_rows, text_or_empty
from tickerloom.operators.joins import lookup_join
from tickerloom.session import configure

_ID_BYTES = 16
_ROOT_ID = bytes(_ID_BYTES)
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The nodes on a conversation's path from the root, each with the word count of its last turn.
_PATH_TYPE = pa.list_(pa.struct({"node": pa.binary(), "words": pa.int64()}))
_AGGREGATE_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_NODE_FIELDS = {
    "node": pa.binary(),
    "parent": pa.binary(),
    **dict.fromkeys(
        ("conv_id", "depth", "parent_conv_id", *_AGGREGATE_COLUMNS), pa.int64()
    ),
}


class PrefixTrie(NamedTuple):
    """A trie of turn prefixes. A node's members are the conversations that start with its prefix.

    Attributes:
        nodes: One row per `node`, a 128-bit id derived only from its turns, with its `parent` and
            `depth`. `conv_id` and `parent_conv_id` are the minimum member ids of the node and its
            parent. `n_convs` and `n_children` count its members and children. `n_leaves` and
            `saved_tokens` are totals over its subtree, including the node itself; each node saves
            the word count of its last turn times `n_convs - 1`. The root has no parent.
        ends: Each `conv_id` with its terminal `node`.
    """

    nodes: DataFrame
    ends: DataFrame


def build_trie(
    turns: DataFrame, conversations: DataFrame | None = None, capacity: int = 2000
) -> PrefixTrie:
    """Build the trie from `conv_id`, `turn`, `role` and `text`. Other columns are not read.

    Conversations are ordered by `turn`, nulls first. Rows with the same `turn`, including
    duplicates, are separate turns, with ties broken by content only. A null role or text is treated
    as empty. Rows with a null `conv_id` are dropped, and empty input gives no nodes, not even a
    root. Texts may have any length. Each conversation is collected into one row, which uses about
    1 KB of memory per turn.

    Args:
        conversations: The `conv_id` of conversations to include even if they have no turns.
        capacity: The maximum number of turns in a container with multiple suffixes. It affects
            performance, not results.
    """
    paths = _build_paths(turns, conversations).withColumn(
        "node", element_at("path", -1)["node"]
    )
    distinct_paths = paths.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"),
        count("*").alias("n_convs"),
        first("path").alias("path"),
    )
    suffixes = assign_container_depths(
        materialize(distinct_paths.drop("node")), capacity
    )

    container_suffixes = suffixes.filter("top < size(path)").selectExpr(
        "*", "path[top].node AS container"
    )
    shards = container_suffixes.repartition("container").sortWithinPartitions(
        "container", "path"
    )
    container_nodes = materialize(
        map_partition_rows(
            shards, _build_shard_nodes, pa.schema(_NODE_FIELDS | {"above": _PATH_TYPE})
        )
    )
    container_roots = container_nodes.filter("above IS NOT NULL")
    burst_nodes = _aggregate_burst_nodes(
        container_roots, suffixes.filter("top = size(path)")
    )

    parents = burst_nodes.selectExpr("node AS parent", "conv_id AS parent_conv_id")
    container_roots = lookup_join(
        container_roots.drop("parent_conv_id"), parents, "parent"
    )
    node_dfs = (
        df.select(*_NODE_FIELDS)
        for df in (
            burst_nodes,
            container_roots,
            container_nodes.filter("above IS NULL"),
        )
    )
    return PrefixTrie(
        reduce(DataFrame.union, node_dfs), paths.select("conv_id", "node")
    )


def with_terminal_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with `ends_sha256`, a digest of the conversation ids that end at each.

    The ids are sorted ascending and comma-separated. Hashing is sequential, so each node's ids are
    streamed from a sort that can spill to disk.
    """

    def compute_digests(rows: Iterator[dict]) -> Iterator[dict]:
        for node, members in groupby(rows, itemgetter("node")):
            hasher, separator = hashlib.sha256(), b""
            for member in members:
                hasher.update(b"%s%d" % (separator, member["conv_id"]))
                separator = b","
            yield {"node": node, "ends_sha256": hasher.hexdigest()}

    sorted_terminals = trie.ends.repartition("node").sortWithinPartitions(
        "node", "conv_id"
    )
    digests = map_partition_rows(
        sorted_terminals,
        compute_digests,
        pa.schema({"node": pa.binary(), "ends_sha256": pa.utf8()}),
    )
    return trie.nodes.join(digests, "node", "left").fillna(hashlib.sha256().hexdigest())


def assign_container_depths(suffixes: DataFrame, capacity: int) -> DataFrame:
    """Add `top`, the depth of the container's root, to distinct rows of `conv_id` and `path`.

    The trie root is always burst. Each pass doubles the lookahead and processes only suffixes still
    in oversized containers, so a long common prefix takes few passes.
    """
    assigned_dfs, depth = [], 1
    while True:
        lookahead = suffixes.select(
            "conv_id",
            (size("path") - depth).alias("length"),
            posexplode(F.slice("path.node", depth + 1, depth)).alias("step", "node"),
        )
        container_sizes = lookahead.groupBy("node").agg(
            expr("sum(length - step) load"), expr("count(*) n")
        )
        oversized = materialize(
            container_sizes.filter(f"n > 1 AND load > {capacity:d}").select("node")
        )
        if oversized.isEmpty():
            return reduce(
                DataFrame.unionByName,
                assigned_dfs,
                suffixes.withColumn("top", lit(depth)),
            )
        bursts_by_conv = lookup_join(lookahead, oversized, "node", "left_semi").groupBy(
            "conv_id"
        )
        container_depths = bursts_by_conv.agg(
            (depth + count("*")).cast("int").alias("top")
        )
        updated_suffixes = materialize(
            suffixes.join(container_depths, "conv_id", "left").fillna(depth, "top")
        )
        depth *= 2
        assigned_dfs.append(updated_suffixes.filter(col("top") < depth))
        suffixes = updated_suffixes.filter(col("top") == depth).drop("top")


def _build_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    configure(turns.sparkSession)
    role = text_or_empty("role")
    text = text_or_empty()
    content = concat(octet_length(role).cast("string"), lit(":"), role, text)
    step = struct(
        "turn",
        unhex(left(sha2(content, 256), lit(2 * _ID_BYTES))).alias("id"),
        regexp_count(text, lit(_WORD_PATTERN)).alias("words"),
    )
    conv_id = col("conv_id").cast("long")
    steps = turns.select(conv_id, step.alias("step"))
    if conversations is not None:
        steps = steps.unionByName(
            conversations.select(conv_id), allowMissingColumns=True
        )
    steps_by_conv = steps.dropna(subset="conv_id").groupBy("conv_id")
    steps_by_conv = steps_by_conv.agg(sort_array(collect_list("step")).alias("steps"))

    def compute_child_id(parent_id: bytes, turn_id: bytes) -> bytes:
        return hashlib.sha256(parent_id + turn_id).digest()[:_ID_BYTES]

    def build_path_rows(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            path = zip(
                accumulate(row["id"], compute_child_id, initial=_ROOT_ID),
                [0, *row["words"]],
                strict=True,
            )
            yield {"conv_id": row["conv_id"], "path": list(path)}

    sorted_steps = steps_by_conv.select("conv_id", "steps.id", "steps.words")
    return materialize(
        map_partition_rows(
            sorted_steps,
            build_path_rows,
            pa.schema({"conv_id": pa.int64(), "path": _PATH_TYPE}),
        )
    )


def _build_shard_nodes(suffixes: Iterator[dict]) -> Iterator[dict]:
    for _, container in groupby(suffixes, itemgetter("container")):
        yield from _build_container_nodes(container)


def _build_container_nodes(container: Iterable[dict]) -> Iterator[dict]:
    """Yield the nodes for a container's sorted suffixes.

    The container root comes last, with its ancestors in `above`. The stack holds the nodes of the
    latest suffix. Nodes that the next suffix does not share are complete and can be finalized.
    """
    stack: list[dict] = []

    def finalize_nodes(target_size: int) -> Iterator[dict]:
        while len(stack) > target_size:
            node = stack.pop()
            children = node.pop("children")
            node["conv_id"] = min(item["conv_id"] for item in (node, *children))
            for child in children:
                for metric in ("n_convs", "n_leaves", "saved_tokens"):
                    node[metric] += child[metric]
                yield child | {"parent_conv_id": node["conv_id"]}
            node["n_children"], node["n_leaves"] = len(children), node["n_leaves"] or 1
            node["saved_tokens"] += (node["n_convs"] - 1) * node["words"]

    for suffix in container:
        path, root_depth = suffix["path"], suffix["top"]
        common_prefix_len = sum(
            a["node"] == b["node"]
            for a, b in zip(stack, path[root_depth:], strict=False)
        )
        yield from finalize_nodes(common_prefix_len)
        for depth in range(root_depth + common_prefix_len, len(path)):
            tree_fields = {
                "parent": path[depth - 1]["node"],
                "depth": depth,
                "children": [],
            }
            node = (
                path[depth]
                | tree_fields
                | dict.fromkeys(_AGGREGATE_COLUMNS, 0)
                | {"conv_id": suffix["conv_id"]}
            )
            if stack:
                stack[-1]["children"].append(node)
            stack.append(node)
        stack[-1]["n_convs"] += suffix["n_convs"]
    container_root = stack[0]
    yield from finalize_nodes(0)
    yield container_root | {"above": path[:root_depth]}


def _aggregate_burst_nodes(
    container_roots: DataFrame, terminal_suffixes: DataFrame
) -> DataFrame:
    """Aggregate burst nodes from container roots and the suffixes that end at a burst node.

    Each input row contributes to every burst node on its path. A burst node's own contribution is
    propagated only through the row with its minimum `conv_id`, to avoid double counting.
    """
    subtree_totals = container_roots.selectExpr(
        "conv_id", "n_convs", "n_leaves", "saved_tokens", "above"
    ).union(terminal_suffixes.selectExpr("conv_id", "n_convs", "0", "0", "path"))
    ancestors = subtree_totals.selectExpr(
        "* EXCEPT (above)", "posexplode(above) AS (depth, head)"
    )
    ancestors = ancestors.selectExpr("* EXCEPT (head)", "head.*")
    member_stats = ancestors.groupBy("node").agg(
        expr("min(conv_id) least"), expr("sum(n_convs) total")
    )

    bottom_up_window = Window.partitionBy("conv_id").orderBy(desc("depth"))
    is_min_member = col("conv_id") == col("least")
    node_savings = when(is_min_member, (col("total") - 1) * col("words")).otherwise(0)
    contributions = lookup_join(ancestors, member_stats, "node").withColumns(
        {
            "parent": lead("node").over(bottom_up_window),
            "parent_conv_id": lead("least").over(bottom_up_window),
            "brings_child": coalesce(
                lag(is_min_member).over(bottom_up_window), col("n_leaves") > 0
            ),
            "saved_tokens": col("saved_tokens")
            + F.sum(node_savings).over(bottom_up_window),
        }
    )
    return materialize(
        contributions.groupBy("node", "parent", "parent_conv_id").agg(
            F.min("least").alias("conv_id"),
            F.min("depth").cast("long").alias("depth"),
            F.min("total").alias("n_convs"),
            count_if("brings_child").alias("n_children"),
            greatest(F.sum("n_leaves"), lit(1)).alias("n_leaves"),
            F.sum("saved_tokens").alias("saved_tokens"),
        )
    )
