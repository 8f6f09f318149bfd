"""Select conversations from reply trees.

Each message has a ``conv_id`` identifying its tree, a ``message_id`` unique within that tree, the ``parent_id`` it
replies to, ``role``, ``text`` and ``score``. Paths are computed on ids only; texts are joined in afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.operators.joins import broadcast_if_small, join_dimension, union_all
from tablewarden.operators.ordered import split_skewed_groups
from tablewarden.session import spool, spool_and_count

# Wrapping the id in a struct makes the join key null-safe, so messages with a null ``conv_id`` form one tree.
_TREE_KEY_SQL = "struct(CAST(conv_id AS BIGINT) AS id) AS tree"
_MESSAGE_KEY = ["tree", "message_id"]
_BRANCH_KEY = ["tree", "leaf_id"]


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert flat ``conv_id``, ``turn``, ``role`` and ``text`` rows to messages, each replying to the previous one.

    All rows are preserved: null turns sort last, and duplicate turns are ordered by role, then text. Only conversations
    with such rows are renumbered. The rest use the turn as the message id, which avoids shuffling their text.
    """
    messages = turns.selectExpr(
        _TREE_KEY_SQL, "bigint(turn) AS message_id", "role", "text"
    )
    invalid_keys = (
        messages.groupBy(*_MESSAGE_KEY)
        .count()
        .filter("count > 1 OR message_id IS NULL")
    )
    invalid_trees, n_invalid_trees = spool_and_count(
        invalid_keys.select("tree").distinct()
    )
    if n_invalid_trees:
        invalid_trees = broadcast_if_small(invalid_trees, n_invalid_trees)
        window_sql = "PARTITION BY tree ORDER BY message_id NULLS LAST, role NULLS LAST, nvl(text, '')"
        row_number = F.expr(f"bigint(row_number() OVER ({window_sql}))")
        renumbered = join_dimension(
            messages, invalid_trees, ["tree"], "semi"
        ).withColumn("message_id", row_number)
        messages = union_all(
            [join_dimension(messages, invalid_trees, ["tree"], "anti"), renumbered]
        )
    parent_id_sql = (
        "lag(message_id) OVER (PARTITION BY tree ORDER BY message_id) AS parent_id"
    )
    return messages.selectExpr(
        "tree.id AS conv_id",
        "message_id",
        parent_id_sql,
        "role",
        "text",
        "double(NULL) AS score",
    )


def select_best_branches(messages: DataFrame, branches_per_tree: int = 1) -> DataFrame:
    """Return the messages on the top ``branches_per_tree`` root-to-leaf paths of each tree.

    The columns are ``conv_id``, ``leaf_id``, ``branch_rank``, ``branch_score``, 0-based ``turn``, ``role`` and ``text``.
    A branch's score is the mean of its non-null message scores, and unscored branches rank last. Ties are broken by
    the longer branch, then the lower leaf id.

    A message with a null, missing or self-referencing parent is a root. Messages with a null id or whose ancestor chain
    enters a cycle are excluded. Duplicate ids are merged using the lowest parent id, the highest score and the role and
    text that sort first. A null role or text becomes an empty string.
    """
    valid_messages = messages.filter("message_id IS NOT NULL")
    edges = valid_messages.groupBy(F.expr(_TREE_KEY_SQL), "message_id").agg(
        F.expr("min(nullif(parent_id, message_id)) AS parent_id"),
        F.expr("max(double(score)) AS score"),
    )
    edges = spool(edges)
    paths = compute_leaf_paths(edges)

    branches = (
        join_dimension(paths, edges.drop("parent_id"), _MESSAGE_KEY, "inner")
        .groupBy(*_BRANCH_KEY)
        .agg(
            F.expr("avg(score) AS branch_score"),
            F.expr("count(*) AS n_turns"),
            F.expr("bool_or(is_root) AS is_rooted"),
        )
    )
    window_sql = "PARTITION BY tree ORDER BY round(branch_score, 9) DESC NULLS LAST, n_turns DESC, leaf_id"
    ranked = branches.filter("is_rooted").selectExpr(
        "*", f"row_number() OVER ({window_sql}) AS n"
    )
    selected_turns = join_dimension(
        paths, ranked.filter(f"n <= {int(branches_per_tree)}"), _BRANCH_KEY, "inner"
    ).selectExpr(
        *_MESSAGE_KEY,
        "leaf_id",
        "n AS branch_rank",
        "branch_score",
        "n_turns - 1 - steps AS turn",
    )
    return _join_message_texts(selected_turns, valid_messages)


def _join_message_texts(selected_turns: DataFrame, messages: DataFrame) -> DataFrame:
    """Attach texts to ``selected_turns`` in one shuffle by tree. Downstream per-branch steps reuse this partitioning.

    Skewed trees too large for one task are first filtered to their selected branches by a semi join on the message key,
    which distributes the work across the cluster.
    """
    content_sql = (
        "struct(nvl(string(role), '') AS role, nvl(string(text), '') AS text) AS said"
    )
    contents, skewed_contents = split_skewed_groups(
        messages.selectExpr(_TREE_KEY_SQL, "message_id", content_sql), ["tree"]
    )
    if skewed_contents is not None:
        selected_turns = spool(selected_turns)
        selected_contents = (
            join_dimension(skewed_contents, selected_turns, _MESSAGE_KEY, "semi")
            .groupBy(*_MESSAGE_KEY)
            .agg(F.expr("min(said) AS said"))
        )
        contents = union_all([contents, selected_contents])
    partitioned = (
        union_all([contents, selected_turns])
        .selectExpr("tree.id AS conv_id", "* EXCEPT (tree)")
        .repartition("conv_id")
    )
    with_content = partitioned.withColumn(
        "said", F.expr("min(said) OVER (PARTITION BY conv_id, message_id)")
    )
    return with_content.filter("turn IS NOT NULL").select(
        "conv_id", "leaf_id", "branch_rank", "branch_score", "turn", "said.*"
    )


def compute_leaf_paths(edges: DataFrame) -> DataFrame:
    """Return every ``message_id`` on the path up from each ``leaf_id``, with its distance in ``steps`` and ``is_root``.

    Uses pointer jumping: each iteration joins the jump table to itself, doubling its stride, and to the paths, doubling
    their length. A tree of depth d takes log2(d) iterations, and shallow trees finish early. No path can be longer than
    the size of the largest tree, so that bound terminates cycles.
    """
    parents = edges.selectExpr("tree", "message_id AS parent_id")
    replies = join_dimension(edges, parents, ["tree", "parent_id"], "semi")
    jumps, n_jumps = spool_and_count(
        replies.selectExpr(*_MESSAGE_KEY, "parent_id AS ancestor")
    )
    parent_pointers = jumps
    leaves = join_dimension(
        edges,
        jumps.selectExpr("tree", "ancestor AS message_id").distinct(),
        _MESSAGE_KEY,
        "anti",
    )
    path_segments = [
        spool(
            leaves.selectExpr(
                "tree", "message_id AS origin", "message_id", "0L AS steps"
            )
        )
    ]
    [(max_tree_size,)] = (
        edges.groupBy("tree").count().selectExpr("max(count)").collect()
    )

    stride = 1
    while n_jumps and stride < max_tree_size:
        paths_and_jumps = union_all(
            [
                *path_segments,
                jumps.selectExpr(
                    "tree", "message_id AS origin", "ancestor AS message_id"
                ),
            ]
        )
        extended = join_dimension(
            paths_and_jumps, broadcast_if_small(jumps, n_jumps), _MESSAGE_KEY, "inner"
        ).selectExpr(
            "tree", "origin", "ancestor AS message_id", f"steps + {stride} AS steps"
        )
        extended, n_jumps = spool_and_count(
            extended.hint("rebalance"), "count_if(steps IS NULL)"
        )
        path_segments.append(extended.filter("steps IS NOT NULL"))
        jumps = extended.filter("steps IS NULL").selectExpr(
            "tree", "origin AS message_id", "message_id AS ancestor"
        )
        stride *= 2
    paths = join_dimension(union_all(path_segments), parent_pointers, _MESSAGE_KEY)
    return spool(
        paths.selectExpr(
            "tree",
            "origin AS leaf_id",
            "message_id",
            "steps",
            "ancestor IS NULL AS is_root",
        )
    )
