"""Merkle manifests for datasets: one root hash that commits to every row, and a short inclusion proof per row.

Rows are hashed into leaves. The leaves of each group, such as a language, form a tree whose root is the group's
subroot, and the subroots form an upper tree with the overall root. Given a trusted root, a single row or group can
be verified without access to the others.

Trees are built bottom-up, one level at a time. Each level is self-joined on the computed positions of each node's
siblings, and the first node of each sibling set emits the parent. Proofs are built top-down over the same levels.
Every join key identifies a single node, so large groups cause no skew, and texts are hashed before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlight.operators.frames import union_all
from ledgerlight.operators.joins import lookup_join, with_join_hint
from ledgerlight.operators.ranking import add_row_numbers
from ledgerlight.sources.scratch import ScratchDirectory, pin, scratch_scope

MANIFEST_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT = 2

NODE_KEYS = ["group", "position"]
EMPTY_PROOF_SQL = "cast(array() AS array<struct<before: binary, after: binary>>)"


def leaf_digest(fields: Sequence[str] = MANIFEST_FIELDS) -> Column:
    """Return the hex SHA-256 of a row's fields, each encoded as ``<byte length>:<text>``, or ``-`` if null."""
    values = (F.col(name).cast("string") for name in fields)
    length_prefixed = (
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    )
    return F.sha2(
        F.concat(*(F.coalesce(field, F.lit("-")) for field in length_prefixed)), 256
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root by hashing a leaf with the siblings at each step of its proof."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: _parent_digest(step["before"], node, step["after"]),
    )


def proof_digest(proof: Column) -> Column:
    """Return the SHA-256 of all sibling digests in a proof, ordered bottom-up and left to right."""
    siblings = F.transform(
        proof, lambda step: _to_hex(F.concat(step["before"], step["after"]))
    )
    return F.sha2(F.array_join(siblings, ""), 256)


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = MANIFEST_FIELDS,
    group: str = "lang",
    fanout: int = FANOUT,
) -> DataFrame:
    """Build one entry per row: ``doc_id``, ``group``, ``position``, ``leaf``, ``subroot``, ``root`` and ``proof``.

    Leaves are sorted by ``doc_id`` within their group, and groups in byte order, with nulls first in both. A parent
    hashes the hex digests of ``fanout`` consecutive nodes; the last parent may have fewer children, or just one. A
    group's only leaf is also its subroot, and a single subroot is also the root. ``proof`` has one step per level,
    with the sibling digests ``before`` and ``after`` the node.

    Null and empty fields hash differently, and texts are never truncated. Rows that share an id are ordered by leaf
    digest, and each duplicate row gets its own leaf. Columns other than ``fields`` and ``group`` are ignored. An
    empty input gives an empty manifest.
    """
    output_scratch = ScratchDirectory(docs.sparkSession)
    with scratch_scope(docs.sparkSession):
        group_col = F.col(group).cast("string").alias("group")
        leaves = pin(
            docs.select(
                F.col("doc_id").cast("long"),
                group_col,
                leaf_digest(fields).alias("digest"),
            )
        )
        levels, upper_levels = _build_merkle_trees(leaves, fanout)
        subroot_proofs = _paths(upper_levels, fanout).selectExpr(
            "name AS `group`", "top AS root", "proof AS upper_proof"
        )
        entries = lookup_join(
            _paths(levels, fanout),
            with_join_hint(subroot_proofs),
            ["group"],
            "left",
            nulls_match=True,
        )
        proof_sql = "concat(proof, upper_proof) AS proof"
        return output_scratch.pin(
            entries.selectExpr(
                "doc_id",
                *NODE_KEYS,
                "digest AS leaf",
                "top AS subroot",
                "root",
                proof_sql,
            )
        )


def verify_documents(
    docs: DataFrame, manifest: DataFrame, fields: Sequence[str] = MANIFEST_FIELDS
) -> DataFrame:
    """Return each row's manifest entry, the ``folded_root`` computed from its current content, and a ``verified`` flag.

    A row is matched to the entry with the same id and content, falling back to the first entry with its id. A row
    whose id is not in the manifest has a null entry and fails verification. All duplicates of a recorded row pass.
    """
    doc_digests = docs.select(
        F.col("doc_id").cast("long"), leaf_digest(fields).alias("found")
    )
    first_node = F.min(F.struct(*NODE_KEYS))
    nodes_by_content = manifest.groupBy("doc_id", F.col("leaf").alias("found")).agg(
        first_node.alias("alike")
    )
    nodes_by_id = manifest.groupBy("doc_id").agg(first_node.alias("namesake"))
    matched = lookup_join(
        doc_digests, nodes_by_content, ["doc_id", "found"], "left", nulls_match=True
    )
    matched = lookup_join(matched, nodes_by_id, ["doc_id"], "left", nulls_match=True)
    with_node_keys = matched.select(
        "doc_id",
        "found",
        *(F.coalesce("alike", "namesake")[name].alias(name) for name in NODE_KEYS),
    )
    return (
        lookup_join(
            with_node_keys, manifest.drop("doc_id"), NODE_KEYS, "left", nulls_match=True
        )
        .select(
            *manifest.columns,
            compute_root_from_proof(F.col("found"), F.col("proof")).alias(
                "folded_root"
            ),
        )
        .withColumn("verified", F.expr("coalesce(folded_root = root, false)"))
    )


def recompute_root(manifest: DataFrame, fanout: int = FANOUT) -> str | None:
    """Recompute the root from a manifest's leaves, ignoring its stored roots. Return ``None`` if it is empty.

    An inclusion proof shows that one row was recorded, but says nothing about other rows. The recomputed root equals
    the published one only if no entry has since been added, removed or had its leaf changed.
    """
    with scratch_scope(manifest.sparkSession):
        _, upper_levels = _build_merkle_trees(
            pin(manifest.selectExpr("doc_id", "`group`", "leaf AS digest")), fanout
        )
        root_row = upper_levels[-1].first()
        return root_row and root_row.digest


def diff_against_manifest(
    docs: DataFrame, manifest: DataFrame, fields: Sequence[str] = MANIFEST_FIELDS
) -> DataFrame:
    """Reconcile ``docs`` with the manifest, returning ``n_rows`` for each ``doc_id`` and ``finding``.

    Rows are matched one-to-one to entries with the same leaf, and extra copies of a matched row are ``repeated``.
    Within each id, including null, an unmatched row paired with an unmatched entry is ``altered``. Remaining rows
    are ``unrecorded`` and remaining entries are ``missing``. The result is empty if and only if both sides contain
    the same rows with the same counts. Either input may be empty.
    """
    doc_digests = docs.select(
        F.col("doc_id").cast("long"),
        leaf_digest(fields).alias("leaf"),
        F.lit(True).alias("is_row"),
    )
    all_digests = doc_digests.union(manifest.select("doc_id", "leaf", F.lit(False)))
    leaf_counts = all_digests.groupBy("doc_id", "leaf").agg(
        F.expr("count_if(is_row) AS found"), F.expr("count_if(NOT is_row) AS recorded")
    )
    mismatches = (
        leaf_counts.where("found != recorded")
        .groupBy("doc_id")
        .agg(
            F.expr("sum(if(recorded = 0, found, 0)) AS gained"),
            F.expr("sum(greatest(recorded - found, 0)) AS lost"),
            F.expr(
                "sum(if(recorded > 0, greatest(found - recorded, 0), 0)) AS repeated"
            ),
        )
    )
    findings_sql = """stack(4, 'altered', least(gained, lost), 'unrecorded', gained - lost, 'missing', lost - gained,
        'repeated', repeated) AS (finding, n_rows)"""
    return mismatches.selectExpr("doc_id", findings_sql).where("n_rows > 0")


def _build_merkle_trees(
    leaves: DataFrame, fanout: int
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Return the levels of the per-group trees and the levels of the upper tree over their subroots."""
    if fanout < 2:
        raise ValueError("A parent needs room for two children or more.")
    levels = _build_tree_levels(_assign_positions(leaves, ["doc_id", "digest"]), fanout)
    subroots = union_all(
        level.where("is_top").selectExpr("`group` AS name", "digest")
        for level in levels
    )
    return levels, _build_tree_levels(
        _assign_positions(subroots.withColumn("group", F.lit("")), ["name"]), fanout
    )


def _assign_positions(nodes: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add each node's zero-based ``position`` within its group."""
    return add_row_numbers(nodes, ["group"], order_by, "position").withColumn(
        "position", F.col("position") - 1
    )


def _build_tree_levels(nodes: DataFrame, fanout: int) -> list[DataFrame]:
    """Build and materialise each level of the per-group trees, leaves first. ``is_top`` marks the root of a tree."""
    scratch = ScratchDirectory(nodes.sparkSession)
    levels = []
    has_non_root_nodes = True
    while has_non_root_nodes:
        level, has_non_root_nodes = scratch.pin_measured(
            _with_siblings(nodes, fanout), F.count_if(~F.col("is_top"))
        )
        levels.append(level)
        nodes = level.where(f"position % {fanout} = 0 AND NOT is_top").select(
            "group",
            F.expr(f"position div {fanout} AS position"),
            _parent_digest(F.col("before"), F.col("digest"), F.col("after")).alias(
                "digest"
            ),
        )
    return levels


def _with_siblings(nodes: DataFrame, fanout: int) -> DataFrame:
    """Add the sibling digests ``before`` and ``after`` each node, using ``fanout - 1`` self-joins."""
    child_index = f"int(position % {fanout})"
    joined, shifts = nodes, range(1, fanout)
    for shift in shifts:
        # Key each digest by the position ``shift`` places earlier, wrapping around within the sibling set.
        target_position = (
            "position ^ 1"
            if fanout == 2
            else f"position - {child_index} + pmod({child_index} - {shift}, {fanout})"
        )
        shifted_nodes = nodes.selectExpr(
            "`group`", f"{target_position} AS position", f"digest AS sibling_{shift}"
        )
        joined = lookup_join(joined, shifted_nodes, NODE_KEYS, "left", nulls_match=True)
    siblings = f"array({', '.join(f'sibling_{shift}' for shift in shifts)})"
    return joined.selectExpr(
        *nodes.columns,
        f"unhex(array_join(slice({siblings}, {fanout} - {child_index}, {child_index}), '')) AS before",
        f"unhex(array_join(slice({siblings}, 1, {fanout - 1} - {child_index}), '')) AS after",
        "position = 0 AND sibling_1 IS NULL AS is_top",
    )


def _paths(levels: Sequence[DataFrame], fanout: int) -> DataFrame:
    """Return the leaf level with each node's tree root (``top``) and inclusion ``proof``.

    Each node extends its parent's proof, so the total row count across levels is about twice the number of leaves.
    """
    paths = levels[-1].selectExpr("*", "digest AS top", f"{EMPTY_PROOF_SQL} AS proof")
    for level in reversed(levels[:-1]):
        parents = paths.selectExpr("`group`", "position AS parent", "top", "proof")
        children = level.withColumn("parent", F.expr(f"position div {fanout}"))
        paths = lookup_join(
            children, parents, ["group", "parent"], "left", nulls_match=True
        ).selectExpr(
            *level.columns,
            "if(is_top, digest, top) AS top",
            f"if(is_top, {EMPTY_PROOF_SQL}, concat(array(struct(before, after)), proof)) AS proof",
        )
    return paths


def _parent_digest(
    left_siblings: Column, node: Column, right_siblings: Column
) -> Column:
    return F.sha2(F.concat(_to_hex(left_siblings), node, _to_hex(right_siblings)), 256)


def _to_hex(digests: Column) -> Column:
    return F.lower(F.hex(digests))
