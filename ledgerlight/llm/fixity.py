"""Fixity (integrity) audit of replicated WARC archives using Merkle trees.

The leaves of an archive's tree are the SHA-256 digests of its records. Each internal node hashes, in order,
the children that start within one byte range, and the ranges widen at each level up to a single root. Matching
roots prove that replicas are identical. Where roots differ, the audit descends only into the mismatched
branches until it identifies the damaged records.

Each task streams one byte range of one archive through the hasher, so only digests are shuffled. A task has to guess
its first record boundary, and a page that embeds a WARC record can cause a false match. Each guess is therefore checked
against the end of the preceding ranges, and misaligned ranges are re-read, so the trees match a sequential read.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from hashlib import sha256
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerlight.llm.warc import ArchiveReader, WarcRecord, list_archives
from ledgerlight.operators.frames import to_struct_type, union_all
from ledgerlight.operators.joins import lookup_join, with_join_hint
from ledgerlight.sources import raw
from ledgerlight.sources.scratch import ScratchDirectory, pin

# A level-n node covers the offsets that differ only in their lowest RANGE_BITS[n] bits. Level 0 is a single record.
RANGE_BITS = (0, 16, 21, 26, 62)
ROOT_LEVEL = len(RANGE_BITS) - 1
FILE_KEYS = ["replica", "archive", "uri"]
RANGE_KEYS = [*FILE_KEYS, "start"]
# ``start`` is the first byte of a range, and ``begin`` is the offset of the first record in that range.
SUBTREE_SCHEMA = """replica string, archive string, uri string, start long, begin long,
    level int, node long, length long, digest binary, url string"""


class MerkleNode(NamedTuple):
    level: int
    node: int
    length: int
    digest: bytes
    url: str | None = None


def audit_folders(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """Audit the archives in several folders, given as a mapping from replica name to folder."""
    listings = [
        list_archives(spark, folder).withColumn("replica", F.lit(name))
        for name, folder in folders.items()
    ]
    return audit(union_all(listings), list(folders))


def audit(archives: DataFrame, replicas: Sequence[str]) -> DataFrame:
    """Hash the ``n_bytes`` at the ``uri`` of each ``replica`` and ``archive``; return the ``compare_trees`` report."""
    return compare_trees(build_merkle_trees(archives), replicas)


def build_merkle_trees(
    archives: DataFrame, task_level: int = ROOT_LEVEL - 1
) -> DataFrame:
    """Return the Merkle tree nodes of all archives. Once saved, they can replace their replica in later audits.

    Each task reads the byte range of one node at ``task_level``. A null ``uri`` or ``n_bytes`` means that the archive
    is missing from the replica, and a null archive name is treated as an empty string. An empty file yields a root
    with no children, unparseable bytes still form a leaf, and input rows are deduplicated. Other columns are ignored.
    Empty input gives empty output.
    """
    scratch = ScratchDirectory(archives.sparkSession)
    normalised = archives.selectExpr(
        "string(replica)", "coalesce(string(archive), '')", "uri", "bigint(n_bytes)"
    )
    files = normalised.toDF(*FILE_KEYS, "size").dropna().distinct()
    levels = [_build_subtrees(files, task_level, scratch)]
    for level in range(task_level + 1, ROOT_LEVEL + 1):
        children = levels[-1].where(F.col("level") == level - 1)
        if level == ROOT_LEVEL:
            children = union_all(
                [
                    children,
                    files.where("size = 0").selectExpr(
                        *FILE_KEYS, "0L AS node", "0L AS length"
                    ),
                ]
            )
        levels.append(scratch.pin(_build_parent_level(children, level)))
    return union_all(levels).select("replica", "archive", *MerkleNode._fields)


def build_subtree(
    reader: ArchiveReader,
    begin: int = 0,
    stop: int | None = None,
    top: int = ROOT_LEVEL,
) -> list[MerkleNode]:
    """Build the nodes up to level ``top`` for a range of records.

    Each hash input is prefixed with its level, so a leaf cannot be mistaken for an internal node.
    """
    nodes = level_nodes = [
        _build_leaf_node(reader, record) for record in reader.records(begin, stop)
    ]
    for level in range(1, top + 1):
        by_parent = groupby(
            level_nodes, lambda child: child.node >> _fanout_bits(child.level)
        )
        level_nodes = [
            _build_parent_node(level, node_id, list(children))
            for node_id, children in by_parent
        ]
        nodes = nodes + level_nodes
    return nodes


def _build_subtrees(files: DataFrame, top: int, scratch: ScratchDirectory) -> DataFrame:
    """Build all nodes up to level ``top``, each tagged with the ``start`` of its byte range."""
    stride = 1 << RANGE_BITS[top]
    schema = to_arrow_schema(to_struct_type(SUBTREE_SCHEMA))

    def hash_range(
        replica: str, archive: str, uri: str, size: int, start: int, begin: int | None
    ) -> Iterator[pa.RecordBatch]:
        with raw.open_with_size_check(uri, size) as file:
            reader = ArchiveReader(file)
            stop = min(start + stride, size)
            if begin is None:
                begin = (
                    candidate.offset
                    if (candidate := reader.first_readable(start, stop))
                    else stop
                )
            if nodes := build_subtree(reader, begin, stop, top):
                range_columns = [
                    pa.repeat(value, len(nodes))
                    for value in (replica, archive, uri, start, begin)
                ]
                yield pa.record_batch(
                    [*range_columns, *map(list, zip(*nodes))], schema=schema
                )

    def read_ranges(ranges: DataFrame) -> DataFrame:
        return scratch.pin(
            raw.read_distributed(ranges, num_tasks, hash_range, SUBTREE_SCHEMA),
            ["level"],
        )

    ranges = files.where("size > 0").selectExpr(
        "*", f"explode(sequence(0L, size - 1, {stride}L)) AS start"
    )
    totals = F.expr(
        f"array(count(*), coalesce(sum(least(size - start, {stride}L)), 0), count_if(start > 0))"
    )
    ranges, (*workload, num_pending) = scratch.pin_measured(
        ranges.selectExpr("*", "if(start = 0, 0L, null) AS begin"), totals
    )
    num_tasks = raw.estimate_num_tasks(files.sparkSession, *workload)
    nodes = read_ranges(ranges)
    while num_pending:
        misaligned, num_pending = scratch.pin_counted(
            _find_misaligned_ranges(ranges, nodes.where(F.col("level") == top), stride)
        )
        if num_pending:
            num_tasks = raw.estimate_num_tasks(
                files.sparkSession, num_pending, num_pending * stride
            )
            nodes = lookup_join(
                nodes, misaligned.select(*RANGE_KEYS), RANGE_KEYS, "anti"
            ).unionByName(read_ranges(misaligned))
    return nodes


def _find_misaligned_ranges(
    ranges: DataFrame, subtree_roots: DataFrame, stride: int
) -> DataFrame:
    """Return the ranges that do not begin where the preceding ones end, with ``begin`` set to that end offset.

    Each pass fixes at least the first misaligned range of every archive.
    """
    preceding = (
        Window.partitionBy(*FILE_KEYS)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = ranges.drop("begin").join(
        subtree_roots.select(*RANGE_KEYS, "begin", "length"), RANGE_KEYS, "left"
    )
    spans = spans.withColumn(
        "reached", F.max(F.col("begin") + F.col("length")).over(preceding)
    )
    expected_begin = f"if(reached < least(start + {stride}L, size), reached, null)"
    misaligned = spans.where(f"reached >= start AND NOT begin <=> {expected_begin}")
    return misaligned.selectExpr(*FILE_KEYS, "size", "start", "reached AS begin")


def _build_parent_level(children: DataFrame, level: int) -> DataFrame:
    """DataFrame equivalent of ``_build_parent_node``, for children built by different tasks.

    A root has one child for every 64 MB of its archive.
    """
    payload_hex = "array_join(sort_array(collect_list(lpad(hex(node), 16, '0') || hex(digest))), '')"
    by_parent = children.groupBy(
        *FILE_KEYS, F.shiftright("node", _fanout_bits(level - 1)).alias("parent")
    )
    digest = F.expr(
        f"unhex(sha2(unhex('{level:02x}' || {payload_hex}), 256)) AS digest"
    )
    parents = by_parent.agg(
        F.lit(level).alias("level"), F.sum("length").alias("length"), digest
    )
    return parents.withColumnRenamed("parent", "node")


def _build_leaf_node(reader: ArchiveReader, record: WarcRecord) -> MerkleNode:
    hasher = sha256(b"\0")
    for block in reader.blocks(record):
        hasher.update(block)
    return MerkleNode(
        0,
        record.offset,
        record.length,
        hasher.digest(),
        record.fields.get("warc-target-uri"),
    )


def _fanout_bits(level: int) -> int:
    return RANGE_BITS[level + 1] - RANGE_BITS[level]


def _build_parent_node(
    level: int, node_id: int, children: list[MerkleNode]
) -> MerkleNode:
    payload = b"".join(child.node.to_bytes(8) + child.digest for child in children)
    return MerkleNode(
        level,
        node_id,
        sum(child.length for child in children),
        sha256(bytes([level]) + payload).digest(),
    )


def compare_trees(trees: DataFrame, replicas: Sequence[str]) -> DataFrame:
    """Return one row per archive for each of the ``replicas``, plus one row per damaged record.

    The ``expected`` version is chosen by majority vote among the replicas that hold the archive. For ``scope``
    archive, the ``finding`` is ``intact``, ``damaged`` or ``absent``. For ``scope`` record, at an ``offset``, it is
    ``altered``, ``missing``, ``unexpected``, or ``moved`` for an intact record shifted by an insertion or
    deletion. If no version of a record has a majority, every replica holding the archive is ``disputed``.
    Duplicate trees count once, and trees of other replicas are ignored.
    """
    nodes = trees.where(F.col("replica").isin(list(replicas)))
    version = F.struct("replica", "digest", "length", "url")
    roots = (
        nodes.where(F.col("level") == ROOT_LEVEL)
        .groupBy("archive", "node")
        .agg(F.collect_set(version).alias("versions"))
    )
    roots = roots.withColumn("holders", F.array_distinct("versions.replica"))

    is_mismatch = (
        "size(array_distinct(versions.digest)) > 1 OR size(versions) < size(holders)"
    )
    mismatches = roots.where(is_mismatch)
    for level in reversed(range(ROOT_LEVEL)):
        parents = with_join_hint(
            mismatches.select("archive", F.col("node").alias("parent"), "holders")
        )
        children = nodes.where(F.col("level") == level).withColumn(
            "parent", F.shiftright("node", _fanout_bits(level))
        )
        mismatches = (
            lookup_join(children, parents, ["archive", "parent"])
            .groupBy("archive", "node", "holders")
            .agg(F.collect_set(version).alias("versions"))
            .where(is_mismatch)
        )

    by_record = pin(
        _format_report(
            _classify_findings(_majority_vote(mismatches, F.col("holders"))), "record"
        )
    )
    # Replicas damaged in different places may have no majority root, so derive their status from record-level votes.
    damage_flags = by_record.groupBy("replica", "archive").agg(
        F.expr("bool_or(finding != 'disputed') AS outvoted")
    )
    by_archive = _majority_vote(
        roots, F.lit(list(replicas)).cast("array<string>")
    ).join(damage_flags, ["replica", "archive"], "left")
    return _format_report(
        by_archive.withColumn("finding", F.expr(_ARCHIVE_FINDING_SQL)), "archive"
    ).union(by_record)


_ARCHIVE_FINDING_SQL = """CASE WHEN found IS NULL THEN 'absent' WHEN outvoted THEN 'damaged'
    WHEN NOT outvoted THEN 'disputed' ELSE 'intact' END"""
_RECORD_FINDING_SQL = """CASE WHEN NOT decided THEN 'disputed' WHEN moved THEN 'moved'
    WHEN found IS NULL THEN 'missing' WHEN expected IS NULL THEN 'unexpected' ELSE 'altered' END"""


def _majority_vote(nodes: DataFrame, replicas: Column) -> DataFrame:
    """Return each replica's ``found`` version and the ``expected`` one. A replica missing a node votes against it."""
    majority = "filter(sort_array(versions), v -> 2 * size(filter(versions, w -> w.digest = v.digest)) > size(holders))"
    return (
        nodes.withColumn("expected", F.get(F.expr(majority), 0))
        .withColumn(
            "decided",
            F.expr("expected IS NOT NULL OR 2 * size(versions) < size(holders)"),
        )
        .withColumn("replica", F.explode(replicas))
        .withColumn(
            "found",
            F.explode_outer(F.expr("filter(versions, v -> v.replica = replica)")),
        )
        .drop("versions", "holders")
    )


def _classify_findings(votes: DataFrame) -> DataFrame:
    """Assign a ``finding`` to each record where a replica differs from the majority or there is no majority.

    A record that is missing at one offset and present at another is classified as moved and reported once, at its
    new offset. Identical records are matched one to one. Only the unmatched records are compared by offset.
    """
    group_keys = ["replica", "archive", "decided"]
    unpivot_expr = "inline(array(struct(true AS held, found AS version), struct(false AS held, expected AS version)))"
    unpivoted = votes.where(
        "NOT (decided AND found.digest <=> expected.digest)"
    ).selectExpr(*group_keys, "node", unpivot_expr)
    unpivoted = unpivoted.where("version IS NOT NULL OR NOT decided").withColumn(
        "digest", F.col("version.digest")
    )

    digest_window = Window.partitionBy(*group_keys, "digest")
    num_pairs = F.least(
        F.count_if("held").over(digest_window),
        F.count_if(~F.col("held")).over(digest_window),
    )
    row_num = F.row_number().over(
        Window.partitionBy(*group_keys, "digest", "held").orderBy("node")
    )
    return (
        unpivoted.withColumn("moved", F.col("decided") & (row_num <= num_pairs))
        .where("held OR NOT moved")
        .groupBy(*group_keys, "node", "moved")
        .agg(
            F.expr("max(if(held, version, null)) AS found"),
            F.expr("max(if(moved OR NOT held, version, null)) AS expected"),
        )
        .withColumn("finding", F.expr(_RECORD_FINDING_SQL))
    )


def _format_report(findings: DataFrame, scope: str) -> DataFrame:
    return findings.selectExpr(
        "replica",
        "archive",
        f"'{scope}' AS scope",
        "finding",
        "node AS offset",
        "coalesce(found.length, expected.length) AS length",
        "coalesce(expected.url, found.url) AS url",
        "lower(hex(expected.digest)) AS expected",
        "lower(hex(found.digest)) AS found",
    )
