"""A Merkle tree over a dataset that provides a compact inclusion proof for every row.

Leaves are ranked by group and id. Each group has its own subtree, and a top-level tree combines their roots (the
*subroots*). Every node is labelled with the interval [``lo``, ``hi``) of leaf ranks it covers, forming a nested set
model: a node's ancestors are the nodes whose interval contains its own, and its siblings cover the remainder of its
parent's interval.

Each level is stored as a table. Nodes are joined to their ancestors top-down with an interval containment join,
bucketed by level and sibling group. A bucket holds at most ``fan_out`` nodes, so neither the root nor a very large
group becomes a hot key.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    asc_nulls_first,
    asc_nulls_last,
    bool_and,
    broadcast,
    coalesce,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    flatten,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
)

from shelfcast.functions.values import as_column
from shelfcast.operators.joins import lookup, union_all
from shelfcast.sources.commits import Commit, require_latest_commit, new_commit
from shelfcast.sources.location import Location
from shelfcast.sources.scratch import materialize

FAN_OUT = 8
DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_PROOF_SCHEMA = "array<struct<left: array<string>, right: array<string>>>"
# monotonically_increasing_id() stores the row number in this many low bits and the partition id above them.
_ROW_BITS = 33


def leaf_digest(fields: Sequence[Column | str] = DOCUMENT_FIELDS) -> Column:
    """Return the hex SHA-256 of the fields, each encoded as ``<UTF-8 length>:<text>``, or as ``-`` if null."""
    strings = (as_column(field).cast("string") for field in fields)
    prefixed = (
        concat(octet_length(value).cast("string"), lit(":"), value) for value in strings
    )
    return sha2(concat(*(coalesce(field, lit("-")) for field in prefixed)), 256)


def compute_root_from_proof(
    leaf: Column | str, proof: Column | str = "proof"
) -> Column:
    """Recompute the root from a leaf digest and a proof. It matches the manifest only if the proof is for that leaf."""

    def hash_with_siblings(node: Column, step: Column) -> Column:
        return _combine_digests(concat(step["left"], array(node), step["right"]))

    return aggregate(proof, leaf, hash_with_siblings)


def proof_digest(proof: Column | str = "proof") -> Column:
    """Hash all sibling digests in a proof, ordered from leaf to root and from left to right."""
    return _combine_digests(
        flatten(transform(proof, lambda step: concat(step["left"], step["right"])))
    )


@dataclass(frozen=True)
class MerkleManifest:
    """A persisted Merkle tree. If a build is interrupted, the previous version stays current."""

    commit: Commit

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        folder: Location,
        fields: Sequence[str] = DOCUMENT_FIELDS,
        group_col: str = "lang",
        extra_cols: Sequence[Column | str] = (),
        fan_out: int = FAN_OUT,
    ) -> Self:
        """Hash each row's ``fields`` in full, in a single scan, and write the tree with the narrow ``extra_cols``.

        Groups are sorted in ascending byte order with nulls first, and their leaves by ``doc_id``. On each level,
        every ``fan_out`` consecutive nodes (possibly fewer at the end) are hashed into a parent until one node
        remains. A single-node tree is its own root.

        Every row becomes a leaf, including duplicates. Null ids sort last, and ties are broken by digest. Null and
        empty fields hash differently. An empty table has no root and no proofs.
        """
        if fan_out < 2:
            raise ValueError("a node needs room for at least two children")
        columns = [
            F.col(group_col).alias("group"),
            leaf_digest(fields).alias("digest"),
            struct("doc_id", *extra_cols),
        ]
        hashed = documents.select(*columns).toDF("group", "digest", "kept")
        ranked = _with_global_rank(
            hashed, asc_nulls_first("group"), asc_nulls_last("kept.doc_id"), "digest"
        )
        groups = materialize(
            ranked.groupBy("group").agg(
                F.min("rank").alias("tree"), count("*").alias("width")
            )
        )
        n_groups, max_width = groups.agg(count("*"), F.max("width")).first()
        subroot_level = max(1, _tree_height(max_width or 0, fan_out))
        root_level = subroot_level + _tree_height(n_groups, fan_out)

        label_exprs = (
            "rank AS lo",
            "rank + 1 AS hi",
            "tree",
            "rank - tree AS position",
            "width",
        )
        nodes = lookup(ranked, groups, ["group"], "inner").selectExpr(
            "kept", "digest", *label_exprs
        )
        levels = {"subroot_level": subroot_level, "root_level": root_level}
        with new_commit(
            folder, fields=list(fields), fan_out=fan_out, **levels
        ) as commit:
            for level in range(root_level + 1):
                commit.write_table(
                    _level_table_name(level),
                    (
                        _subroots_to_leaves(nodes, n_groups)
                        if level == subroot_level
                        else nodes
                    ),
                )
                nodes = _build_parent_level(
                    commit.read_table(_level_table_name(level)), fan_out
                )
        return cls(commit)

    @classmethod
    def load(cls, folder: Location) -> Self:
        """Load the latest committed manifest from ``folder``."""
        return cls(require_latest_commit(folder))

    def root(self) -> str | None:
        """Return the root digest, or None if the dataset is empty."""
        root_row = self.nodes(self.commit.manifest["root_level"]).first()
        return root_row and root_row.digest

    def nodes(self, level: int) -> DataFrame:
        """Return the nodes of one level with their ``digest``, ``lo`` and ``hi``. Level 0 holds the leaves."""
        return self.commit.read_table(_level_table_name(level))

    def proofs(self) -> DataFrame:
        """Return each row's ``doc_id``, extra columns, ``rank``, ``leaf``, ``subroot``, ``root`` and ``proof``.

        A proof has one step per ancestor, from leaf to root, holding the ``left`` and ``right`` sibling digests.
        """
        metadata = self.commit.manifest
        root_cols = {
            "root": F.col("digest"),
            "subroot": F.col("digest"),
            "proof": array().cast(_PROOF_SCHEMA),
        }
        proofs_df = self.nodes(metadata["root_level"]).withColumns(root_cols)
        for level in reversed(range(metadata["root_level"])):
            proofs_df = _attach_ancestors(
                self.nodes(level), proofs_df, metadata["fan_out"]
            )
            if level == metadata["subroot_level"]:
                proofs_df = proofs_df.withColumn("subroot", F.col("digest"))
        return proofs_df.selectExpr(
            "kept.*", "lo AS rank", "digest AS leaf", "subroot", "root", "proof"
        )

    def audit(self, df: DataFrame, trusted_root: str | None = None) -> DataFrame:
        """Reconcile ``df`` against the manifest, returning one row per ``doc_id`` found on either side.

        ``recorded`` and ``presented`` are the row counts in the manifest and in ``df``. ``status`` is "intact" if
        both sides have the same rows with the same counts, and otherwise "missing", "added" or "changed". It is
        "unproven" if a recorded leaf fails verification against ``trusted_root`` (the stored root by default), which
        means the manifest itself has been altered. Null ids are grouped as one id. If one side is empty, every id is
        reported as missing or added.
        """
        is_proven = (
            compute_root_from_proof("leaf")
            .eqNullSafe(lit(trusted_root or self.root()))
            .alias("is_proven")
        )
        presented = df.select(
            "doc_id", leaf_digest(self.commit.manifest["fields"]).alias("leaf")
        )
        combined = union_all(
            [self.proofs().select("doc_id", "leaf", is_proven), presented]
        )
        all_proven = bool_and("is_proven").alias("is_proven")
        counts = {
            "recorded": count("is_proven"),
            "presented": count_if(isnull("is_proven")),
        }
        by_leaf = combined.groupBy("doc_id", "leaf").agg(
            all_proven, *(col.alias(name) for name, col in counts.items())
        )
        counts_match = expr("bool_and(recorded = presented) AS agrees")
        by_id = by_leaf.groupBy("doc_id").agg(
            all_proven, counts_match, *(F.sum(name).alias(name) for name in counts)
        )
        status = (
            when(~F.col("is_proven"), "unproven")
            .when(F.col("agrees"), "intact")
            .when(F.col("presented") == 0, "missing")
            .when(F.col("recorded") == 0, "added")
            .otherwise("changed")
        )
        return by_id.select("doc_id", *counts, status.alias("status"))


def _level_table_name(level: int) -> str:
    return f"level_{level}"


def _combine_digests(digests: Column) -> Column:
    return sha2(array_join(digests, ""), 256)


def _tree_height(n_leaves: int, fan_out: int) -> int:
    return next(height for height in range(64) if fan_out**height >= n_leaves)


def _with_global_rank(df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Add a zero-based global ``rank``. Partitions are sorted in parallel; only their row counts go to one task."""
    # Materialize because range partitioning rereads its input to sample the boundaries. The unique id is a
    # tiebreaker that lets identical rows be split across partitions.
    df = materialize(df.withColumn("place", monotonically_increasing_id()))
    sorted_df = df.repartitionByRange(*sort_cols, "place").sortWithinPartitions(
        *sort_cols
    )
    indexed = materialize(sorted_df.withColumn("place", monotonically_increasing_id()))
    indexed = indexed.withColumn("slice", shiftright("place", _ROW_BITS))
    start = F.sum("count").over(Window.orderBy("slice")) - F.col("count")
    offsets = (
        indexed.groupBy("slice")
        .count()
        .select("slice", (start - shiftleft("slice", _ROW_BITS)).alias("shift"))
    )
    ranked = indexed.join(broadcast(offsets), "slice").withColumn(
        "rank", F.col("place") + F.col("shift")
    )
    return ranked.drop("slice", "place", "shift")


def _sibling_group(fan_out: int) -> Column:
    """Return the key shared by sibling nodes, derived from their ``tree`` and their ``position`` within its level."""
    return struct("tree", expr(f"position DIV {fan_out}").alias("run"))


def _build_parent_level(nodes: DataFrame, fan_out: int) -> DataFrame:
    """Aggregate nodes into parents. Shorter trees carry their root up unchanged, so all trees end on the same level."""
    children = sort_array(collect_list(struct("lo", "hi", "digest"))).alias("children")
    sibling_groups = nodes.groupBy(_sibling_group(fan_out).alias("bucket"), "width")
    digests = F.col("children.digest")
    return sibling_groups.agg(
        F.min("lo").alias("lo"), F.max("hi").alias("hi"), children
    ).withColumns(
        {
            "digest": when(F.col("width") == 1, digests[0]).otherwise(
                _combine_digests(digests)
            ),
            "tree": F.col("bucket.tree"),
            "position": F.col("bucket.run"),
            "width": expr(f"(width + {fan_out - 1}) DIV {fan_out}"),
        }
    )


def _subroots_to_leaves(subroots: DataFrame, n_groups: int) -> DataFrame:
    """Relabel the subroots as the leaves of the top-level tree."""
    leaf_cols = {
        "tree": lit(0).cast("long"),
        "position": F.col("rank"),
        "width": lit(n_groups).cast("long"),
    }
    return _with_global_rank(subroots, "lo").withColumns(leaf_cols).drop("rank")


def _attach_ancestors(nodes: DataFrame, parents: DataFrame, fan_out: int) -> DataFrame:
    """Join each node to its parent, inheriting ``root`` and ``subroot`` and extending ``proof`` by one step."""
    parent = F.col("parent")
    lo = F.col("lo")
    hi = F.col("hi")
    join_condition = (
        (_sibling_group(fan_out) == parent["bucket"])
        & (parent["lo"] <= lo)
        & (hi <= parent["hi"])
    )
    # Use a sort-merge join, never a broadcast: levels grow with the dataset, and proofs make them far larger than
    # their file sizes suggest.
    joined = nodes.join(
        parents.select(struct("*").alias("parent")).hint("merge"), join_condition
    )
    left = F.filter(parent["children"], lambda child: child["hi"] <= lo)[
        "digest"
    ].alias("left")
    right = F.filter(parent["children"], lambda child: child["lo"] >= hi)[
        "digest"
    ].alias("right")
    extended_proof = array_prepend(parent["proof"], struct(left, right))
    proof = when(F.col("width") == 1, parent["proof"]).otherwise(extended_proof)
    return joined.select(
        *nodes.columns, "parent.root", "parent.subroot", proof.alias("proof")
    )
