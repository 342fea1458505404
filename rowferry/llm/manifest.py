"""Merkle manifests: one root hash for a whole dataset, and an inclusion proof for each row.

Digests are SHA-256 in lowercase hex, and are hashed in that text form. The leaves of each group form a tree: while
several nodes remain, each run of `arity` consecutive nodes is replaced by the hash of their concatenation, even if the
last run is a single node. The final node is the group's *subroot*. The subroots form the top-level tree the same way.

Trees are partitioned into *superblocks*, subtrees of a few levels that fit in one task. The bottom-up pass propagates
only their roots. The top-down pass cogroups each superblock's nodes with the sibling hashes on its path to the root.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    count,
    expr,
    ifnull,
    isnotnull,
    left,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    substr,
    zip_with,
)

from rowferry.llm.corpus import (
    column,
    get_shuffle_partitions,
    get_unused_column_name,
    stage,
)
from rowferry.operators.joins import lookup
from rowferry.operators.numbering import number_rows

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_DIGEST_CHARS = 64

# Id of the top-level tree over the subroots. Group trees are numbered from 0.
_TOP_TREE_ID = -1

_BLOCK_KEY_COLUMNS = ["tree", "block"]
_PROOF_SCHEMA = "proof array<string>, places array<int>, subroot string, root string, folded_root string"


@dataclass(frozen=True)
class TreeShape:
    """Tree layout: up to `arity` children per node. `block_levels`, the superblock height, does not affect results."""

    arity: int = 8
    block_levels: int = 4

    def __post_init__(self) -> None:
        if self.arity < 2 or self.block_levels < 1:
            raise ValueError(
                "a node needs room for two children, and a superblock one level"
            )

    @property
    def block_size(self) -> int:
        return self.arity**self.block_levels

    def reduce(self, digests: list[str], width: int) -> list[list[str]]:
        """Return the levels of one superblock, from `digests` up to its root, in a tree that is `width` nodes wide."""
        levels = [digests]
        while width > 1 and len(levels) <= self.block_levels:
            children = levels[-1]
            levels.append(
                [
                    _digest("".join(children[i : i + self.arity]))
                    for i in range(0, len(children), self.arity)
                ]
            )
            width = -(-width // self.arity)
        return levels

    def prove(
        self, digests: list[str], width: int, proof: list[str], child_indices: list[int]
    ) -> list[tuple]:
        """Return the (proof, child indices) of each of a superblock's `digests`, given those of the superblock root."""
        paths = [(proof, child_indices)]
        for level in reversed(self.reduce(digests, width)[:-1]):
            parent_paths, paths = paths, []
            for i in range(len(level)):
                parent_index, child_index = divmod(i, self.arity)
                siblings = "".join(
                    level[i - child_index : i]
                    + level[i + 1 : i - child_index + self.arity]
                )
                paths.append(
                    (
                        [siblings, *parent_paths[parent_index][0]],
                        [child_index, *parent_paths[parent_index][1]],
                    )
                )
        return paths


def compute_leaf_digest(fields: Sequence[Column]) -> Column:
    """Hash `fields` with SHA-256, encoding each unambiguously as `<UTF-8 byte count>:<text>`, or `-` if null."""
    texts = (field.cast("string") for field in fields)
    encoded = (
        ifnull(concat(octet_length(text).cast("string"), lit(":"), text), lit("-"))
        for text in texts
    )
    return sha2(concat(*encoded), 256)


def fold_proof(leaf: Column, proof: Column, child_indices: Column) -> Column:
    """Recompute the root from a leaf by inserting the current digest among its siblings and hashing at each level."""

    def hash_parent(node: Column, step: Column) -> Column:
        offset = step["place"] * _DIGEST_CHARS
        siblings = step["siblings"]
        return sha2(
            concat(left(siblings, offset), node, substr(siblings, offset + 1)), 256
        )

    steps = zip_with(
        proof,
        child_indices,
        lambda siblings, index: struct(
            siblings.alias("siblings"), index.alias("place")
        ),
    )
    return aggregate(steps, leaf, hash_parent)


def build_manifest(
    docs: DataFrame,
    *,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    group_col: str = "lang",
    id_col: str = "doc_id",
    presented: Mapping[str, str] | None = None,
    shape: TreeShape = TreeShape(),
) -> DataFrame:
    """Build a Merkle manifest with one row per document.

    The output has the id and group columns, `leaf`, `subroot`, `root`, `proof`, `places`, `folded_root` and `verified`.

    `leaf` is the `compute_leaf_digest` of `fields`. For each level up to the root, `proof` holds the sibling hashes
    concatenated left to right, and `places` holds the node's index among them. `folded_root` is the root recomputed
    from the proof, and `verified` is whether it matches `root`. `presented` maps fields to columns with their current
    values, for example in a copy. The root is then recomputed from those values, so exactly the modified rows fail.

    Groups are ordered by value (strings by their UTF-8 bytes) and leaves by id and then digest, nulls first. Each
    duplicate row gets its own leaf, and a null text differs from an empty one. An empty input has no root and returns
    no rows. Other columns are ignored, and no text is shuffled.
    """
    leaf = compute_leaf_digest([column(name) for name in fields])
    presented_leaf = (
        compute_leaf_digest([column(presented.get(name, name)) for name in fields])
        if presented
        else lit(None)
    )
    digests_df = docs.select(
        column(id_col), column(group_col), leaf, presented_leaf.cast("string")
    )
    leaves_df, max_width, num_trees = _assign_leaf_positions(
        digests_df.toDF("id", "group", "digest", "shown")
    )
    proofs_df = _build_merkle_proofs(leaves_df, max_width, num_trees, shape)
    return proofs_df.select(
        col("id").alias(id_col),
        col("group").alias(group_col),
        col("digest").alias("leaf"),
        *("subroot", "root", "proof", "places", "folded_root"),
        (col("folded_root") == col("root")).alias("verified"),
    )


def verify_documents(
    docs: DataFrame,
    manifest: DataFrame,
    root: str,
    *,
    fields: Sequence[str] = DOCUMENT_FIELDS,
) -> DataFrame:
    """Add `verified`: whether the stored `manifest` proves that the row belongs to the dataset with this `root`.

    Only the root has to be trusted, and `docs` may be any subset of the dataset. Verification fails for modified or
    unknown rows, and for rows whose proof is forged or missing.
    """
    computed_root = fold_proof(col("leaf"), col("proof"), col("places"))
    leaf_col = get_unused_column_name(docs, "_proven")
    verified_df = (
        manifest.where(computed_root == root)
        .select(col("leaf").alias(leaf_col))
        .distinct()
    )
    joined_df = docs.join(
        verified_df,
        compute_leaf_digest([column(field) for field in fields]) == col(leaf_col),
        "left",
    )
    return joined_df.withColumn("verified", isnotnull(leaf_col)).drop(leaf_col)


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _fold_proof_locally(
    node: str, proof: Sequence[str], child_indices: Sequence[int]
) -> str:
    for siblings, child_index in zip(proof, child_indices):
        offset = child_index * _DIGEST_CHARS
        node = _digest(siblings[:offset] + node + siblings[offset:])
    return node


def _assign_leaf_positions(leaves_df: DataFrame) -> tuple[DataFrame, int, int]:
    """Add each leaf's `tree`, `position` and tree `width`, and return (leaves, maximum width, number of trees).

    All leaves are numbered by a single range-partitioned sort, so a dominant group does not cause skew.
    """
    # The row id is only a tiebreaker that lets the sort spread duplicate rows across partitions.
    staged_df = stage(leaves_df.withColumn("copy", monotonically_increasing_id())).table
    numbered_df = number_rows(
        staged_df, ["group", "id", "digest", "shown", "copy"], "number"
    )
    group_ranges_df = numbered_df.groupBy("group").agg(
        F.min("number").alias("first"), count("*").alias("width")
    )
    group_ranges_df, num_trees, metrics = stage(group_ranges_df, widest=F.max("width"))
    positioned_df = lookup(
        numbered_df,
        number_rows(group_ranges_df, ["first"], "tree"),
        "group",
        null_safe=True,
    )
    positioned_df = positioned_df.selectExpr(
        *leaves_df.columns, "tree - 1 AS tree", "number - first AS position", "width"
    )
    return positioned_df, metrics["widest"] or 0, num_trees


def _build_merkle_proofs(
    nodes_df: DataFrame, max_width: int, num_trees: int | None, shape: TreeShape
) -> DataFrame:
    """Add an inclusion proof to each node (tree, position, width, digest, shown, ...) of one tree level.

    `num_trees` is the number of group trees, or None once the recursion reaches the top-level tree. The superblock
    roots form a higher level with thousands of times fewer nodes, whose proofs are built recursively.
    """
    # An explicit partition count stops AQE from coalescing partitions that are small but slow to hash.
    num_partitions = get_shuffle_partitions(nodes_df)
    nodes_df = nodes_df.withColumn(
        "block", expr(f"position div {shape.block_size}")
    ).repartition(num_partitions, *_BLOCK_KEY_COLUMNS)
    block_roots_df = _compute_block_roots(nodes_df, shape)
    if max_width > shape.block_size:
        next_level_df = block_roots_df.selectExpr(
            "*", "below_tree AS tree", "below_block AS position", "blocks AS width"
        )
        block_proofs_df = _build_merkle_proofs(
            stage(next_level_df).table,
            -(-max_width // shape.block_size),
            num_trees,
            shape,
        )
    elif num_trees is not None:
        top_tree_df = block_roots_df.selectExpr(
            "*",
            f"{_TOP_TREE_ID}L AS tree",
            "below_tree AS position",
            f"{num_trees}L AS width",
        )
        block_proofs_df = _build_merkle_proofs(
            stage(top_tree_df).table, num_trees, None, shape
        ).withColumn("subroot", col("digest"))
    else:
        empty_proof_exprs = (
            "CAST(array() AS array<string>) AS proof",
            "CAST(array() AS array<int>) AS places",
        )
        block_proofs_df = block_roots_df.selectExpr(
            "*", *empty_proof_exprs, "digest AS subroot", "digest AS root"
        )

    def add_node_proofs(
        block_pdf: pd.DataFrame, block_proof_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        block_pdf, block_root = (
            block_pdf.sort_values("position"),
            block_proof_pdf.iloc[0],
        )
        paths = shape.prove(
            list(block_pdf.digest),
            block_pdf.width.iat[0],
            block_root.proof.tolist(),
            block_root.places.tolist(),
        )
        computed_roots = [
            _fold_proof_locally(digest, *path)
            for digest, path in zip(block_pdf.shown.fillna(block_pdf.digest), paths)
        ]
        proofs, child_indices = map(list, zip(*paths))
        return block_pdf.assign(
            proof=proofs,
            places=child_indices,
            subroot=block_root.subroot,
            root=block_root.root,
            folded_root=computed_roots,
        )

    # Cast pass-through columns to strings, because pandas converts integer ids to floats if any of them is null.
    passthrough_types = {
        name: dtype for name, dtype in nodes_df.dtypes if name in ("id", "group")
    }
    nodes_df = nodes_df.withColumns(
        {name: col(name).cast("string") for name in passthrough_types}
    )
    block_proofs_df = block_proofs_df.selectExpr(
        "below_tree AS tree",
        "below_block AS block",
        "proof",
        "places",
        "subroot",
        "root",
    )
    cogrouped = nodes_df.groupBy(*_BLOCK_KEY_COLUMNS).cogroup(
        block_proofs_df.repartition(num_partitions, *_BLOCK_KEY_COLUMNS).groupBy(
            *_BLOCK_KEY_COLUMNS
        )
    )
    proofs_df = cogrouped.applyInPandas(
        add_node_proofs, f"{nodes_df.schema.toDDL()}, {_PROOF_SCHEMA}"
    )
    return proofs_df.withColumns(
        {name: col(name).cast(dtype) for name, dtype in passthrough_types.items()}
    )


def _compute_block_roots(nodes_df: DataFrame, shape: TreeShape) -> DataFrame:
    """Return the root `digest` of each superblock (below_tree, below_block) and the number of `blocks` in its tree."""

    def compute_root(key: tuple, block_pdf: pd.DataFrame) -> pd.DataFrame:
        width = block_pdf.width.iat[0]
        (digest,) = shape.reduce(list(block_pdf.sort_values("position").digest), width)[
            -1
        ]
        return pd.DataFrame([(*key, -(-width // shape.block_size), digest, None)])

    schema = "below_tree bigint, below_block bigint, blocks bigint, digest string, shown string"
    return (
        nodes_df.select(*_BLOCK_KEY_COLUMNS, "position", "width", "digest")
        .groupBy(*_BLOCK_KEY_COLUMNS)
        .applyInPandas(compute_root, schema)
    )
