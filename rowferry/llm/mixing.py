"""Sample a training mix whose token counts follow target weights over a hierarchy such as domain, language, source.

Uses only built-in DataFrame functions. No leaf is ever fully sorted, and ranking never shuffles the text.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    create_map,
    explode,
    expr,
    floor,
    get,
    lag,
    least,
    lit,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from rowferry.llm.corpus import (
    MAX_LONG,
    WORD_PATTERN,
    column,
    get_unused_column_name,
    stage,
    as_text_column,
)
from rowferry.operators.joins import lookup


@dataclass(frozen=True)
class Level:
    """One level of the hierarchy: the column or expression that names its nodes, and their weights among siblings.

    Weights are relative. Names missing from `weights`, including null, get the `default` weight.
    """

    key: str | Column
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < math.inf for weight in (*self.weights.values(), self.default)
        ):
            raise ValueError("weights must be finite and not negative")

    def name(self) -> Column:
        return (column(self.key) if isinstance(self.key, str) else self.key).cast(
            "string"
        )

    def weight(self, name: Column) -> Column:
        weight_map = create_map(
            *(
                lit(item)
                for key, weight in self.weights.items()
                for item in (key, float(weight))
            )
        )
        return coalesce(
            try_element_at(weight_map.cast("map<string, double>"), name),
            lit(float(self.default)),
        )


@dataclass(frozen=True)
class Recipe:
    """Sampling configuration: `total_tokens` if set, else `corpus_share` of all tokens, within `max_epochs` epochs."""

    levels: Sequence[Level]
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not self.levels
            or min(self.total_tokens or 0, self.corpus_share, self.max_epochs) < 0
        ):
            raise ValueError(
                "a recipe needs a level, and its amounts must not be negative"
            )


def mix_sources(
    docs: DataFrame,
    recipe: Recipe,
    *,
    tokens_col: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per sampled document and `epoch` (zero-based), with `n_tokens` and `n_taken`.

    Each leaf samples its documents epoch by epoch until it reaches its budget from `allocate_budgets`. Every epoch has
    its own order, determined by the seed and the ids. Documents are not truncated, so the last may exceed the budget;
    `n_taken` counts only the tokens within it. Token counts come from `tokens_col`, or default to word counts.

    Documents without tokens, including null texts, are never sampled. A null name is treated as a regular node. Rows
    with the same id in a leaf are sampled together, and rows with a null id are ordered by a hash of their text.
    """
    token_count = (
        regexp_count(as_text_column(text_col), lit(WORD_PATTERN))
        if tokens_col is None
        else column(tokens_col)
    )
    path = array(*(level.name() for level in recipe.levels))
    doc_key = coalesce(
        column(id_col).cast("bigint"), xxhash64(as_text_column(text_col))
    )
    sizes_df = stage(
        docs.select(path, doc_key, token_count.cast("bigint")).toDF(
            "path", "identity", "tokens"
        )
    ).table
    sizes_df = sizes_df.where("tokens > 0")
    leaves_df = stage(
        sizes_df.groupBy("path").agg(
            F.sum("tokens").alias("supply"), count("*").alias("documents")
        )
    ).table
    budgets_df = stage(
        allocate_budgets(leaves_df, recipe)
        .where("budget > 0")
        .selectExpr(
            "path",
            "documents",
            "budget DIV supply AS whole_epochs",
            "budget % supply AS rest",
        )
    ).table
    cutoffs_df = stage(
        lookup(
            budgets_df,
            _find_partial_epoch_cutoffs(sizes_df, budgets_df, recipe.seed),
            "path",
        )
    ).table

    leaf_col, cutoff_col, size_col = (
        get_unused_column_name(docs, name) for name in ("_leaf", "_cut", "_size")
    )
    lookup_df = cutoffs_df.select(
        "path", struct("whole_epochs", "last_rank", "last_tokens")
    ).toDF(leaf_col, cutoff_col)
    joined_df = docs.join(lookup_df, path == col(leaf_col)).withColumn(
        size_col, token_count.cast("bigint")
    )
    whole_epochs = col(cutoff_col)["whole_epochs"]
    last_rank = col(cutoff_col)["last_rank"]
    rank = _rank(recipe.seed, whole_epochs, doc_key)
    num_copies = when(
        col(size_col) > 0, whole_epochs + when(rank <= last_rank, 1).otherwise(0)
    ).cast("int")
    sampled_df = joined_df.withColumn(
        "epoch", explode(when(num_copies > 0, sequence(lit(0), num_copies - 1)))
    )
    is_last = (col("epoch") == whole_epochs) & (rank == last_rank)
    tokens_taken = when(
        is_last, least(size_col, col(cutoff_col)["last_tokens"])
    ).otherwise(col(size_col))
    return sampled_df.withColumns(
        {"n_tokens": col(size_col), "n_taken": tokens_taken}
    ).drop(leaf_col, cutoff_col, size_col)


def allocate_budgets(leaves_df: DataFrame, recipe: Recipe) -> DataFrame:
    """Add an integer token `budget` to each leaf (`path`, `supply`).

    Capacities are aggregated bottom-up and budgets are allocated top-down. A node gets less than its share only when
    its whole subtree is exhausted, so a shortfall is redistributed to its siblings first, and only then to an
    ancestor's siblings. Budgets sum to the recipe's total or the corpus capacity, whichever is smaller.
    """
    has_weight = (
        least(
            lit(1.0),
            *(level.weight(get("path", i)) for i, level in enumerate(recipe.levels)),
        )
        > 0
    )
    capacity = when(
        has_weight, floor(col("supply") * float(recipe.max_epochs))
    ).otherwise(0)
    total_budget = F.round(F.sum("supply") * float(recipe.corpus_share))
    if recipe.total_tokens is not None:
        total_budget = F.max(lit(recipe.total_tokens))
    budgets_df = leaves_df.groupBy(F.slice("path", 1, 0).alias("node")).agg(
        total_budget.cast("bigint")
    )
    for depth, level in enumerate(recipe.levels):
        nodes_df = (
            leaves_df.select(
                F.slice("path", 1, depth + 1).alias("path"), capacity.alias("capacity")
            )
            .groupBy("path")
            .agg(F.sum("capacity").alias("capacity"))
            .where("capacity > 0")
            .withColumns(
                {
                    "parent": F.slice("path", 1, depth),
                    "weight": level.weight(get("path", depth)),
                }
            )
        )
        budgets_df = _allocate_child_budgets(
            nodes_df.join(budgets_df.toDF("parent", "available"), "parent")
        )
    return lookup(leaves_df, budgets_df, "path").fillna({"budget": 0})


def _allocate_child_budgets(nodes_df: DataFrame) -> DataFrame:
    """Split each parent's `available` budget among its children by weight, capping each child at its capacity.

    Sorting by capacity per weight puts the capped children first. The others split the remaining budget, and rounding
    their running total keeps the sum of the integer budgets exact. Windows hold one row per child, not per document.
    """
    sibling_window = Window.partitionBy("parent")
    ordered_window = sibling_window.orderBy(expr("capacity / weight"), "path")
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    remaining_budget = (
        col("available") - F.sum("capacity").over(running_window) + col("capacity")
    )
    remaining_weight = (
        F.sum("weight").over(sibling_window)
        - F.sum("weight").over(running_window)
        + col("weight")
    )
    return (
        nodes_df.withColumn(
            "short",
            col("capacity") * remaining_weight <= remaining_budget * col("weight"),
        )
        .withColumn(
            "free",
            col("available")
            - F.sum(expr("IF(short, capacity, 0)")).over(sibling_window),
        )
        .withColumn("claimed", F.sum(expr("IF(short, 0, weight)")).over(running_window))
        .withColumn(
            "given",
            F.round(
                col("free")
                * try_divide("claimed", F.max("claimed").over(sibling_window))
            ),
        )
        .withColumn(
            "share",
            (col("given") - lag("given", 1, 0).over(ordered_window)).cast("bigint"),
        )
        .selectExpr("path", "IF(short, capacity, least(capacity, share)) AS budget")
    )


def _rank(seed: int, epoch: Column, doc_key: Column) -> Column:
    """Return a document's pseudorandom sort key for an epoch, as a non-negative long."""
    return shiftrightunsigned(xxhash64(lit(seed).cast("bigint"), epoch, doc_key), 1)


def _find_partial_epoch_cutoffs(
    sizes_df: DataFrame, budgets_df: DataFrame, seed: int
) -> DataFrame:
    """For each leaf with a partial epoch, return the rank of its last document and the token budget left for it.

    The ranks of a leaf with n documents are bucketed into about sqrt(n) slices. Running totals are computed over the
    slices and then within the slice where the budget runs out, so window sizes are O(sqrt(n)).
    """
    ranked_df = (
        sizes_df.join(budgets_df.where("rest > 0"), "path")
        .withColumn("rank", _rank(seed, col("whole_epochs"), col("identity")))
        .withColumn("slice", expr(f"rank DIV ({MAX_LONG} DIV ceil(sqrt(documents)))"))
    )
    cutoff_slices_df = _find_budget_cutoff(ranked_df, "slice").select(
        "path", "slice", "rest"
    )
    candidates_df = lookup(
        ranked_df.drop("rest"), cutoff_slices_df, ["path", "slice"]
    ).where("rest IS NOT NULL")
    cutoffs_df = _find_budget_cutoff(candidates_df, "rank")
    return cutoffs_df.selectExpr(
        "path", "rank AS last_rank", "ceil(rest / tied) AS last_tokens"
    )


def _find_budget_cutoff(ranked_df: DataFrame, order_col: str) -> DataFrame:
    """Return the `order_col` value where each leaf's running token total reaches `rest`, and the budget left for it."""
    totals_df = ranked_df.groupBy("path", "rest", order_col).agg(
        F.sum("tokens").alias("tokens"), count("*").alias("tied")
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("path").orderBy(order_col)
    ) - col("tokens")
    return totals_df.withColumn("rest", col("rest") - preceding_tokens).where(
        "rest > 0 AND rest <= tokens"
    )
