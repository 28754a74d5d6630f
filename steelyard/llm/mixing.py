"""Mix data sources to target weights using hierarchical token budgets.

Documents are grouped into a tree, for example by domain, language and source. The budget is
allocated top-down: each node splits its budget among its children by weight. A child's shortfall
is redistributed to its siblings, and only their combined shortfall goes to the parent's siblings.
Each leaf fills its budget with full epochs of its documents, plus a prefix of one more epoch in
a seeded random order.

Two numbers describe a leaf's entire selection, so documents are selected by a join with one row
per leaf. Prefixes are computed with `Ordering`, so a leaf may hold any share of the corpus.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    lag,
    least,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from steelyard.operators.joins import size_aware_join
from steelyard.operators.ordering import Ordering, sum_fold
from steelyard.workspace import materialize, materialize_with_cleanup

WILDCARD = "*"


@dataclass(frozen=True)
class Mixture:
    """The hierarchy, weights and sampling limits of a data mixture.

    `levels` are the columns that form a document's path; null is treated as an ordinary value.
    `weights` maps paths, in which `WILDCARD` matches any value, to a node's weight relative to its
    siblings. The last matching entry takes precedence, the default is 1, and 0 excludes a branch.
    A leaf's budget is capped at `max_epochs` times its token count.
    """

    levels: Sequence[str | Column]
    weights: Mapping[tuple[str | None, ...], float] = field(default_factory=dict)
    max_epochs: float = 1.0
    seed: int = 0

    def plan(
        self,
        docs: DataFrame,
        tokens: Column,
        budget: int | None = None,
        share: float = 1.0,
    ) -> DataFrame:
        """Allocate `budget` tokens to the leaves, defaulting to `share` of the total `tokens`.

        Each leaf's row has its `path`, its token `supply` and `budget`, its `whole_epochs`, and
        `last_lot`, the last sort key in its prefix. The prefix is the shortest that reaches the
        budget, so a long document can overshoot it. The budget is capped at the tree's capacity.

        Null token counts are treated as 0. Rows in a leaf with the same `doc_id`, including null,
        all count and are selected or dropped together. Other columns are ignored. Empty input
        gives an empty plan.
        """

        def build_plan() -> DataFrame:
            row_tokens = docs.select(
                self._path(), "doc_id", zeroifnull(tokens).alias("tokens")
            )
            doc_tokens = row_tokens.groupBy("path", "doc_id").agg(
                F.sum("tokens").alias("tokens")
            )
            doc_sizes = materialize(doc_tokens, "sizes")
            leaf_tokens = doc_sizes.groupBy("path").agg(F.sum("tokens").alias("supply"))
            leaf_sizes = materialize(leaf_tokens, "supplies")
            total_tokens = leaf_sizes.agg(F.sum("supply")).first()[0] or 0
            leaves = self._budgets(
                leaf_sizes, int(share * total_tokens) if budget is None else budget
            )
            return self._with_prefixes(materialize(leaves, "budgets"), doc_sizes)

        return materialize_with_cleanup(docs.sparkSession, build_plan, "mixture")

    def select(self, docs: DataFrame, plan: DataFrame) -> DataFrame:
        """Return the rows selected by `plan`, as one `doc` struct per zero-based `epoch`."""
        rows = docs.select(struct("*").alias("doc"), self._path(), "doc_id")
        in_prefix = (self._lot() <= col("last_lot")).eqNullSafe(True)
        epochs = col("whole_epochs") + in_prefix.cast("int")
        selected = size_aware_join(rows, plan, ["path"]).filter(epochs > 0)
        return selected.select(
            "doc", explode(sequence(lit(0), epochs - 1)).alias("epoch")
        )

    def _path(self) -> Column:
        levels = [
            col(level) if isinstance(level, str) else level for level in self.levels
        ]
        return array(*[level.cast("string") for level in levels]).alias("path")

    def _lot(self) -> Column:
        """Return the seeded sort key that orders documents in their leaf's last epoch."""
        return xxhash64(lit(self.seed), "whole_epochs", "doc_id")

    def _weight(self, depth: int) -> Column:
        """Return the weight of the node at `depth` along `path`."""
        weight = lit(1.0)
        for pattern, pattern_weight in self.weights.items():
            if len(pattern) == depth:
                matches = [
                    col("path")[i].eqNullSafe(name)
                    for i, name in enumerate(pattern)
                    if name != WILDCARD
                ]
                weight = when(_all_of(matches), float(pattern_weight)).otherwise(weight)
        return weight

    def _budgets(self, leaf_sizes: DataFrame, budget: int) -> DataFrame:
        depths = range(1, len(self.levels) + 1)
        leaves = leaf_sizes.filter(
            _all_of([self._weight(depth) > 0 for depth in depths])
        )
        leaves = leaves.filter(col("supply") > 0)
        capacity = F.sum(floor(col("supply") * self.max_epochs)).alias("capacity")
        budgets = None
        for depth in depths:
            nodes = (
                leaves.groupBy(F.slice("path", 1, depth).alias("path"))
                .agg(capacity)
                .withColumn("parent", F.slice("path", 1, depth - 1))
                .withColumn("weight", self._weight(depth))
            )
            if budgets is None:
                budgets = _allocate_token_budget(
                    nodes.withColumn("available", lit(budget))
                )
            else:
                budgets = _allocate_token_budget(
                    nodes.join(budgets.toDF("parent", "available"), "parent")
                )
        whole_epochs = expr("budget DIV supply").cast("int")
        return leaves.join(budgets, "path").withColumn("whole_epochs", whole_epochs)

    def _with_prefixes(self, leaves: DataFrame, doc_sizes: DataFrame) -> DataFrame:
        remaining_budget = (col("budget") % col("supply")).alias("rest")
        candidates = size_aware_join(doc_sizes, leaves, ["path"]).select(
            "path", self._lot().alias("lot"), "doc_id", "tokens", remaining_budget
        )
        candidates = candidates.filter(col("rest") > 0)
        ordering = Ordering.fit(candidates, ["path"], by=["lot", "doc_id"])
        prefixes = (
            ordering.running(candidates, before={"spent": sum_fold(col("tokens"))})
            .filter(coalesce("spent", lit(0)) < col("rest"))
            .groupBy("path")
            .agg(F.max("lot").alias("last_lot"))
        )
        return leaves.join(prefixes, "path", "left")


def _all_of(conditions: Sequence[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def _allocate_token_budget(nodes: DataFrame) -> DataFrame:
    """Allocate tokens to siblings by water-filling: proportional to weight, capped at capacity.

    Siblings are sorted by the order in which they saturate. Each gives the rate (tokens per unit
    weight) that would apply if all preceding siblings were saturated, and the true rate is the
    maximum of these. Running totals are rounded so that the integer budgets sum exactly.
    """
    capacity = col("capacity")
    weight = col("weight")
    sibling_window = Window.partitionBy("parent")
    ordered_window = sibling_window.orderBy(capacity / weight, "path")
    running_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    reverse_window = sibling_window.orderBy(desc(capacity / weight), desc("path"))
    remaining_budget = (
        col("available") - F.sum(capacity).over(running_window) + capacity
    )
    return (
        nodes.withColumn("rate", remaining_budget / F.sum(weight).over(reverse_window))
        .withColumn(
            "exact", least(capacity, weight * F.max("rate").over(sibling_window))
        )
        .withColumn(
            "until", F.round(F.sum("exact").over(running_window)).cast("bigint")
        )
        .select(
            "path",
            (col("until") - lag("until", 1, 0).over(ordered_window)).alias("budget"),
        )
    )
