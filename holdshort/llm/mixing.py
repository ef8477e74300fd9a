"""Sample a training mixture whose token proportions follow hierarchical weights.

The token budget is allocated top-down through a hierarchy such as domain, language, source. A node
with too few tokens is capped at its capacity, and the shortfall is redistributed to its siblings by
weight. Only what the siblings cannot cover is redistributed to the parent's siblings. Each leaf is
then sampled epoch by epoch, with a separate seeded shuffle per epoch, until its budget is reached.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdshort.cluster import checkpoint
from holdshort.functions.scalars import DEFAULT_SEED
from holdshort.operators.joins import Lookup
from holdshort.operators.ordering import OrderedGroups


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the hierarchy: its grouping column and the relative weights of sibling nodes.

    Weights are keyed by column value or by a node's full path as a tuple, which takes precedence.
    Null is treated as a regular value. A weight of 0 excludes the node.
    """

    column: str
    weights: Mapping[str | None | tuple, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self):
        if not all(
            0 <= weight < float("inf")
            for weight in [self.default, *self.weights.values()]
        ):
            raise ValueError("Weights must be finite and not negative.")

    def weight(self, path: Column) -> Column:
        """Return the weight of the node at `path`, an array of values starting from the root."""
        cases = []
        for key in sorted(self.weights, key=lambda key: not isinstance(key, tuple)):
            if isinstance(key, tuple):
                is_match = path == F.array(*map(F.lit, key)).cast("array<string>")
            else:
                is_match = F.element_at(path, -1).eqNullSafe(key)
            cases.append(F.when(is_match, float(self.weights[key])))
        return F.coalesce(*cases, F.lit(float(self.default)))


@dataclass(frozen=True)
class Mixture:
    """A weight hierarchy, a token budget (default: all available tokens) and an epoch limit."""

    levels: Sequence[MixtureLevel]
    total_tokens: int | None = None
    max_epochs: float = 2.0
    seed: int = DEFAULT_SEED

    def budgets(self, docs: DataFrame, tokens: Column | str) -> DataFrame:
        """Return the `path`, `available` token count and `budget` of each leaf that has tokens."""
        return self._budgets(self._sized(docs, tokens).filter("n_tokens > 0"))

    def select(
        self, docs: DataFrame, tokens: Column | str, has_tokens: Column | None = None
    ) -> DataFrame:
        """Sample `docs` (doc_id, text and the level columns), emitting one row per sampled epoch.

        Adds n_tokens, epoch (zero-based) and shuffle_key, the sort key within a leaf's epoch,
        replacing existing columns with those names. Documents are never truncated: the one that
        crosses the budget is included if at least half of it fits. Rows with the same doc_id and
        text are counted separately but included or excluded together. Rows where `tokens` is null
        or not positive are excluded. Empty input produces empty output.

        Only token counts are shuffled; texts are filtered map-side using one cutoff per leaf.
        Tokens are not counted a second time if n_tokens is unused downstream and `has_tokens` is
        provided. It should be a cheap predicate that is true exactly when `tokens` is positive.
        """
        sized_docs = self._sized(docs, tokens, has_tokens)
        counts = checkpoint(sized_docs.drop("doc", "has_tokens")).filter("n_tokens > 0")
        budgets = self._budgets(counts).selectExpr(
            "path",
            "int(budget DIV available) AS full_epochs",
            "budget % available AS rest",
        )
        plan = Lookup.of(self._with_cutoffs(counts, Lookup.of(budgets)))

        in_last_epoch = F.coalesce(
            self._order("full_epochs") <= F.col("cutoff"), F.lit(False)
        )
        n_epochs = F.col("full_epochs") + in_last_epoch.cast("int")
        is_sampled = F.col("has_tokens") & (n_epochs > 0)
        sampled = plan.attach(sized_docs, ["path"], "identity", "inner").withColumn(
            "epoch", F.explode(F.when(is_sampled, F.sequence(F.lit(0), n_epochs - 1)))
        )
        added_cols = ["n_tokens", "epoch", "shuffle_key"]
        doc_cols = [
            F.col("doc")[c].alias(c)
            for c in docs.columns
            if c.lower() not in added_cols
        ]
        return sampled.withColumn("shuffle_key", self._order("epoch")).select(
            *doc_cols, *added_cols
        )

    def _sized(
        self, docs: DataFrame, tokens: Column | str, has_tokens: Column | None = None
    ) -> DataFrame:
        n_tokens = F.coalesce(tokens, F.lit(0)).cast("long")
        return docs.select(
            F.struct("*").alias("doc"),
            F.array(
                *(F.col(level.column).cast("string") for level in self.levels)
            ).alias("path"),
            F.xxhash64("doc_id", "text").alias("identity"),
            n_tokens.alias("n_tokens"),
            (n_tokens > 0 if has_tokens is None else has_tokens).alias("has_tokens"),
        )

    def _order(self, epoch_col: str) -> Column:
        return F.xxhash64(F.lit(self.seed), epoch_col, "identity")

    def _budgets(self, counts: DataFrame) -> DataFrame:
        weights = F.array(
            *(
                level.weight(F.slice("path", 1, d))
                for d, level in enumerate(self.levels, start=1)
            )
        )
        max_tokens = F.floor(F.col("available") * self.max_epochs)
        leaves = checkpoint(
            counts.groupBy("path")
            .agg(F.sum("n_tokens").alias("available"))
            .withColumn("weights", weights)
            .withColumn(
                "capacity", F.when(F.array_min("weights") > 0, max_tokens).otherwise(0)
            )
        )
        total = self.total_tokens
        if total is None:
            total = leaves.agg(F.sum("available")).first()[0] or 0

        def get_nodes(depth: int) -> DataFrame:
            return (
                leaves.filter("capacity > 0")
                .groupBy(F.slice("path", 1, depth + 1))
                .agg(F.sum("capacity"), F.max(F.col("weights")[depth]))
                .toDF("path", "capacity", "weight")
                .withColumn("parent", F.slice("path", 1, depth))
            )

        budgets = _allocate_sibling_budgets(
            get_nodes(0).withColumn("pool", F.lit(total).cast("long"))
        )
        for depth in range(1, len(self.levels)):
            parent_budgets = budgets.toDF("parent", "pool")
            budgets = _allocate_sibling_budgets(
                get_nodes(depth).join(parent_budgets, "parent")
            )
        return leaves.join(budgets, "path", "left").selectExpr(
            "path", "available", "nvl(budget, 0) AS budget"
        )

    def _with_cutoffs(self, counts: DataFrame, budgets: Lookup) -> DataFrame:
        """Add each leaf's `cutoff`: the largest shuffle key sampled in its final, partial epoch."""
        tokens_by_key = (
            budgets.attach(counts, ["path"], "identity", "inner")
            .filter("rest > 0")
            .groupBy("path", "rest", self._order("full_epochs").alias("place"))
            .agg(F.sum("n_tokens").alias("n_tokens"))
        )
        ordered_groups = OrderedGroups(["path"], "place")
        cutoffs = (
            ordered_groups.running_totals(
                ordered_groups.split(tokens_by_key), ["n_tokens"]
            )
            .filter("2 * running_n_tokens - n_tokens <= 2 * rest")
            .groupBy("path")
            .agg(F.max("place").alias("cutoff"))
        )
        return budgets.table.join(cutoffs, "path", "left")


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Split each parent's `pool` by `weight`, capped at `capacity`, and return (path, budget).

    Sorting by capacity-to-weight ratio puts the capped nodes first. The other nodes share the
    remaining budget, and rounding their cumulative allocation keeps the total exact.
    """
    parent_window = Window.partitionBy("parent")
    ratio = F.col("capacity") / F.col("weight")
    asc_window = parent_window.orderBy(ratio, "path")
    desc_window = parent_window.orderBy(ratio.desc(), F.desc("path"))

    unspent = F.col("pool") - F.sum("capacity").over(asc_window) + F.col("capacity")
    flagged = nodes.withColumn(
        "is_short", ratio <= unspent / F.sum("weight").over(desc_window)
    )

    remaining = F.col("pool") - F.sum(F.expr("IF(is_short, capacity, 0)")).over(
        parent_window
    )
    uncapped_weight = F.sum(F.expr("IF(is_short, 0, weight)"))
    cumulative = remaining * F.try_divide(
        uncapped_weight.over(asc_window), uncapped_weight.over(parent_window)
    )
    share = F.col("reached") - F.lag("reached", 1, 0).over(asc_window)
    budget = F.when(F.col("is_short"), F.col("capacity")).otherwise(
        F.least(share, "capacity")
    )
    rounded = flagged.withColumn("reached", F.round(cumulative).cast("long"))
    return rounded.select("path", budget.alias("budget"))
