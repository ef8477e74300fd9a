"""Frequent itemset and association rule mining over baskets (variable-length item lists).

All miners return the same itemsets but suit different data:

- `bitmaps`: best when few items are frequent. Such baskets are dense, so prefix trees would
  compress them poorly, and a single task would hold a large fraction of all baskets.
- `fp_growth` (MLlib): best for a large catalogue with too many item pairs to count.
- `prefix_span` (MLlib): slower, but unlike FP-growth it supports a maximum itemset length.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdshort.cluster import checkpoint, create_local_df, spread, task_count
from holdshort.operators.itemset_bitmaps import count_itemsets_by_level
from holdshort.operators.joins import Lookup
from holdshort.operators.rules import MIN_CONFIDENCE, meets_min_ratio

MINERS = ("bitmaps", "fp_growth", "prefix_span")
MAX_LENGTH = 10

_MAX_BITMAP_ITEMS = 2000
_MAX_BITMAP_NAME_BYTES = 2**22
_ITEMS_PER_FP_TASK = 2_000_000
# FP-growth enumerates every subset of a frequent itemset: 65,536 subsets at this length.
_MAX_FP_ITEMSET_LENGTH = 16
# FP-trees are serialized recursively in a shuffle, so very long baskets would overflow the stack.
_MAX_FP_BASKET_LENGTH = 100


@dataclass(frozen=True)
class Itemsets:
    """Frequent itemsets, materialized as a `table` of (items, n).

    `items` is sorted, and `n` is the number of baskets, out of `n_baskets`, that contain the
    itemset. If `names` is set, the items are indices into it.
    """

    table: DataFrame
    n_baskets: int
    names: Sequence[str] | None = None

    @classmethod
    def mine(
        cls,
        rows: DataFrame,
        items: Column | str,
        min_support: Fraction,
        max_length: int = MAX_LENGTH,
        miner: str | None = None,
    ) -> "Itemsets":
        """Find all itemsets of 1 to `max_length` items with a support of at least `min_support`.

        Items are compared as strings. Null items are dropped, each basket is deduplicated, and a
        null array counts as an empty basket. By default, `miner` is chosen from basket statistics.
        """
        if miner not in (None, *MINERS) or max_length < 1:
            raise ValueError(
                f"The miner must be one of {MINERS}, and the length at least 1."
            )
        string_items = F.coalesce(items, F.array()).cast("array<string>")
        baskets = checkpoint(
            rows.select(F.array_distinct(F.array_compact(string_items)).alias("items"))
        )
        basket_stats = baskets.selectExpr(
            "count(*)", "sum(size(items))", "max(size(items))"
        )
        n_baskets, n_items, max_basket_length = basket_stats.first()
        min_count = max(1, math.ceil(min_support * n_baskets))
        item_counts = (
            baskets.selectExpr("explode(items) AS item").groupBy("item").count()
        )
        frequent_items = checkpoint(item_counts.filter(f"count >= {min_count}"))
        n_frequent, n_bytes = frequent_items.selectExpr(
            "count(*)", "sum(octet_length(item))"
        ).first()
        if not n_frequent or max_length == 1:
            return cls(
                frequent_items.selectExpr("array(item) AS items", "count AS n"),
                n_baskets,
            )

        fits_bitmaps = (
            n_frequent <= _MAX_BITMAP_ITEMS and n_bytes <= _MAX_BITMAP_NAME_BYTES
        )
        if miner == "bitmaps" and not fits_bitmaps:
            raise ValueError(
                f"{n_frequent} frequent items of {n_bytes} bytes need another miner."
            )
        if miner in (None, "bitmaps") and fits_bitmaps:
            # Sort rare items first, since an itemset that starts with one has fewer extensions.
            counts, names = zip(
                *sorted((n, item) for item, n in frequent_items.collect())
            )
            records = [([index], n) for index, n in enumerate(counts)]
            singletons = create_local_df(
                rows.sparkSession, records, "items array<int>, n long"
            )
            itemsets = count_itemsets_by_level(
                spread(baskets), names, singletons, min_count, max_length
            )
            return cls(itemsets, n_baskets, names)

        # MLlib uses ceil(support * n_baskets); subtracting 0.5 makes that exactly min_count.
        support = (min_count - 0.5) / n_baskets
        if miner == "fp_growth" or (
            miner is None and max_basket_length <= _MAX_FP_BASKET_LENGTH
        ):
            n_tasks = task_count(rows.sparkSession, n_items, _ITEMS_PER_FP_TASK)
            itemsets = (
                FPGrowth(minSupport=support, numPartitions=n_tasks)
                .fit(baskets)
                .freqItemsets
            )
            cutoff = max(max_length, _MAX_FP_ITEMSET_LENGTH) + 1
            if (
                miner
                or max_basket_length < cutoff
                or itemsets.filter(f"size(items) >= {cutoff}").isEmpty()
            ):
                filtered_itemsets = itemsets.filter(f"size(items) <= {max_length}")
                return cls(_checkpoint_itemsets(filtered_itemsets, "items"), n_baskets)
        prefix_span = PrefixSpan(minSupport=support, maxPatternLength=max_length)
        itemsets = prefix_span.findFrequentSequentialPatterns(
            baskets.selectExpr("array(items) AS sequence")
        )
        return cls(_checkpoint_itemsets(itemsets, "sequence[0]"), n_baskets)

    def listed(self) -> DataFrame:
        """Return each itemset's `items` in code point order, with its size, count and support."""
        return self.table.select(
            self._named("items").alias("items"),
            F.size("items").alias("n_items"),
            F.col("n").alias("itemset_count"),
            (F.col("n") / self.n_baskets).alias("support"),
        )

    def rules(
        self,
        min_confidence: Fraction = MIN_CONFIDENCE,
        consequents: Sequence[str] | None = None,
    ) -> DataFrame:
        """Generate all association rules `{items} => {item}` that meet `min_confidence`.

        The antecedent may be empty, and redundant rules are kept. `consequents` restricts the
        right-hand side. An itemset has at most one extension per item, so the join has no hot keys.
        """
        exploded = self.table.select("*", F.explode("items").alias("item"))
        if consequents is not None:
            exploded = exploded.filter(
                self._name(F.col("item")).isin(list(consequents))
            )
        empty_array = F.array().cast(self.table.schema["items"].dataType)
        empty_itemset = self.table.sparkSession.range(1).select(
            empty_array, F.lit(self.n_baskets)
        )
        antecedents = self.table.union(empty_itemset).toDF("left_side", "n_antecedent")
        singletons = self.table.filter("size(items) = 1").selectExpr(
            "items[0] item", "n n_consequent"
        )
        confident_rules = (
            exploded.withColumn("left_side", F.array_remove("items", F.col("item")))
            .join(antecedents, "left_side")
            .filter(meets_min_ratio("n", "n_antecedent", min_confidence))
        )
        rule_counts = Lookup.of(singletons).attach(confident_rules, ["item"], "items")
        name_columns = {
            "antecedent": self._named("left_side"),
            "consequent": self._name(F.col("item")),
        }
        n_baskets = f"{max(self.n_baskets, 1)}L"
        return rule_counts.withColumns(name_columns).selectExpr(
            "concat('{', array_join(antecedent, ','), '} => {', consequent, '}') AS rule",
            "antecedent",
            "consequent",
            "size(antecedent) AS n_items",
            "n AS rule_count",
            "n_antecedent",
            "n_consequent",
            f"n / {n_baskets} AS support",
            "n / n_antecedent AS confidence",
            f"n_antecedent / {n_baskets} AS coverage",
            f"n / n_antecedent / (n_consequent / {n_baskets}) AS lift",
        )

    def _name(self, item: Column) -> Column:
        return item if self.names is None else F.get(F.lit(list(self.names)), item)

    def _named(self, items: str) -> Column:
        return F.sort_array(F.transform(items, lambda item: self._name(item)))


def _checkpoint_itemsets(found: DataFrame, items: str) -> DataFrame:
    return checkpoint(found.selectExpr(f"sort_array({items}) AS items", "freq AS n"))
