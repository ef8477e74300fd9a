"""Build per-customer baskets of purchased part brands, types and sizes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdshort.cluster import checkpoint
from holdshort.features.items import make_item
from holdshort.operators.joins import Lookup

PART_ITEM_COLUMNS = {"Brand": "p_brand", "Type": "p_type", "Size": "p_size"}


def build_customer_baskets(
    orders: DataFrame, line_items: DataFrame, parts: DataFrame
) -> DataFrame:
    """Return (customer, items) for each customer with a line item matching an order and a part.

    Partial aggregation deduplicates items before the shuffle, so even a heavily skewed customer's
    cost is bounded by the catalogue size. A basket is empty if all its part attributes are null.
    """
    order_customers = orders.selectExpr(
        "o_orderkey AS l_orderkey", "o_custkey AS customer"
    ).dropna()
    items_array = F.array(
        *(make_item(name, F.col(column)) for name, column in PART_ITEM_COLUMNS.items())
    )
    part_items = parts.select(
        F.col("p_partkey").alias("l_partkey"), items_array.alias("of_part")
    )
    order_parts = line_items.select("l_orderkey", "l_partkey").distinct()
    purchases = Lookup.of_stored(order_customers).attach(
        order_parts, ["l_orderkey"], "l_partkey", "inner"
    )
    purchases = checkpoint(purchases)
    return (
        Lookup.of_stored(part_items)
        .attach(purchases, ["l_partkey"], "l_orderkey", "inner")
        .select("customer", F.explode("of_part").alias("item"))
        .groupBy("customer")
        .agg(F.collect_set("item").alias("items"))
    )
