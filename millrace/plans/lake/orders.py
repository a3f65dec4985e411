"""Ad-hoc reporting on orders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.sql import literal
from millrace.operators.projection import project, summarize
from millrace.sources.tables import Tables, read_table


def shipping_priority_top10(
    spark: SparkSession,
    data: Tables,
    *,
    segment: str = "BUILDING",
    day: date = date(1995, 3, 15),
    top: int = 10,
) -> DataFrame:
    """Return a market segment's top orders by unshipped revenue as of ``day``.

    ``node_id`` is the ID of the Spark application that ran the query.
    """
    cutoff = f"CAST({literal(day)} AS timestamp_ntz)"
    customers = read_table(spark, data, "customer").filter(
        f"c_mktsegment = {literal(segment)}"
    )
    orders = read_table(spark, data, "orders").filter(f"o_orderdate < {cutoff}")
    line_items = read_table(spark, data, "lineitem").filter(f"l_shipdate > {cutoff}")
    # Pre-aggregate line items so that the join receives only one row per order.
    revenue_expr = "round(sum(l_extendedprice * (1 - l_discount)), 4)"
    order_revenue = summarize(line_items, "l_orderkey", revenue=revenue_expr)
    segment_orders = orders.join(
        customers, F.expr("o_custkey = c_custkey"), "left_semi"
    )
    ranked = segment_orders.join(
        order_revenue, F.expr("o_orderkey = l_orderkey")
    ).orderBy(F.desc_nulls_last("revenue"), "o_orderdate", "l_orderkey")
    return project(
        ranked.limit(top),
        "l_orderkey",
        "revenue",
        o_orderdate="date(o_orderdate)",
        o_orderpriority="o_orderpriority",
        node_id=literal(spark.sparkContext.applicationId),
    )
