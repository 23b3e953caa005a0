"""Sales lines: signed measures, list-price leakage and sales aggregates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import ratio

from ..params import AS_OF
from .audit import current_list_price


def sales_lines(invoices: DataFrame, posted_status: int = 1) -> DataFrame:
    """Posted lines with signed quantity, net sale, profit, margin and document number.

    s = +1 for a sale (nature 2), else -1; d = line + global discount, never
    sign-flipped. Margin is 0 when gross is 0 and NULL on any other zero divisor.
    """
    lines = invoices.where(F.col("status") == posted_status)
    s = F.when(F.col("nature") == 2, F.lit(1)).otherwise(F.lit(-1))
    d = F.col("line_discount") + F.col("global_discount")
    gross, cost = F.col("gross"), F.col("cost")
    net_after = gross - d
    margin = (F.when(gross == 0, F.lit(0.0))
              .when(net_after == 0, F.lit(None).cast("double"))
              .otherwise(ratio((net_after - cost) * s, net_after)))
    num = F.col("doc_number").cast("string")
    padded = F.when(F.length(num) >= 8, num).otherwise(F.lpad(num, 8, "0"))
    return lines.select(
        "*",
        s.alias("sign"),
        F.concat(F.trim("doc_type"), F.lit("-"), padded).alias("document"),
        (F.col("quantity") * s).cast("decimal(18,4)").alias("signed_qty"),
        (gross * s - d).cast("decimal(18,6)").alias("net_sale"),
        ((gross - F.coalesce(cost, F.lit(0))) * s - d).cast("decimal(18,6)").alias("profit"),
        margin.alias("margin"))


def expected_list(warehouse: Column, special_warehouse: str = "B35") -> Column:
    """Sale list a warehouse is expected to use: one designated warehouse uses 04, the rest 09."""
    return F.when(F.trim(warehouse) == special_warehouse, F.lit("04")).otherwise(F.lit("09"))


def expected_prices(history: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """One row per item with its current price on both lists a warehouse may be expected to use."""
    prices = current_list_price(history, as_of).where(F.col("list_id").isin("04", "09"))
    return prices.groupBy("item_id").agg(
        *[F.max(F.when(F.col("list_id") == x, F.col("price"))).alias(f"price_{x}") for x in ("04", "09")])


def price_leakage(lines: DataFrame) -> DataFrame:
    """Expected sale and margin at the current list price, shortfall and list-use flag per line.

    ``lines`` are sales lines joined with the ``expected_prices`` of their items.
    """
    df = lines.withColumn("_exp_list", expected_list(F.col("warehouse"))).withColumn(
        "list_price", F.when(F.col("_exp_list") == "04", F.col("price_04")).otherwise(F.col("price_09")))
    p, q = F.col("list_price"), F.col("quantity")
    has = p.isNotNull() & (p != 0)
    exp_sale = F.when(has, p * F.col("signed_qty")).otherwise(F.lit(0))
    exp_margin = F.when(has, ratio((p * q - F.col("cost")) * F.col("sign"), p * q)).otherwise(0.0)
    return (df.withColumn("expected_sale", exp_sale.cast("decimal(18,6)"))
              .withColumn("expected_margin", exp_margin)
              .withColumn("shortfall", F.when(has, F.col("expected_sale") - F.col("net_sale"))
                          .otherwise(F.lit(0)).cast("decimal(18,6)"))
              .withColumn("used_list", F.coalesce(F.trim("list_id") == F.col("_exp_list"), F.lit(False)))
              .withColumn("list_price", F.col("list_price").cast("decimal(18,6)"))
              .drop("_exp_list", "price_04", "price_09"))


def money_total(amount: Column | str) -> Column:
    """Sum of money amounts with room for any number of lines; the 18 digits of one line end at 10^12."""
    return F.sum(amount).cast("decimal(38,6)")


def sales_measures() -> list[Column]:
    """sales, profit and profit / sales (NULL when sales is 0)."""
    return [money_total("net_sale").alias("sales"), money_total("profit").alias("profit")]


def with_ratio(df: DataFrame) -> DataFrame:
    return df.withColumn("ratio", F.when(F.col("sales") != 0,
                                         ratio(F.col("profit"), F.col("sales"))))
