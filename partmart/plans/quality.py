"""Data-quality jobs: table profiles, numeric-column inference, join coverage and the attribute bridge."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.keys import norm_key
from ..functions.numbers import PLAIN_DECIMAL
from ..operators.catalog import pivot_attributes
from ..sources.tables import DOMAIN_TABLES, Tables, company_items
from ..sources.tables import read_table
from .duckdb_sql import alternate_pairs, attributes, norm, stock_rows


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """Row count, non-null count per column and date range of date/timestamp columns, in one pass."""
    dated = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DateType, T.TimestampType, T.TimestampNTZType))}
    aggs = [F.count("*").alias("_rows")]
    for c in df.columns:
        aggs.append(F.count(F.col(c)).alias(f"nn_{c}"))
        if c in dated:
            aggs += [F.min(F.col(c)).cast("date").alias(f"mn_{c}"), F.max(F.col(c)).cast("date").alias(f"mx_{c}")]
    wide = df.agg(*aggs)
    none = F.lit(None).cast("date")
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(f"nn_{c}").alias("non_null"),
                      (F.col(f"mn_{c}") if c in dated else none).alias("min_date"),
                      (F.col(f"mx_{c}") if c in dated else none).alias("max_date")) for c in df.columns]
    return wide.select(F.lit(name).alias("table_name"), F.col("_rows").alias("rows"), F.explode(F.array(*cells)).alias("c")) \
               .select("table_name", "c.column_name", "rows", "c.non_null", "c.min_date", "c.max_date")


def profile_tables(spark: SparkSession, root: str) -> DataFrame:
    """Profile of every input table."""
    return reduce(DataFrame.unionByName, [profile_table(n, read_table(spark, root, n)) for n in DOMAIN_TABLES])


def numeric_profile(name: str, df: DataFrame, exclude=()) -> DataFrame:
    """Per string column: non-null and non-blank count, count that parses as a plain decimal, and the numeric decision.

    A column is numeric when over 90% of its non-null, non-blank trimmed values parse.
    """
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in exclude]
    if not cols:
        return df.sparkSession.createDataFrame([], "table_name string, column_name string, non_null bigint, "
                                                   "filled bigint, parsed bigint, numeric boolean")
    aggs = []
    for c in cols:
        v = F.trim(F.col(c))
        aggs += [F.count(F.col(c)).alias(f"nn_{c}"), F.count_if(v != "").alias(f"nb_{c}"),
                 F.count_if(v.rlike(PLAIN_DECIMAL)).alias(f"ok_{c}")]
    wide = df.agg(*aggs)
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(f"nn_{c}").alias("non_null"), F.col(f"nb_{c}").alias("filled"), F.col(f"ok_{c}").alias("parsed"),
                      ((F.col(f"nb_{c}") > 0) & (F.col(f"ok_{c}") > F.col(f"nb_{c}") * 0.9)).alias("numeric"))
             for c in cols]
    return wide.select(F.lit(name).alias("table_name"), F.explode(F.array(*cells)).alias("c")).select("table_name", "c.*")


def cast_numeric_columns(df: DataFrame, numeric_cols) -> DataFrame:
    """Cast the chosen text columns to double; values that are not plain decimals become NULL."""
    out = df
    for c in numeric_cols:
        v = F.trim(F.col(c))
        out = out.withColumn(c, F.when(v.rlike(PLAIN_DECIMAL), v.try_cast("double")))
    return out


def infer_numeric_columns(spark: SparkSession, root: str) -> DataFrame:
    """Which text columns of the supplier lists and stored pages hold numbers."""
    t = Tables(spark, root)
    exclude = ("part", "origin", "order_type", "locale", "html")
    return numeric_profile("supplier_lists", t.supplier_lists, exclude).unionByName(
        numeric_profile("product_pages", t.product_pages, exclude)).drop("filled")


def load_typed(upload: DataFrame, folder: str, codes=("part",)) -> DataFrame:
    """Write a table uploaded as text to ``folder`` with its numeric columns as doubles, and report what that lost.

    A first pass decides the types by ``numeric_profile``; the columns named in
    ``codes`` stay text whatever they hold, since codes keep their leading zeros.
    One row per column: ``numeric``, ``filled`` (values that are neither NULL nor
    blank), ``lost`` (those that are no plain decimal, now NULL) and ``total``, the
    sum of the loaded numbers. The last two come from the written table.
    """
    spark = upload.sparkSession
    found = {r.column_name: r for r in numeric_profile("upload", upload).collect()}
    numeric = [c for c in upload.columns if c in found and found[c].numeric and c not in codes]
    typed = cast_numeric_columns(upload, numeric)
    typed.write.mode("errorifexists").parquet(folder)
    loaded = spark.read.schema(typed.schema).parquet(folder)
    sums = loaded.agg(F.count("*").alias("rows"), *[F.struct(F.count(c).alias("kept"), F.sum(c).alias("total")).alias(c) for c in numeric])
    none = F.lit(None).cast("double")
    rows = [F.struct(F.lit(c).alias("column_name"), F.lit(c in numeric).alias("numeric"), F.lit(r.filled).cast("bigint").alias("filled"),
                     (F.lit(r.filled) - F.col(f"{c}.kept") if c in numeric else F.lit(0)).cast("bigint").alias("lost"),
                     (F.col(f"{c}.total") if c in numeric else none).alias("total")) for c, r in found.items()]
    return sums.select(F.explode(F.array(*rows)).alias("c")).select("c.*")


def bridge_frame(t: Tables) -> DataFrame:
    """Stock rows with attributes by catalog key, else via an alternate's principal, and stock value."""
    attrs = pivot_attributes(t.item_criteria).select("item_id", "pricing_group", "line")
    keys = t.part_master.select("item_id", norm_key("part").alias("key"))
    stock = t.warehouse_stock.select("item_id", "site", "warehouse", "on_hand", "unit_cost").join(keys, "item_id", "left")
    principals = (t.part_alternates.select(norm_key("part").alias("principal"), norm_key("alternate").alias("key"))
                  .where(F.col("principal").isNotNull() & F.col("key").isNotNull()).distinct())
    c1 = (company_items(t.part_master).select(norm_key("part").alias("principal"), "item_id")
          .groupBy("principal").agg(F.min("item_id").alias("_via_item")))
    # the smallest principal among those that are items with attributes
    usable = c1.join(attrs.withColumnRenamed("item_id", "_via_item"), "_via_item")
    via = (principals.join(usable, "principal").groupBy("key")
           .agg(F.min_by(F.struct("pricing_group", "line"), "principal").alias("a"))
           .select("key", F.col("a.pricing_group").alias("_vg"), F.col("a.line").alias("_vl"), F.lit(True).alias("_via")))
    df = stock.join(attrs, "item_id", "left").join(via, "key", "left")
    has_own = df.join(attrs.select("item_id").withColumn("_own", F.lit(True)), "item_id", "left")
    route = F.when(F.col("_own"), "catalog").when(F.col("_via"), "alternate").otherwise("none")
    out = has_own.withColumn("route", route)
    return out.select("item_id", "site", "warehouse", "route",
                      F.when(F.col("route") == "catalog", F.col("pricing_group")).when(F.col("route") == "alternate", F.col("_vg")).alias("pricing_group"),
                      F.when(F.col("route") == "catalog", F.col("line")).when(F.col("route") == "alternate", F.col("_vl")).alias("line"),
                      (F.col("on_hand") * F.coalesce(F.col("unit_cost"), F.lit(0))).cast("decimal(18,6)").alias("value"))


def bridge_join(spark: SparkSession, root: str) -> DataFrame:
    """Stock rows with item attributes by catalog key, else through an alternate's principal."""
    return bridge_frame(Tables(spark, root))


def join_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Count and percent of stock rows matched by each attribute join route."""
    b = bridge_frame(Tables(spark, root))
    counts = b.groupBy("route").agg(F.count("*").alias("rows"))
    routes = spark.createDataFrame([("catalog",), ("alternate",), ("none",)], "route string")
    total = b.agg(F.count("*").alias("_total"))
    out = routes.join(counts, "route", "left").withColumn("rows", F.coalesce("rows", F.lit(0)).cast("bigint"))
    out = out.withColumn("_one", F.lit(1)).join(F.broadcast(total.withColumn("_one", F.lit(1))), "_one")
    return out.select("route", "rows", F.when(F.col("_total") > 0, F.round(F.col("rows") * 100.0 / F.col("_total"), 2))
                      .otherwise(0.0).alias("pct"))


PROFILE_TABLES_SQL = """
SELECT 'part_master' AS table_name, 'item_id' AS column_name, count(*) AS rows, count(item_id) AS non_null, NULL::DATE AS min_date, NULL::DATE AS max_date FROM part_master
UNION ALL SELECT 'part_master' AS table_name, 'company_id' AS column_name, count(*) AS rows, count(company_id) AS non_null, NULL::DATE AS min_date, NULL::DATE AS max_date FROM part_master
UNION ALL SELECT 'part_master' AS table_name, 'part' AS column_name, count(*) AS rows, count(part) AS non_null, NULL::DATE AS min_date, NULL::DATE AS max_date FROM part_master
UNION ALL SELECT 'part_master' AS table_name, 'description' AS column_name, count(*) AS rows, count(description) AS non_null, NULL::DATE AS min_date, NULL::DATE AS max_date FROM part_master
UNION ALL SELECT 'part_master' AS table_name, 'unit' AS column_name, count(*) AS rows, count(unit) AS non_null, NULL::DATE AS min_date, NULL::DATE AS max_date FROM part_master
UNION ALL SELECT 'part_master' AS table_name, 'item_type' AS column_name, count(*) AS rows, count(item_type) AS non_null, NULL::DATE AS min_date, NULL::DATE AS max_date FROM part_master
UNION ALL SELECT 'part_master' AS table_name, 'inventory_type' AS column_name, count(*) AS rows, count(inventory_type) AS non_null, NULL::DATE AS min_date, NULL::DATE AS max_date FROM part_master
UNION ALL SELECT 'part_master' AS table_name, 'status' AS column_name, count(*) AS rows, count(status) AS non_null, NULL::DATE AS min_date, NULL::DATE AS max_date FROM part_master
UNION ALL SELECT 'part_master' AS table_name, 'updated_at' AS column_name, count(*) AS rows, count(updated_at) AS non_null, min(updated_at)::DATE AS min_date, max(updated_at)::DATE AS max_date FROM part_master
UNION ALL SELECT 'item_criteria' AS table_name, 'item_id' AS column_name, count(*) AS rows, count(item_id) AS non_null, NULL::DATE AS min_date, NULL::DATE AS max_date FROM item_criteria
UNION ALL SELECT 'item_criteria' AS table_name, 'plan' AS column_name, count(*) AS rows, count(plan) AS non_null, NULL::DATE AS min_date, NULL::DATE AS max_date FROM item_criteria
UNION ALL SELECT 'item_criteria' AS table_name, 'code' AS column_name, count(*) AS rows, count(code) AS non_null, NULL::DATE AS min_date, NULL::DATE AS max_date FROM item_criteria
UNION ALL SELECT 'item_criteria' AS table_name, 'label' AS column_name, count(*) AS rows, count(label) AS non_null, NULL::DATE AS min_date, NULL::DATE AS max_date FROM item_criteria
UNION ALL SELECT 'part_alternates' AS table_name, 'part' AS column_name, count(*) AS rows, count(part) AS non_null, NULL::DATE AS min_date, NULL::DATE AS max_date FROM part_alternates
UNION ALL SELECT 'part_alternates' AS table_name, 'alternate' AS column_name, count(*) AS rows, count(alternate) AS non_null, NULL::DATE AS min_date, NULL::DATE AS max_date FROM part_alternates
UNION ALL SELECT 'supplier_lists' AS table_name, 'ordinal' AS column_name, count(*) AS rows, count(ordinal) AS non_null, NULL::DATE AS min_date, NULL::DATE AS max_date FROM supplier_lists
UNION ALL SELECT 'supplier_lists' AS table_name, 'origin' AS column_name, count(*) AS rows, count(origin) AS non_null, NULL::DATE AS min_date, NULL::DATE AS max_date FROM supplier_lists
UNION ALL SELECT 'supplier_lists' AS table_name, 'part' AS column_name, count(*) AS rows, count(part) AS non_null, NULL::DATE AS min_date, NULL::DATE AS max_date FROM supplier_lists
UNION ALL SELECT 'supplier_lists' AS table_name, 'price' AS column_name, count(*) AS rows, count(price) AS non_null, NULL::DATE AS min_date, NULL::DATE AS max_date FROM supplier_lists
UNION ALL SELECT 'supplier_lists' AS table_name, 'stock' AS column_name, count(*) AS rows, count(stock) AS non_null, NULL::DATE AS min_date, NULL::DATE AS max_date FROM supplier_lists
UNION ALL SELECT 'supplier_lists' AS table_name, 'dealer_net_text' AS column_name, count(*) AS rows, count(dealer_net_text) AS non_null, NULL::DATE AS min_date, NULL::DATE AS max_date FROM supplier_lists
UNION ALL SELECT 'import_lines' AS table_name, 'line_id' AS column_name, count(*) AS rows, count(line_id) AS non_null, NULL::DATE AS min_date, NULL::DATE AS max_date FROM import_lines
UNION ALL SELECT 'import_lines' AS table_name, 'import_id' AS column_name, count(*) AS rows, count(import_id) AS non_null, NULL::DATE AS min_date, NULL::DATE AS max_date FROM import_lines
UNION ALL SELECT 'import_lines' AS table_name, 'item_id' AS column_name, count(*) AS rows, count(item_id) AS non_null, NULL::DATE AS min_date, NULL::DATE AS max_date FROM import_lines
UNION ALL SELECT 'import_lines' AS table_name, 'import_date' AS column_name, count(*) AS rows, count(import_date) AS non_null, min(import_date)::DATE AS min_date, max(import_date)::DATE AS max_date FROM import_lines
UNION ALL SELECT 'import_lines' AS table_name, 'posted_date' AS column_name, count(*) AS rows, count(posted_date) AS non_null, min(posted_date)::DATE AS min_date, max(posted_date)::DATE AS max_date FROM import_lines
UNION ALL SELECT 'import_lines' AS table_name, 'status' AS column_name, count(*) AS rows, count(status) AS non_null, NULL::DATE AS min_date, NULL::DATE AS max_date FROM import_lines
UNION ALL SELECT 'import_lines' AS table_name, 'doc_type' AS column_name, count(*) AS rows, count(doc_type) AS non_null, NULL::DATE AS min_date, NULL::DATE AS max_date FROM import_lines
UNION ALL SELECT 'import_lines' AS table_name, 'country' AS column_name, count(*) AS rows, count(country) AS non_null, NULL::DATE AS min_date, NULL::DATE AS max_date FROM import_lines
UNION ALL SELECT 'import_lines' AS table_name, 'supplier' AS column_name, count(*) AS rows, count(supplier) AS non_null, NULL::DATE AS min_date, NULL::DATE AS max_date FROM import_lines
UNION ALL SELECT 'import_lines' AS table_name, 'buyer' AS column_name, count(*) AS rows, count(buyer) AS non_null, NULL::DATE AS min_date, NULL::DATE AS max_date FROM import_lines
UNION ALL SELECT 'import_lines' AS table_name, 'quantity' AS column_name, count(*) AS rows, count(quantity) AS non_null, NULL::DATE AS min_date, NULL::DATE AS max_date FROM import_lines
UNION ALL SELECT 'import_lines' AS table_name, 'unit_usd' AS column_name, count(*) AS rows, count(unit_usd) AS non_null, NULL::DATE AS min_date, NULL::DATE AS max_date FROM import_lines
UNION ALL SELECT 'import_lines' AS table_name, 'fx' AS column_name, count(*) AS rows, count(fx) AS non_null, NULL::DATE AS min_date, NULL::DATE AS max_date FROM import_lines
UNION ALL SELECT 'import_charges' AS table_name, 'line_id' AS column_name, count(*) AS rows, count(line_id) AS non_null, NULL::DATE AS min_date, NULL::DATE AS max_date FROM import_charges
UNION ALL SELECT 'import_charges' AS table_name, 'concept' AS column_name, count(*) AS rows, count(concept) AS non_null, NULL::DATE AS min_date, NULL::DATE AS max_date FROM import_charges
UNION ALL SELECT 'import_charges' AS table_name, 'amount' AS column_name, count(*) AS rows, count(amount) AS non_null, NULL::DATE AS min_date, NULL::DATE AS max_date FROM import_charges
UNION ALL SELECT 'warehouse_stock' AS table_name, 'item_id' AS column_name, count(*) AS rows, count(item_id) AS non_null, NULL::DATE AS min_date, NULL::DATE AS max_date FROM warehouse_stock
UNION ALL SELECT 'warehouse_stock' AS table_name, 'site' AS column_name, count(*) AS rows, count(site) AS non_null, NULL::DATE AS min_date, NULL::DATE AS max_date FROM warehouse_stock
UNION ALL SELECT 'warehouse_stock' AS table_name, 'warehouse' AS column_name, count(*) AS rows, count(warehouse) AS non_null, NULL::DATE AS min_date, NULL::DATE AS max_date FROM warehouse_stock
UNION ALL SELECT 'warehouse_stock' AS table_name, 'on_hand' AS column_name, count(*) AS rows, count(on_hand) AS non_null, NULL::DATE AS min_date, NULL::DATE AS max_date FROM warehouse_stock
UNION ALL SELECT 'warehouse_stock' AS table_name, 'committed' AS column_name, count(*) AS rows, count(committed) AS non_null, NULL::DATE AS min_date, NULL::DATE AS max_date FROM warehouse_stock
UNION ALL SELECT 'warehouse_stock' AS table_name, 'unit_cost' AS column_name, count(*) AS rows, count(unit_cost) AS non_null, NULL::DATE AS min_date, NULL::DATE AS max_date FROM warehouse_stock
UNION ALL SELECT 'warehouse_stock' AS table_name, 'last_purchase' AS column_name, count(*) AS rows, count(last_purchase) AS non_null, min(last_purchase)::DATE AS min_date, max(last_purchase)::DATE AS max_date FROM warehouse_stock
UNION ALL SELECT 'warehouse_stock' AS table_name, 'last_sale' AS column_name, count(*) AS rows, count(last_sale) AS non_null, min(last_sale)::DATE AS min_date, max(last_sale)::DATE AS max_date FROM warehouse_stock
UNION ALL SELECT 'warehouse_stock' AS table_name, 'last_issue' AS column_name, count(*) AS rows, count(last_issue) AS non_null, min(last_issue)::DATE AS min_date, max(last_issue)::DATE AS max_date FROM warehouse_stock
UNION ALL SELECT 'warehouse_stock' AS table_name, 'last_receipt' AS column_name, count(*) AS rows, count(last_receipt) AS non_null, min(last_receipt)::DATE AS min_date, max(last_receipt)::DATE AS max_date FROM warehouse_stock
UNION ALL SELECT 'price_history' AS table_name, 'id' AS column_name, count(*) AS rows, count(id) AS non_null, NULL::DATE AS min_date, NULL::DATE AS max_date FROM price_history
UNION ALL SELECT 'price_history' AS table_name, 'item_id' AS column_name, count(*) AS rows, count(item_id) AS non_null, NULL::DATE AS min_date, NULL::DATE AS max_date FROM price_history
UNION ALL SELECT 'price_history' AS table_name, 'list_id' AS column_name, count(*) AS rows, count(list_id) AS non_null, NULL::DATE AS min_date, NULL::DATE AS max_date FROM price_history
UNION ALL SELECT 'price_history' AS table_name, 'activated_on' AS column_name, count(*) AS rows, count(activated_on) AS non_null, min(activated_on)::DATE AS min_date, max(activated_on)::DATE AS max_date FROM price_history
UNION ALL SELECT 'price_history' AS table_name, 'price' AS column_name, count(*) AS rows, count(price) AS non_null, NULL::DATE AS min_date, NULL::DATE AS max_date FROM price_history
UNION ALL SELECT 'invoice_lines' AS table_name, 'line_id' AS column_name, count(*) AS rows, count(line_id) AS non_null, NULL::DATE AS min_date, NULL::DATE AS max_date FROM invoice_lines
UNION ALL SELECT 'invoice_lines' AS table_name, 'item_id' AS column_name, count(*) AS rows, count(item_id) AS non_null, NULL::DATE AS min_date, NULL::DATE AS max_date FROM invoice_lines
UNION ALL SELECT 'invoice_lines' AS table_name, 'invoice_date' AS column_name, count(*) AS rows, count(invoice_date) AS non_null, min(invoice_date)::DATE AS min_date, max(invoice_date)::DATE AS max_date FROM invoice_lines
UNION ALL SELECT 'invoice_lines' AS table_name, 'doc_type' AS column_name, count(*) AS rows, count(doc_type) AS non_null, NULL::DATE AS min_date, NULL::DATE AS max_date FROM invoice_lines
UNION ALL SELECT 'invoice_lines' AS table_name, 'doc_number' AS column_name, count(*) AS rows, count(doc_number) AS non_null, NULL::DATE AS min_date, NULL::DATE AS max_date FROM invoice_lines
UNION ALL SELECT 'invoice_lines' AS table_name, 'status' AS column_name, count(*) AS rows, count(status) AS non_null, NULL::DATE AS min_date, NULL::DATE AS max_date FROM invoice_lines
UNION ALL SELECT 'invoice_lines' AS table_name, 'nature' AS column_name, count(*) AS rows, count(nature) AS non_null, NULL::DATE AS min_date, NULL::DATE AS max_date FROM invoice_lines
UNION ALL SELECT 'invoice_lines' AS table_name, 'customer' AS column_name, count(*) AS rows, count(customer) AS non_null, NULL::DATE AS min_date, NULL::DATE AS max_date FROM invoice_lines
UNION ALL SELECT 'invoice_lines' AS table_name, 'seller' AS column_name, count(*) AS rows, count(seller) AS non_null, NULL::DATE AS min_date, NULL::DATE AS max_date FROM invoice_lines
UNION ALL SELECT 'invoice_lines' AS table_name, 'site' AS column_name, count(*) AS rows, count(site) AS non_null, NULL::DATE AS min_date, NULL::DATE AS max_date FROM invoice_lines
UNION ALL SELECT 'invoice_lines' AS table_name, 'business_unit' AS column_name, count(*) AS rows, count(business_unit) AS non_null, NULL::DATE AS min_date, NULL::DATE AS max_date FROM invoice_lines
UNION ALL SELECT 'invoice_lines' AS table_name, 'warehouse' AS column_name, count(*) AS rows, count(warehouse) AS non_null, NULL::DATE AS min_date, NULL::DATE AS max_date FROM invoice_lines
UNION ALL SELECT 'invoice_lines' AS table_name, 'list_id' AS column_name, count(*) AS rows, count(list_id) AS non_null, NULL::DATE AS min_date, NULL::DATE AS max_date FROM invoice_lines
UNION ALL SELECT 'invoice_lines' AS table_name, 'quantity' AS column_name, count(*) AS rows, count(quantity) AS non_null, NULL::DATE AS min_date, NULL::DATE AS max_date FROM invoice_lines
UNION ALL SELECT 'invoice_lines' AS table_name, 'gross' AS column_name, count(*) AS rows, count(gross) AS non_null, NULL::DATE AS min_date, NULL::DATE AS max_date FROM invoice_lines
UNION ALL SELECT 'invoice_lines' AS table_name, 'line_discount' AS column_name, count(*) AS rows, count(line_discount) AS non_null, NULL::DATE AS min_date, NULL::DATE AS max_date FROM invoice_lines
UNION ALL SELECT 'invoice_lines' AS table_name, 'global_discount' AS column_name, count(*) AS rows, count(global_discount) AS non_null, NULL::DATE AS min_date, NULL::DATE AS max_date FROM invoice_lines
UNION ALL SELECT 'invoice_lines' AS table_name, 'cost' AS column_name, count(*) AS rows, count(cost) AS non_null, NULL::DATE AS min_date, NULL::DATE AS max_date FROM invoice_lines
UNION ALL SELECT 'quote_requests' AS table_name, 'ordinal' AS column_name, count(*) AS rows, count(ordinal) AS non_null, NULL::DATE AS min_date, NULL::DATE AS max_date FROM quote_requests
UNION ALL SELECT 'quote_requests' AS table_name, 'part' AS column_name, count(*) AS rows, count(part) AS non_null, NULL::DATE AS min_date, NULL::DATE AS max_date FROM quote_requests
UNION ALL SELECT 'customs_declarations' AS table_name, 'row_id' AS column_name, count(*) AS rows, count(row_id) AS non_null, NULL::DATE AS min_date, NULL::DATE AS max_date FROM customs_declarations
UNION ALL SELECT 'customs_declarations' AS table_name, 'description' AS column_name, count(*) AS rows, count(description) AS non_null, NULL::DATE AS min_date, NULL::DATE AS max_date FROM customs_declarations
UNION ALL SELECT 'customs_declarations' AS table_name, 'supplier' AS column_name, count(*) AS rows, count(supplier) AS non_null, NULL::DATE AS min_date, NULL::DATE AS max_date FROM customs_declarations
UNION ALL SELECT 'customs_declarations' AS table_name, 'importer' AS column_name, count(*) AS rows, count(importer) AS non_null, NULL::DATE AS min_date, NULL::DATE AS max_date FROM customs_declarations
UNION ALL SELECT 'customs_declarations' AS table_name, 'reply' AS column_name, count(*) AS rows, count(reply) AS non_null, NULL::DATE AS min_date, NULL::DATE AS max_date FROM customs_declarations
UNION ALL SELECT 'product_pages' AS table_name, 'page_id' AS column_name, count(*) AS rows, count(page_id) AS non_null, NULL::DATE AS min_date, NULL::DATE AS max_date FROM product_pages
UNION ALL SELECT 'product_pages' AS table_name, 'part' AS column_name, count(*) AS rows, count(part) AS non_null, NULL::DATE AS min_date, NULL::DATE AS max_date FROM product_pages
UNION ALL SELECT 'product_pages' AS table_name, 'order_type' AS column_name, count(*) AS rows, count(order_type) AS non_null, NULL::DATE AS min_date, NULL::DATE AS max_date FROM product_pages
UNION ALL SELECT 'product_pages' AS table_name, 'locale' AS column_name, count(*) AS rows, count(locale) AS non_null, NULL::DATE AS min_date, NULL::DATE AS max_date FROM product_pages
UNION ALL SELECT 'product_pages' AS table_name, 'fetched_at' AS column_name, count(*) AS rows, count(fetched_at) AS non_null, min(fetched_at)::DATE AS min_date, max(fetched_at)::DATE AS max_date FROM product_pages
UNION ALL SELECT 'product_pages' AS table_name, 'html' AS column_name, count(*) AS rows, count(html) AS non_null, NULL::DATE AS min_date, NULL::DATE AS max_date FROM product_pages"""

INFER_NUMERIC_COLUMNS_SQL = """
SELECT 'supplier_lists' AS table_name, 'dealer_net_text' AS column_name, count(dealer_net_text) AS non_null,
       count(*) FILTER (WHERE regexp_full_match(trim(dealer_net_text), '-?[0-9]+(\\.[0-9]+)?')) AS parsed,
       count(*) FILTER (WHERE trim(dealer_net_text) <> '') > 0
       AND count(*) FILTER (WHERE regexp_full_match(trim(dealer_net_text), '-?[0-9]+(\\.[0-9]+)?'))
           > count(*) FILTER (WHERE trim(dealer_net_text) <> '') * 0.9 AS numeric
FROM supplier_lists"""

_BRIDGE = f"""{stock_rows()}, {attributes()}, {alternate_pairs()},
keys AS (SELECT item_id, {norm('part')} AS k FROM part_master),
c1 AS (SELECT {norm('part')} AS principal, min(item_id) AS via_item FROM part_master
       WHERE company_id = 1 AND {norm('part')} IS NOT NULL GROUP BY 1),
via AS (SELECT alt.m AS k, arg_min(pa, c1.principal).pricing_group AS vg, arg_min(pa, c1.principal).line AS vl
        FROM alt JOIN c1 ON c1.principal = alt.own JOIN pa ON pa.item_id = c1.via_item GROUP BY alt.m),
br AS (SELECT ws.item_id, ws.site, ws.warehouse,
              CASE WHEN own.item_id IS NOT NULL THEN 'catalog' WHEN via.k IS NOT NULL THEN 'alternate' ELSE 'none' END
                AS route,
              CASE WHEN own.item_id IS NOT NULL THEN own.pricing_group ELSE via.vg END AS pricing_group,
              CASE WHEN own.item_id IS NOT NULL THEN own.line ELSE via.vl END AS line,
              (ws.on_hand::DECIMAL(38,4) * coalesce(ws.unit_cost, 0))::DECIMAL(18,6) AS value
       FROM ws LEFT JOIN keys USING (item_id) LEFT JOIN pa own ON own.item_id = ws.item_id
       LEFT JOIN via ON via.k = keys.k)"""

BRIDGE_JOIN_SQL = f"WITH {_BRIDGE} SELECT * FROM br"

JOIN_COVERAGE_SQL = f"""WITH {_BRIDGE}
SELECT r.route, count(br.route) AS rows,
       CASE WHEN (SELECT count(*) FROM br) > 0 THEN round(count(br.route) * 100.0 / (SELECT count(*) FROM br), 2)
            ELSE 0 END AS pct
FROM (VALUES ('catalog'), ('alternate'), ('none')) r(route) LEFT JOIN br ON br.route = r.route GROUP BY r.route"""
