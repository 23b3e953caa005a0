"""Input tables of the distributor: one Parquet dataset per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOMAIN_TABLES = (
    "part_master", "item_criteria", "part_alternates", "supplier_lists", "import_lines",
    "import_charges", "warehouse_stock", "price_history", "invoice_lines", "quote_requests",
    "customs_declarations", "product_pages",
)


# Declared schema of every input table. Money is DECIMAL(18,6), quantities
# DECIMAL(18,4); part numbers and codes stay text so leading zeros survive.
SCHEMAS = {
    "part_master": "item_id BIGINT, company_id INT, part STRING, description STRING, unit STRING, "
                   "item_type INT, inventory_type STRING, status INT, updated_at TIMESTAMP_NTZ",
    "item_criteria": "item_id BIGINT, plan STRING, code STRING, label STRING",
    "part_alternates": "part STRING, alternate STRING",
    "supplier_lists": "ordinal BIGINT, origin STRING, part STRING, price DECIMAL(18,6), stock BIGINT, "
                      "dealer_net_text STRING",
    "import_lines": "line_id BIGINT, import_id BIGINT, item_id BIGINT, import_date DATE, posted_date DATE, "
                    "status INT, doc_type STRING, country STRING, supplier STRING, buyer STRING, "
                    "quantity DECIMAL(18,4), unit_usd DECIMAL(18,6), fx DECIMAL(18,6)",
    "import_charges": "line_id BIGINT, concept INT, amount DECIMAL(18,6)",
    "warehouse_stock": "item_id BIGINT, site STRING, warehouse STRING, on_hand DECIMAL(18,4), "
                       "committed DECIMAL(18,4), unit_cost DECIMAL(18,6), last_purchase DATE, last_sale DATE, "
                       "last_issue DATE, last_receipt DATE",
    "price_history": "id BIGINT, item_id BIGINT, list_id STRING, activated_on DATE, price DECIMAL(18,6)",
    "invoice_lines": "line_id BIGINT, item_id BIGINT, invoice_date DATE, doc_type STRING, doc_number BIGINT, "
                     "status INT, nature INT, customer STRING, seller STRING, site STRING, business_unit STRING, "
                     "warehouse STRING, list_id STRING, quantity DECIMAL(18,4), gross DECIMAL(18,6), "
                     "line_discount DECIMAL(18,6), global_discount DECIMAL(18,6), cost DECIMAL(18,6)",
    "quote_requests": "ordinal BIGINT, part STRING",
    "customs_declarations": "row_id BIGINT, description STRING, supplier STRING, importer STRING, reply STRING",
    "product_pages": "page_id BIGINT, part STRING, order_type STRING, locale STRING, fetched_at TIMESTAMP_NTZ, "
                     "html STRING",
    "market_series": "quote_id BIGINT, region STRING, commodity STRING, quoted_on DATE, price DECIMAL(18,6), fx DECIMAL(18,6)",
    "reply_lines": "line_no BIGINT, batch STRING, line STRING",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table, read with its declared schema when it has one."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


class Tables:
    """Lazy accessor: ``Tables(spark, root).invoice_lines`` reads that table once per plan."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]


def company_items(part_master: DataFrame, company_id: int = 1) -> DataFrame:
    """Catalog items of one company."""
    return part_master.where(F.col("company_id") == company_id)
