"""Readers of the delimited files users upload and of source databases.

Every reader declares its columns: keys stay text, so leading zeros and a
literal ``NA`` survive, and file order is kept in an ``ordinal`` column
(``monotonically_increasing_id`` grows with a file's byte offset, and a file's
splits are read in offset order).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.keys import norm_key
from ..functions.numbers import parse_latin, parse_loose

# Column positions of the supplier workbooks exported as CSV: the key is the
# first column and the list price the ninth; the stock column depends on the
# origin's sheet; dealer net prices sit in the sixth to eighth columns.
KEY_POSITION = 0
PRICE_POSITION = 8
STOCK_POSITIONS = {"BR": 8, "EUR": 11, "USA": 12}
DEALER_NET_POSITIONS = (5, 6, 7)
# Header names that mark the key column of an uploaded key list, case-blind.
KEY_COLUMN_NAMES = ("referencia", "referencias", "ref", "codigo")

ENCODINGS = {"utf-8": "UTF-8", "utf-8-sig": "UTF-8", "latin-1": "ISO-8859-1", "latin1": "ISO-8859-1"}


def _csv(spark: SparkSession, sep: str, encoding: str, header: bool):
    return (spark.read.option("sep", sep).option("header", str(header).lower())
            .option("encoding", ENCODINGS.get(encoding.lower(), encoding))
            .option("mode", "PERMISSIVE").option("nullValue", "").option("emptyValue", ""))


def read_delimited(spark: SparkSession, path: str, schema: str | T.StructType, sep: str = ";",
                   encoding: str = "utf-8", header: bool = True) -> DataFrame:
    """A delimited file read with an explicit schema (``;``, ``,`` or tab; UTF-8 or Latin-1)."""
    return _csv(spark, sep, encoding, header).schema(schema).csv(path)


def _positional(spark: SparkSession, path: str, sep: str, encoding: str, header: bool) -> DataFrame:
    """Every column as text, named ``_c0``, ``_c1``... by position, with the file order."""
    df = _csv(spark, sep, encoding, header).option("inferSchema", "false").csv(path)
    df = df.toDF(*[f"_c{i}" for i in range(len(df.columns))])
    return df.withColumn("ordinal", F.monotonically_increasing_id())


def read_price_list(spark: SparkSession, path: str, origin: str, sep: str = ",", encoding: str = "utf-8",
                    header: bool = True, key_position: int = KEY_POSITION,
                    price_position: int | None = PRICE_POSITION, stock_position: int | None = None,
                    dealer_positions: Sequence[int] = ()) -> DataFrame:
    """Supplier list of one origin picked by column position; blank keys dropped, first row per key kept.

    Output: ordinal, origin, part, part_key, price (DECIMAL(18,6)), stock (BIGINT) and
    ``dealer_net_<i>`` for each dealer position (Latin-format numbers).
    """
    raw = _positional(spark, path, sep, encoding, header)

    def col(pos):
        return F.col(f"_c{pos}") if pos is not None and pos < len(raw.columns) - 1 else F.lit(None).cast("string")

    price = parse_loose(col(price_position)).cast("decimal(18,6)")
    stock = parse_loose(col(stock_position)).cast("bigint")
    dealers = [parse_latin(col(p)).alias(f"dealer_net_{i}") for i, p in enumerate(dealer_positions, 1)]
    rows = raw.select("ordinal", F.lit(origin).alias("origin"), col(key_position).alias("part"),
                      norm_key(col(key_position)).alias("part_key"), price.alias("price"),
                      stock.alias("stock"), *dealers).where(F.col("part_key").isNotNull())
    keep = F.struct(*[c for c in rows.columns if c not in ("part_key",)])
    first = rows.groupBy("part_key").agg(F.min_by(keep, F.col("ordinal")).alias("r"))
    return first.select("r.ordinal", "r.origin", "r.part", "part_key", "r.price", "r.stock",
                        *[f"r.dealer_net_{i}" for i in range(1, len(dealer_positions) + 1)])


def read_export_folder(spark: SparkSession, pattern: str, schema: str | T.StructType, sep: str = ",",
                       encoding: str = "utf-8") -> DataFrame:
    """All per-batch exports matching ``pattern`` stacked into one table with their file name.

    Files are read without a header so that repeated header lines inside
    concatenated exports are recognised and dropped like the first one.
    """
    struct = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    as_text = T.StructType([T.StructField(f.name, T.StringType()) for f in struct.fields])
    raw = _csv(spark, sep, encoding, header=False).schema(as_text).csv(pattern)
    names = [f.name for f in struct.fields]
    is_header = reduce(lambda a, b: a & b, [F.lower(F.trim(F.col(n))) == n.lower() for n in names])
    rows = raw.where(~F.coalesce(is_header, F.lit(False)))
    typed = [F.col(f.name).try_cast(f.dataType).alias(f.name) if f.dataType != T.StringType() else F.col(f.name)
             for f in struct.fields]
    return rows.select(*typed, F.col("_metadata.file_name").alias("source_file"))


def read_key_list(spark: SparkSession, path: str, sep: str = ",", encoding: str = "utf-8") -> DataFrame:
    """Uploaded key list: the column named referencia(s), ref or codigo (else the first), with file order.

    Output: ordinal, part; pass it to ``operators.catalog.read_key_list`` for the distinct keys.
    """
    df = _csv(spark, sep, encoding, header=True).option("inferSchema", "false").csv(path)
    by_name = {c.strip().lower().lstrip("﻿"): c for c in df.columns}
    column = next((by_name[n] for n in KEY_COLUMN_NAMES if n in by_name), df.columns[0])
    return df.select(F.monotonically_increasing_id().alias("ordinal"), F.col(f"`{column}`").alias("part"))


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None, num_partitions: int = 8,
              fetch_size: int = 50_000, properties: dict | None = None) -> DataFrame:
    """A source table or query read in parallel ranges of ``partition_column``; column names trimmed."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("fetchsize", fetch_size)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions))
    df = reader.load()
    return df.toDF(*[c.strip() for c in df.columns])
