"""Binding of uploaded tables to a declared schema by column alias."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ColumnSpec:
    """One declared column: its name and type, the header names it may come under, and whether it must."""
    name: str
    type: str
    aliases: tuple[str, ...]
    required: bool = True


# Supplier price list uploads: English and Spanish header names, any case.
SUPPLIER_LIST_COLUMNS = (
    ColumnSpec("ordinal", "bigint", ("ordinal", "orden", "fila")),
    ColumnSpec("part", "string", ("part", "referencia", "ref", "codigo", "parte")),
    ColumnSpec("origin", "string", ("origin", "origen")),
    ColumnSpec("price", "decimal(18,6)", ("price", "precio", "precio_lista")),
    ColumnSpec("stock", "bigint", ("stock", "existencia", "disp", "disponible")),
    ColumnSpec("dealer_net_text", "string", ("dealer_net_text", "dealer_net", "precio_neto"), required=False),
)


def conform_columns(df: DataFrame, spec: Sequence[ColumnSpec]) -> DataFrame:
    """Select the declared columns from ``df``, matching header names case-blind after trimming.

    Optional columns that are absent become typed NULLs; a missing required
    column raises ``ValueError`` naming every missing one. Values that do not
    fit the declared type become NULL.
    """
    by_name = {c.strip().lower(): c for c in df.columns}
    cols, missing = [], []
    for column in spec:
        source = next((by_name[a.lower()] for a in column.aliases if a.lower() in by_name), None)
        if source is None:
            if column.required:
                missing.append(column.name)
            cols.append(F.lit(None).cast(column.type).alias(column.name))
        else:
            cols.append(F.col(f"`{source}`").try_cast(column.type).alias(column.name))
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    return df.select(*cols)
