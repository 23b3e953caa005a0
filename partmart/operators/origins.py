"""Sourcing regions of import lines and landed-cost factors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..params import BR_COUNTRIES, EUR_SHARE_COUNTRIES, USA_COUNTRIES


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def origin_of_country(country) -> Column:
    """BR, USA or OTHER from a 3-digit country code; NULL or blank is OTHER."""
    c = F.trim(_col(country))
    return (F.when(c.isin(list(BR_COUNTRIES)), F.lit("BR"))
            .when(c.isin(list(USA_COUNTRIES)), F.lit("USA"))
            .otherwise(F.lit("OTHER")))


def priced_origin_of_country(country) -> Column:
    """As ``origin_of_country`` with OTHER priced and shown as EUR."""
    o = origin_of_country(country)
    return F.when(o == "OTHER", F.lit("EUR")).otherwise(o)


def share_origin_of_country(country) -> Column:
    """Region used for purchase shares: BR, USA, EUR (Italy, France) or NULL (dropped)."""
    c = F.trim(_col(country))
    return (F.when(c.isin(list(BR_COUNTRIES)), F.lit("BR"))
            .when(c.isin(list(USA_COUNTRIES)), F.lit("USA"))
            .when(c.isin(list(EUR_SHARE_COUNTRIES)), F.lit("EUR")))


def factor_of(origin, factors: dict) -> Column:
    """Landed-cost factor of a region; anything but BR and USA takes the EUR factor."""
    o = _col(origin)
    return (F.when(o == "BR", F.lit(float(factors["BR"])))
            .when(o == "USA", F.lit(float(factors["USA"])))
            .otherwise(F.lit(float(factors["EUR"]))))
