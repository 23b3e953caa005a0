"""Parsing of locale-formatted numbers held as text. Bad values become NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAIN_DECIMAL = "^-?[0-9]+(\\.[0-9]+)?\\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_plain(c) -> Column:
    """Double of a text that is a plain decimal (no exponent, no letters), else NULL."""
    x = _col(c)
    return F.when(x.rlike(PLAIN_DECIMAL), x.try_cast("double"))


def parse_loose(c) -> Column:
    """Loose format: commas become dots, then only digits, dots and minus are kept."""
    x = F.regexp_replace(F.translate(_col(c), ",", "."), "[^0-9.\\-]", "")
    return parse_plain(x)


def parse_currency(c) -> Column:
    """Currency text: spaces and '$' dropped, comma to dot; a lone '-' is NULL."""
    x = F.translate(F.regexp_replace(_col(c), "[ $]", ""), ",", ".")
    return parse_plain(x)


def parse_latin(c) -> Column:
    """Latin format (1.234,50): spaces, dots and currency text dropped, comma to dot."""
    x = F.regexp_replace(_col(c), "[^0-9,\\-]", "")
    return parse_plain(F.translate(x, ",", "."))


def parse_us(c) -> Column:
    """US format (1,234.50): the first number in the text, commas dropped."""
    x = F.regexp_extract(_col(c), "-?[0-9][0-9,]*(\\.[0-9]+)?", 0)
    return parse_plain(F.regexp_replace(x, ",", ""))


def parse_count_digits(c) -> Column:
    """Count cell: digits only; a cell without digits counts 0."""
    x = F.regexp_replace(_col(c), "[^0-9]", "")
    return F.coalesce(F.when(x != "", x.try_cast("bigint")), F.lit(0).cast("bigint"))


def parse_count_us(c) -> Column:
    """US count cell: commas dropped, then the first run of digits; none counts 0."""
    x = F.regexp_extract(F.regexp_replace(_col(c), ",", ""), "[0-9]+", 0)
    return F.coalesce(F.when(x != "", x.try_cast("bigint")), F.lit(0).cast("bigint"))


def round_half_up(c, scale: int, precision: int = 18) -> Column:
    """Round to ``scale`` places half up through a decimal, so doubles round like money."""
    x = _col(c).cast("decimal(38,12)")
    return F.round(x, scale).cast(f"decimal({precision},{scale})")


def round_double(c, scale: int) -> Column:
    """Half-up rounding of a double that stays a double."""
    return round_half_up(c, scale, 38).cast("double")


def ratio(num, den) -> Column:
    """num / den as a double; NULL when den is 0 or either side is NULL."""
    n, d = _col(num), _col(den)
    return F.when(d != 0, n.cast("double") / d.cast("double"))
