"""Part-number normalisation: one canonical join key for every raw spelling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Letters and digits with single separators between them: no step but upper-casing changes such a text.
CLEAN_KEY = '^[A-Za-z0-9]++(?:[.\\-"/ ][A-Za-z0-9]++)*+\\z'


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_key(c) -> Column:
    """Canonical part key of a raw part number; NULL when nothing is left.

    Steps, in order: delete tab, CR and LF; trim spaces; '_' becomes '-';
    delete every character but ASCII letters, digits, '.', '-', '"', '/' and
    space; strip leading and trailing dots; collapse dot runs; collapse dash
    runs; delete spaces around dashes; collapse space runs; trim; upper-case.
    """
    # '_' becomes '-' and tab, CR, LF are deleted in one character map; neither
    # touches spaces, so the trim that follows sees what the separate steps see.
    raw = F.trim(F.translate(_col(c), "_\t\r\n", "-"))
    x = F.regexp_replace(raw, '[^A-Za-z0-9.\\-"/ ]', "")
    x = F.regexp_replace(x, "^\\.+|\\.+$", "")
    # a run holds one character, so dot runs and dash runs collapse in one pass
    x = F.regexp_replace(x, "([.-])\\1+", "$1")
    x = F.regexp_replace(x, " *- *", "-")
    x = F.regexp_replace(x, " {2,}", " ")
    # most part numbers are clean, and one test is much cheaper than all the steps
    return F.nullif(F.upper(F.when(raw.rlike(CLEAN_KEY), raw).otherwise(F.trim(x))), F.lit(""))


def request_key(c) -> Column:
    """Key of an uploaded request: a spreadsheet's trailing '.0' on a number is dropped first."""
    raw = F.trim(F.regexp_replace(_col(c), "[\\t\\r\\n]", ""))
    return norm_key(F.regexp_replace(raw, "^([0-9]+)\\.0$", "$1"))


def trimmed_or_null(c) -> Column:
    """Trimmed text, NULL when blank."""
    x = F.trim(_col(c))
    return F.when(x != "", x)
