"""Business parameters. Every constant here is a default that callers may override."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

AS_OF = dt.date(2026, 7, 1)

# Landed-cost factors per sourcing region (BR, USA, EUR/other), by use.
PIPELINE_FACTORS = {"BR": 1.25, "USA": 1.25, "EUR": 1.5}
QUOTE_FACTORS = {"BR": 1.35, "USA": 1.35, "EUR": 1.55}
AUDIT_FACTORS = {"BR": 1.25, "USA": 1.25, "EUR": 1.6}

ORIGINS = ("BR", "USA", "EUR")

# Country codes of the import documents that map to a sourcing region.
BR_COUNTRIES = ("076", "105")
USA_COUNTRIES = ("249", "840")
# Countries counted as EUR when computing purchase shares (Italy, France).
EUR_SHARE_COUNTRIES = ("380", "250")


@dataclass(frozen=True)
class QuoteParams:
    """Defaults of the quote sheet: exchange rate, sale margin and floor margin."""
    rate: float = 4200.0
    margin: float = 0.25
    floor_margin: float = 0.40
    min_stock: int = 0
    factors: dict = field(default_factory=lambda: dict(QUOTE_FACTORS))


@dataclass(frozen=True)
class Policy:
    """Target margin percent, tolerance in points and maximum stock-cost spread."""
    target_pct: float
    tolerance_pp: float
    max_spread: float


DEFAULT_POLICY = Policy(40.0, 15.0, 0.45)
# Policy per pricing category, matched case-blind on trimmed text.
CATEGORY_POLICIES = {
    "general": Policy(40.0, 15.0, 0.40),
    "filtros": Policy(35.0, 12.0, 0.30),
    "lubricantes": Policy(45.0, 10.0, 0.15),
}


@dataclass(frozen=True)
class SeverityThresholds:
    """Relative-gap thresholds of the five-level cost severity."""
    critical_rel: float = 0.30
    critical_iqr: float = 3.0
    moderate_high_rel: float = 0.20
    moderate_low_rel: float = 0.10


@dataclass(frozen=True)
class AlertParams:
    """Weights of the alert score and thresholds of the significant-change test."""
    price_weight: float = 0.55
    cost_weight: float = 0.45
    price_threshold: float = 20.0
    cost_threshold: float = 15.0


# Words of a declaration that name the class of the goods or say that they are used.
GOODS_WORDS = {
    ("class", "FORKLIFT"): ("MONTACARGAS", "MONTACARGA", "AUTOELEVADOR", "GRUA HORQUILLA", "GRÚA HORQUILLA",
                            "CARRETILLA ELEVADORA", "FORKLIFT"),
    ("class", "MEWPS"): ("TIJERA", "TIJERAS", "PLATAFORMA", "PLATAFORMAS", "ELEVADORA", "BOOM LIFT", "SCISSOR LIFT"),
    ("class", "TELEHANDLER"): ("MANIPULADOR TELESCOPICO", "MANIPULADOR TELESCÓPICO", "MANIPULADORA TELESCOPICA",
                               "MANIPULADORA TELESCÓPICA", "TELEHANDLER"),
    ("condition", "USADO"): ("USADO", "USADA", "USADOS", "USADAS", "SEMINUEVO", "SEMINUEVA", "REACONDICIONADO",
                             "REACONDICIONADA", "SEGUNDA MANO", "USED"),
}
