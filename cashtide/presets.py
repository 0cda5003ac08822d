"""Default treasury configuration: segments, routing rules, corridor and sheet layout."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cashtide.sources import schemas
from cashtide.sources.tables import create_literal_table

BANK = "SENT_TO_BANK"
CRYPTO = "SENT_TO_CRYPTO"

# Default segments in report order: name, display name and holiday countries.
SEGMENTS = (
    ("bamboo_cobre_col_mex", "Bamboo/Cobre - Colombia + Mexico", ["CO", "MX", "US"]),
    ("bamboo_brasil", "Bamboo - Brasil", ["US", "BR"]),
    ("bamboo_peru_uru_usd", "Bamboo - Peru + Uruguay USD", ["US", "PE"]),
    ("bamboo_peru_local", "Bamboo - Peru Local", ["US", "PE"]),
    ("zamp", "ZAMP", ["US"]),
    ("bvnk", "BVNK", ["US", "UK"]),
    ("zinli", "Zinli", ["US"]),
    ("payoneer", "Payoneer", ["US"]),
    ("paysend", "Paysend", ["US", "UK"]),
    ("astropay_usd", "Astropay USD", ["US"]),
    ("local_payment", "Local Payment", ["US", "PA", "MX", "BR", "PE"]),
    ("thunes", "Thunes", ["US", "UK"]),
    ("wise", "Wise", ["US", "UK"]),
    ("dlocal", "DLocal", ["US", "BR", "MX", "PE"]),
    ("transfermate", "Transfermate", ["US", "UK"]),
)
SEGMENT_NAMES = tuple(name for name, _, _ in SEGMENTS)

# Routing rules for each default segment. A rule lists the allowed values for each routing code;
# codes it omits are not checked.
RULES = {
    "bamboo_cobre_col_mex": [
        {
            "providers": ["BAMBOO", "COBRE"],
            "transaction_types": [BANK],
            "countries": ["COLOMBIA", "MEXICO"],
        }
    ],
    "bamboo_brasil": [
        {"providers": ["BAMBOO"], "transaction_types": [BANK], "countries": ["BRAZIL"]}
    ],
    "bamboo_peru_uru_usd": [
        {
            "providers": ["BAMBOO"],
            "transaction_types": [BANK],
            "countries": ["PERU", "URUGUAY"],
            "currencies": ["USD"],
        }
    ],
    "bamboo_peru_local": [
        {
            "providers": ["BAMBOO", "MANUAL"],
            "transaction_types": [BANK],
            "countries": ["PERU", "PARAGUAY", "NICARAGUA"],
            "currencies": ["PEN", "PYG", "NIO"],
        }
    ],
    "zamp": [{"providers": ["ZAMP"], "transaction_types": [CRYPTO]}],
    "bvnk": [{"providers": ["BVNK"], "transaction_types": [CRYPTO]}],
    "zinli": [{"transaction_types": ["SENT_TO_ZINLI"]}],
    "payoneer": [{"transaction_types": ["SENT_TO_PAYONEER"]}],
    "paysend": [{"transaction_types": ["SENT_TO_EXTERNAL_CARD"]}],
    "astropay_usd": [{"transaction_types": ["SENT_TO_ASTROPAY"]}],
    "local_payment": [
        {"providers": ["LOCAL_PAYMENTS"], "transaction_types": [BANK]},
        {"providers": ["MANUAL"], "countries": ["GUATEMALA"], "currencies": ["GTQ"]},
    ],
    "thunes": [
        {"providers": ["THUNES"], "transaction_types": [BANK]},
        {"providers": ["MANUAL"], "pay_flows": ["THUNES"]},
    ],
    "wise": [
        {"providers": ["MANUAL"], "transaction_types": [BANK], "pay_flows": ["WISE"]}
    ],
    "dlocal": [
        {"providers": ["DLOCAL"], "transaction_types": [BANK]},
        {
            "providers": ["MANUAL"],
            "pay_flows": ["DLOCAL"],
            "except_country": "GUATEMALA",
            "except_currency": "GTQ",
        },
    ],
    "transfermate": [
        {
            "providers": ["MANUAL"],
            "transaction_types": [BANK],
            "pay_flows": ["TRANSFERMATE"],
        }
    ],
}

# Country code for each payout destination covered by the holiday calendar.
DESTINATION_CALENDARS = {
    "COLOMBIA": "CO",
    "MEXICO": "MX",
    "BRAZIL": "BR",
    "PERU": "PE",
    "PANAMA": "PA",
    "UNITED STATES": "US",
    "UNITED KINGDOM": "GB",
}

# Also includes destinations that have holidays only when holiday rules are supplied for them.
DESTINATION_CODES = DESTINATION_CALENDARS | {
    "GUATEMALA": "GT",
    "URUGUAY": "UY",
    "PARAGUAY": "PY",
    "NICARAGUA": "NI",
}


@dataclass(frozen=True)
class Corridor:
    """Payouts from a set of providers to one destination country, forecast as a single series.

    ``holiday_country`` accepts any country code in the holiday calendar. If unset, destinations in
    ``DESTINATION_CALENDARS`` use their own holidays, and all others use none.
    """

    providers: tuple[str, ...] = ("MANUAL", "BAMBOO", "COBRE")
    country: str = "COLOMBIA"
    holiday_country: str | None = None


def build_default_registry(spark: SparkSession) -> DataFrame:
    """Build a ``segment_registry`` table from the default segments."""
    rows = [
        {
            "segment": name,
            "report_order": order,
            "display_name": title,
            "holiday_countries": codes,
        }
        for order, (name, title, codes) in enumerate(SEGMENTS, start=1)
    ]
    return create_literal_table(spark, rows, schemas.SEGMENT_REGISTRY)


def build_default_rules(spark: SparkSession) -> DataFrame:
    """Build a ``segment_rules`` table from the default routing rules."""
    flat_rules = [
        {"segment": name, **rule} for name, rules in RULES.items() for rule in rules
    ]
    rows = [
        {"rule_id": rule_id, **rule} for rule_id, rule in enumerate(flat_rules, start=1)
    ]
    return create_literal_table(spark, rows, schemas.SEGMENT_RULES)
