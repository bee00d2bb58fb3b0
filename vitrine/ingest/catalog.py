"""Feed definitions for the raw layer, and the hard-coded ingredient risk reference table."""

from dataclasses import dataclass
from typing import NamedTuple

from vitrine.sources import tables
from vitrine.sources.csv_chunks import Dialect
from vitrine.sources.descriptions import TableDescription


@dataclass(frozen=True)
class Feed:
    """Configuration for loading a landing directory into the raw table of the same name.

    A bad record causes its entire file to be skipped. If `drops_bad_records` is set, only that record is dropped.
    """

    name: str
    schema: str
    description: TableDescription
    dialect: Dialect = Dialect()
    drops_bad_records: bool = False

    @property
    def columns(self) -> list[str]:
        return [column.split()[0] for column in self.schema.split(", ")]


ANNEX_BY_FEED = {"annex_ii": "II", "annex_iii": "III", "annex_iv": "IV", "annex_v": "V"}
ANNEX_TITLES = {
    "II": "prohibited substances",
    "III": "restricted substances",
    "IV": "permitted colorants",
    "V": "permitted preservatives",
}

COSMETICS = Feed(
    "cosmetics_products",
    tables.COSMETICS_SCHEMA,
    TableDescription("The cosmetics catalog's listings, as delivered."),
)
SKINCARE = Feed(
    "skincare_products",
    tables.SKINCARE_SCHEMA,
    TableDescription(
        "Listings of the skincare shop, as delivered.",
        {"price": "List price as text, such as £12.50."},
    ),
)
SALES = Feed(
    "sales_data",
    tables.SALES_SCHEMA,
    TableDescription("Wholesale shipments, as delivered."),
)
INVENTORY = Feed(
    "ingredient_inventory",
    tables.INVENTORY_SCHEMA,
    TableDescription("The regulator's register of substances."),
    drops_bad_records=True,
)
ANNEXES = tuple(
    Feed(
        name,
        tables.ANNEX_SCHEMA,
        TableDescription(f"Annex {annex}: {ANNEX_TITLES[annex]}."),
        Dialect("latin-1", ";"),
    )
    for name, annex in ANNEX_BY_FEED.items()
)

VALIDATED_FEEDS = (COSMETICS, SKINCARE, SALES)
CATALOG = (*VALIDATED_FEEDS, INVENTORY, *ANNEXES)


class Risk(NamedTuple):
    term: str
    category: str
    level: str
    reason: str


# Risk levels in ascending order and ingredient terms of concern, using the business's own terminology.
RISK_LEVELS = ("Baixo", "Médio", "Alto", "Muito Alto")
RISKS = (
    Risk("paraben", "Conservante", "Alto", "Desregulação Endócrina"),
    Risk("sulfate", "Surfactante", "Médio", "Irritação Cutânea / Ressecamento"),
    Risk("fragrance", "Fragrância", "Alto", "Alergia não especificada"),
    Risk("phthalate", "Fixador", "Alto", "Toxicidade Reprodutiva"),
    Risk("formaldehyde", "Conservante", "Muito Alto", "Carcinogênico / Alergia Severa"),
    Risk("linalool", "Fragrância Natural", "Baixo", "Sensibilizante em oxidação"),
)
RISK_TABLE = "ref_risk_ingredients"
RISK_SOURCE = "in-code reference"
RISK_SCHEMA = "ingrediente string, categoria string, risco string, motivo string"
