"""Column descriptions for sources and models. A table can override one where the column has a different meaning."""

from collections.abc import Mapping
from dataclasses import dataclass, field

COLUMN_DESCRIPTIONS = {
    "label": "Product type, as the cosmetics catalog writes it.",
    "product_type": "Product type, as the product's catalog writes it.",
    "label_mapped": "Harmonised product type in lower case; the catalog's own where no mapping exists.",
    "brand": "Brand name.",
    "name": "Product name. With the brand, it identifies a cosmetics product.",
    "product_name": "Product name; for skincare, the shop title with brand and pack size.",
    "product_url": "Address of the shop listing, which identifies it.",
    "price": "List price: pounds for skincare, and an unstated currency for cosmetics.",
    "price_numeric": "List price in pounds, read from the price text; null if that is unreadable.",
    "rank": "Shoppers' score from 1 to 5. 0 means not rated, and skincare has none.",
    "ingredients": "Ingredient text from the pack, largest share first.",
    "clean_ingreds": "Ingredients as the shop lists them, written like ['a', 'b'].",
    "ingredients_list": "Comma-separated ingredients without decoration, largest share first.",
    "ingredients_skc_list": "The shop's ingredients, comma-separated and without brackets or quotes.",
    **{
        skin_type: f"1 if the product suits {skin_type} skin, else 0; null where the catalog does not say."
        for skin_type in ("combination", "dry", "normal", "oily", "sensitive")
    },
    "source": "The catalog that the row comes from: cosmetics or skincare.",
    "sales_person": "Seller who made the sale.",
    "country": "Country that the shipment went to.",
    "product": "Name of the product sold, meant to equal a catalog's product name.",
    "date": "Day of sale as delivered: text, normally yyyy-MM-dd.",
    "amount": "Dollars paid for the whole shipment.",
    "boxes_shipped": "Number of boxes in the shipment.",
    "ref_no": "The substance's number in the regulator's register.",
    "inci_name": "The substance's name on labels.",
    "registry_no": "Chemical registry numbers, separated by slashes.",
    "description": "The regulator's description of the substance.",
    "restriction": "The register's note on restrictions.",
    "functions": "Comma-separated uses of the substance.",
    "update_date": "Day of the entry's last revision: text, dd/MM/yyyy.",
    "entry_no": "Number of the entry in its annex.",
    "max_percent": "Highest concentration allowed, in percent.",
    "conditions": "Conditions of use.",
    "source_file": "File in which the row was delivered.",
    "loaded_at": "Time at which the row was loaded.",
    "unreadable_numbers": "How many of the row's number fields held other text, and became null.",
}
UNDECLARED_COLUMN_DESCRIPTION = (
    "Delivered in the files, but not declared for this feed."
)


@dataclass(frozen=True)
class TableDescription:
    """A table's description and its overrides of `COLUMN_DESCRIPTIONS`."""

    table: str
    own_columns: Mapping[str, str] = field(default_factory=dict, hash=False)

    def column(self, name: str) -> str:
        return self.own_columns.get(name) or COLUMN_DESCRIPTIONS.get(
            name.removeprefix("_"), UNDECLARED_COLUMN_DESCRIPTION
        )
