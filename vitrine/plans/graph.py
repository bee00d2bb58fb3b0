"""Model definitions, with their layers, tags and dependencies."""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from vitrine.models.intermediate import (
    enrich_cosmetics,
    enrich_sales,
    enrich_skincare,
    map_labels,
)
from vitrine.models.marts import publish_sales, unify_products
from vitrine.models.staging import stage_cosmetics, stage_sales, stage_skincare
from vitrine.sources.descriptions import TableDescription
from vitrine.sources.tables import Sources


@dataclass(frozen=True)
class Layer:
    name: str
    materialized: str
    tags: tuple[str, ...] = ()


@dataclass(frozen=True)
class Model:
    """A named dataset produced by applying `transform` to `inputs`, which are source tables or other models."""

    name: str
    layer: Layer
    transform: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    description: TableDescription

    @property
    def is_view(self) -> bool:
        return self.layer.materialized == "view"


STAGING = Layer("staging", "view")
INTERMEDIATE = Layer("intermediate", "table", ("silver", "transformed"))
MARTS = Layer("marts", "table", ("gold", "BI_ready"))

_SHIPMENT_PRICE_DOCS = {"price": "Dollars paid for the whole shipment: the raw amount."}
_INFERRED_BRAND_DOCS = {
    "brand": "Brand name. For a shop listing it is inferred from the title, or 'unknown'."
}

MODELS = {
    model.name: model
    for model in (
        Model(
            "stg_cosmetics_products",
            STAGING,
            stage_cosmetics,
            ("cosmetics_products",),
            TableDescription(
                "Cosmetics listings that have a real ingredient list, with that list cleaned."
            ),
        ),
        Model(
            "stg_skincare_products",
            STAGING,
            stage_skincare,
            ("skincare_products",),
            TableDescription(
                "Skincare listings that have a real ingredient list, with list and price cleaned."
            ),
        ),
        Model(
            "stg_sales_data",
            STAGING,
            stage_sales,
            ("sales_data",),
            TableDescription(
                "Every delivered sale, valid or not, under the models' column names.",
                _SHIPMENT_PRICE_DOCS,
            ),
        ),
        Model(
            "int_cosmetics_enrichment",
            INTERMEDIATE,
            enrich_cosmetics,
            ("stg_cosmetics_products", "cosmetics_enrichment"),
            TableDescription(
                "Staged and hand-kept cosmetics in the common product layout."
            ),
        ),
        Model(
            "int_skincare_enrichment",
            INTERMEDIATE,
            enrich_skincare,
            ("stg_skincare_products", "skincare_enrichment", "brand_mapping"),
            TableDescription(
                "Staged and hand-kept skincare; a title repeats per matching brand pattern.",
                _INFERRED_BRAND_DOCS,
            ),
        ),
        Model(
            "int_sales_enrichment",
            INTERMEDIATE,
            enrich_sales,
            ("stg_sales_data", "sales_enrichment"),
            TableDescription(
                "Delivered and hand-kept sales together. A sale in both appears twice.",
                _SHIPMENT_PRICE_DOCS,
            ),
        ),
        Model(
            "int_cosmetics_pre_mart",
            INTERMEDIATE,
            partial(map_labels, source="cosmetics"),
            ("int_cosmetics_enrichment", "label_mapping"),
            TableDescription("Cosmetics with their harmonised product type."),
        ),
        Model(
            "int_skincare_pre_mart",
            INTERMEDIATE,
            partial(map_labels, source="skincare"),
            ("int_skincare_enrichment", "label_mapping"),
            TableDescription(
                "Skincare with its harmonised product type, a row per matching mapping.",
                _INFERRED_BRAND_DOCS,
            ),
        ),
        Model(
            "mart_unified_products",
            MARTS,
            unify_products,
            ("int_cosmetics_enrichment", "int_skincare_enrichment"),
            TableDescription(
                "The listings of both catalogs. Compare prices only within one source.",
                _INFERRED_BRAND_DOCS,
            ),
        ),
        Model(
            "mart_sales",
            MARTS,
            publish_sales,
            ("stg_sales_data",),
            TableDescription(
                "Delivered sales for the dashboard, valid or not, without the seller.",
                _SHIPMENT_PRICE_DOCS,
            ),
        ),
    )
}


def build_model_plan(sources: Sources, name: str) -> DataFrame:
    """Return a model as one lazy plan over the source tables, writing nothing. Source tables are returned as is."""
    if name not in MODELS:
        return sources(name)
    model = MODELS[name]
    return model.transform(
        *(build_model_plan(sources, parent) for parent in model.inputs)
    )


def select(selector: str) -> set[str]:
    """Return the models matching a selector: a model name, `tag:<tag>` or `layer:<layer>`.

    A leading `+` includes all upstream models, and a trailing `+` includes all downstream models.
    """
    selected = {
        name
        for name, model in MODELS.items()
        if selector.strip("+") in _get_model_selectors(model)
    }
    if not selected:
        raise ValueError(f"no model matches {selector!r}")
    upstream = (
        set().union(*map(ancestors, selected)) if selector.startswith("+") else set()
    )
    downstream = (
        {name for name in MODELS if ancestors(name) & selected}
        if selector.endswith("+")
        else set()
    )
    return selected | upstream | downstream


def ancestors(name: str) -> set[str]:
    """Return all models that this model depends on, directly or transitively."""
    parents = MODELS.keys() & MODELS[name].inputs
    return parents.union(*map(ancestors, parents))


def depth(name: str, selection: Collection[str]) -> int:
    """Return the length of the longest chain of selected models that must be built before this one."""
    return max(
        (
            depth(parent, selection) + 1
            for parent in MODELS[name].inputs
            if parent in selection
        ),
        default=0,
    )


def _get_model_selectors(model: Model) -> set[str]:
    return {
        model.name,
        f"layer:{model.layer.name}",
        *(f"tag:{tag}" for tag in model.layer.tags),
    }
