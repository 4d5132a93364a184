"""Extract definitions: the source entity set, filter and fields for each staging table."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, try_variant_get

from stocklight.operators.columns import append_key_columns
from stocklight.operators.flatten import Field
from stocklight.operators.keyed import first_per_key
from stocklight.sources import entities
from stocklight.sources.entities import Entity, column_name
from stocklight.sources.pages import FULL, SCAN_ORDER, read_entity
from stocklight.sources.scopes import InRange, OneOf

# The company's sales organization range (start inclusive, end exclusive) and the plants whose stock the mart covers.
SALES_ORGANIZATIONS = ("7500", "7600")
PLANTS = (
    "7500",
    "7501",
    "7502",
    "750B",
    "7510",
    "7520",
    "7522",
    "7530",
    "7535",
    "7550",
    "7555",
    "7570",
    "7575",
)


@dataclass(frozen=True)
class Extract:
    """A staging table built from ``entity``, optionally filtered by ``scope`` and projected to ``fields``."""

    table: str
    entity: Entity
    scope: InRange | OneOf | None = None
    first_record_per_key: bool = False
    fields: tuple[str, ...] = ()

    def selecting(self, fields: Iterable[str]) -> "Extract":
        """Return a copy that selects only ``fields`` and the key fields."""
        return replace(self, fields=append_key_columns(list(fields), self.entity.key))

    def keep(self, records: DataFrame) -> DataFrame:
        """Filter raw ``records`` to those that belong in this table, returning ``table_name`` and ``record``."""
        filtered = records.filter(col("entity") == self.entity.name)
        if self.scope:
            filtered = filtered.filter(
                self.scope.holds(_get_string_field(self.scope.field))
            )
        if self.first_record_per_key:
            keyed = filtered.select(
                *[_get_string_field(field).alias(field) for field in self.entity.key],
                *SCAN_ORDER,
                "record",
            )
            filtered = first_per_key(keyed, self.entity.key, SCAN_ORDER)
        return filtered.select(lit(self.table).alias("table_name"), "record")

    def arrange(self, inferred_fields: Iterable[Field]) -> list[Field]:
        """Select this table's fields from ``inferred_fields``: known fields in declared order, then any others."""
        field_order = {
            name: position
            for position, name in enumerate(self.fields or self.entity.fields)
        }
        selected_fields = [
            field
            for field in inferred_fields
            if field.name in field_order or not self.fields
        ]
        return sorted(
            selected_fields,
            key=lambda field: field_order.get(field.name, len(field_order)),
        )

    def read(self, pages: DataFrame, fields: Sequence[str]) -> DataFrame:
        """Read a subset of this table's known fields directly from landed pages, without materializing anything."""
        required_fields = append_key_columns(
            fields, [*self.entity.key, *([self.scope.field] if self.scope else [])]
        )
        df = read_entity(pages, FULL, self.entity, required_fields)
        if self.scope:
            df = df.filter(self.scope.holds(col(column_name(self.scope.field))))
        return (
            first_per_key(df, self.entity.key_columns, SCAN_ORDER)
            if self.first_record_per_key
            else df
        )


def _get_string_field(field: str) -> Column:
    return try_variant_get("record", f"$.{field}", "string")


def _build_projected_extract(table: str, entity: Entity) -> Extract:
    """Build an extract that requests and keeps only the known fields, for very wide entity sets."""
    return Extract(table, entity, fields=tuple(entity.fields))


def build_plant_stock_extract(plants: Iterable[str] = PLANTS) -> Extract:
    return Extract(
        "STG_MaterialStockPlant", entities.STOCK, OneOf("Plant", tuple(plants))
    )


_SALES_ORGANIZATION_SCOPE = InRange("SalesOrganization", *SALES_ORGANIZATIONS)

PRODUCTS = _build_projected_extract("STG_Product", entities.PRODUCT)
DESCRIPTIONS = _build_projected_extract(
    "STG_ProductDescription", entities.PRODUCT_DESCRIPTION
)
SALES_DELIVERY = _build_projected_extract(
    "STG_ProductSalesDelivery", entities.PRODUCT_SALES_DELIVERY
)
SALES_ORDERS = Extract(
    "STG_SalesOrder", entities.SALES_ORDER, _SALES_ORGANIZATION_SCOPE
)
SALES_ITEMS = Extract("STG_SalesOrderItem", entities.SALES_ITEM)
SALES_LINES = Extract("STG_SalesOrderScheduleLine", entities.SALES_LINE)
PURCHASE_ITEMS = Extract("STG_PurchaseOrder", entities.PURCHASE_ITEM)
PURCHASE_LINES = Extract("STG_PurchaseOrderScheduleLine", entities.PURCHASE_LINE)
BILLING_HEADERS = Extract(
    "STG_BillingHeader", entities.BILLING_HEADER, _SALES_ORGANIZATION_SCOPE
)
BILLING_ITEMS = Extract(
    "STG_BillingItem", entities.BILLING_ITEM, first_record_per_key=True
)
INBOUND_DELIVERIES = Extract("STG_InboundDelivery", entities.INBOUND_DELIVERY)
ALL_STOCK = Extract("STG_MaterialStock", entities.STOCK)
PLANT_STOCK = build_plant_stock_extract()

ALL_EXTRACTS = (
    PRODUCTS,
    DESCRIPTIONS,
    SALES_DELIVERY,
    SALES_ORDERS,
    SALES_ITEMS,
    SALES_LINES,
    PURCHASE_ITEMS,
    PURCHASE_LINES,
    BILLING_HEADERS,
    BILLING_ITEMS,
    INBOUND_DELIVERIES,
    ALL_STOCK,
    PLANT_STOCK,
)


def get_extracts_by_name(names: Iterable[str] | None) -> list[Extract]:
    """Return the standard extracts matching the given table or entity set names, or all of them for ``None``."""
    known_tables = [extract.table for extract in ALL_EXTRACTS]
    requested_names = known_tables if names is None else names
    matches = {
        name: [e for e in ALL_EXTRACTS if name in (e.table, e.entity.name)]
        for name in requested_names
    }
    if unknown := [name for name, extracts in matches.items() if not extracts]:
        raise ValueError(
            f"Unknown staging tables {unknown}; choose from {known_tables}."
        )
    return list(
        {
            extract.table: extract
            for extracts in matches.values()
            for extract in extracts
        }.values()
    )
