"""The entity sets of the source service: their keys, their known fields and how each field is to be read."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from enum import Enum, auto

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from stocklight.functions.dates import service_timestamp
from stocklight.functions.quantities import parse_quantity
from stocklight.operators.columns import snake_case


class FieldKind(Enum):
    NUMBER = auto()  # zero-padded digits of a document, item or line
    CODE = auto()  # may carry trailing spaces, which mean nothing
    TEXT = auto()  # free text, always kept as sent
    QUANTITY = auto()  # decimal text
    TIMESTAMP = auto()
    FLAG = auto()
    INTEGER = auto()
    FLOAT = auto()

    @property
    def data_type(self) -> str:
        """The type in a staged table."""
        return _STAGED_TYPES.get(self, "string")


NUMBER, CODE, TEXT, QUANTITY, TIMESTAMP, FLAG, INTEGER, FLOAT = FieldKind
_STAGED_TYPES = {
    TIMESTAMP: "timestamp_ntz",
    FLAG: "boolean",
    INTEGER: "bigint",
    FLOAT: "double",
}


def column_name(field: str) -> str:
    """The staged column for a field of the service. ``language`` is a reserved word in many databases."""
    return "language_code" if field == "Language" else snake_case(field)


@dataclass(frozen=True)
class Entity:
    """An entity set. The first ``key_length`` fields identify a record; the service may send more fields."""

    name: str
    service: str
    key_length: int
    fields: Mapping[str, FieldKind]

    @property
    def key(self) -> tuple[str, ...]:
        return tuple(self.fields)[: self.key_length]

    @property
    def key_columns(self) -> list[str]:
        return [column_name(field) for field in self.key]

    @property
    def columns(self) -> dict[str, FieldKind]:
        return {column_name(field): kind for field, kind in self.fields.items()}

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {kind.data_type}" for name, kind in self.columns.items()
        )

    def keyed_by(self, key: Sequence[str]) -> "Entity":
        """The same entity set for a system in which other fields identify a record."""
        fields = {field: self.fields.get(field, CODE) for field in [*key, *self.fields]}
        return replace(self, key_length=len(key), fields=fields)

    def conform(self, table: DataFrame) -> DataFrame:
        """Exactly the known columns in their declared types, whatever a load found in the data."""
        found = dict(table.dtypes)

        def declared(name: str, kind: FieldKind) -> Column | str:
            if found.get(name) == kind.data_type:
                return name
            if name not in found:
                return lit(None).cast(kind.data_type).alias(name)
            value = (
                service_timestamp(name)
                if kind is TIMESTAMP
                else col(name).try_cast(kind.data_type)
            )
            return value.alias(name)

        return table.select(
            *[declared(name, kind) for name, kind in self.columns.items()]
        )

    def normalize(self, table: DataFrame) -> DataFrame:
        """A staged table as the models compare and add it: codes without trailing spaces, quantities as numbers."""
        present = {
            name: kind for name, kind in self.columns.items() if name in table.columns
        }
        codes = {
            name: expr(f"rtrim({name})")
            for name, kind in present.items()
            if kind is CODE
        }
        quantities = {
            name: parse_quantity(name)
            for name, kind in present.items()
            if kind is QUANTITY
        }
        return table.withColumns(codes | quantities)


# Service, entity set and field names below are those of the source system's API.
PRODUCT = Entity(
    "A_Product",
    "API_PRODUCT_SRV",
    key_length=1,
    fields={
        "Product": CODE,
        "ProductType": CODE,
        "CreationDate": TIMESTAMP,
        "ProductHierarchy": CODE,
        "CreatedByUser": CODE,
        "LastChangeDate": TIMESTAMP,
        "LastChangedByUser": CODE,
        "LastChangeDateTime": TIMESTAMP,
        "IsMarkedForDeletion": FLAG,
        "ProductOldID": CODE,
        "ProductGroup": CODE,
        "BaseUnit": CODE,
        "ItemCategoryGroup": CODE,
        "Division": CODE,
        "VolumeUnit": CODE,
        "MaterialVolume": QUANTITY,
        "ANPCode": CODE,
        "ExternalProductGroup": CODE,
        "AuthorizationGroup": CODE,
    },
)

PRODUCT_DESCRIPTION = Entity(
    "A_ProductDescription",
    "API_PRODUCT_SRV",
    key_length=2,
    fields={"Product": CODE, "Language": CODE, "ProductDescription": TEXT},
)

PRODUCT_SALES_DELIVERY = Entity(
    "A_ProductSalesDelivery",
    "API_PRODUCT_SRV",
    key_length=3,
    fields={
        "Product": CODE,
        "ProductSalesOrg": CODE,
        "ProductDistributionChnl": CODE,
        "MinimumOrderQuantity": QUANTITY,
        "AccountDetnProductGroup": CODE,
        "DeliveryNoteProcMinDelivQty": QUANTITY,
        "ItemCategoryGroup": CODE,
        "ProductHierarchy": CODE,
        "FirstSalesSpecProductGroup": CODE,
        "SecondSalesSpecProductGroup": CODE,
        "CashDiscountIsDeductible": FLAG,
    },
)

STOCK = Entity(
    "A_MatlStkInAcctMod",
    "API_MATERIAL_STOCK_SRV",
    key_length=6,
    fields={
        "Material": CODE,
        "Plant": CODE,
        "StorageLocation": CODE,
        "Batch": CODE,
        "InventorySpecialStockType": CODE,
        "InventoryStockType": CODE,
        "MaterialBaseUnit": CODE,
        "MatlWrhsStkQtyInMatlBaseUnit": QUANTITY,
    },
)

SALES_ORDER = Entity(
    "A_SalesOrder",
    "API_SALES_ORDER_SRV",
    key_length=1,
    fields={
        "SalesOrder": NUMBER,
        "SalesOrderType": CODE,
        "SalesOrganization": CODE,
        "SoldToParty": CODE,
        "CreationDate": TIMESTAMP,
        "LastChangeDateTime": TIMESTAMP,
        "RequestedDeliveryDate": TIMESTAMP,
        "OverallTotalDeliveryStatus": CODE,
        "TransactionCurrency": CODE,
        "PurchaseOrderByCustomer": TEXT,
    },
)

SALES_ITEM = Entity(
    "A_SalesOrderItem",
    "API_SALES_ORDER_SRV",
    key_length=2,
    fields={
        "SalesOrder": NUMBER,
        "SalesOrderItem": NUMBER,
        "HigherLevelItem": NUMBER,
        "Material": CODE,
        "ProductionPlant": CODE,
        "StorageLocation": CODE,
        "RequestedQuantity": QUANTITY,
        "RequestedQuantityUnit": CODE,
        "NetAmount": QUANTITY,
        "DeliveryPriority": CODE,
        "SalesDocumentRjcnReason": CODE,
        "SalesOrderItemText": TEXT,
    },
)

SALES_LINE = Entity(
    "A_SalesOrderScheduleLine",
    "API_SALES_ORDER_SRV",
    key_length=3,
    fields={
        "SalesOrder": NUMBER,
        "SalesOrderItem": NUMBER,
        "ScheduleLine": NUMBER,
        "RequestedDeliveryDate": TIMESTAMP,
        "ConfirmedDeliveryDate": TIMESTAMP,
        "ScheduleLineOrderQuantity": QUANTITY,
        "ConfdOrderQtyByMatlAvailCheck": QUANTITY,
        "DeliveredQtyInOrderQtyUnit": QUANTITY,
        "OpenConfdDelivQtyInOrdQtyUnit": QUANTITY,
    },
)

PURCHASE_ITEM = Entity(
    "A_PurchaseOrderItem",
    "API_PURCHASEORDER_PROCESS_SRV",
    key_length=2,
    fields={
        "PurchaseOrder": NUMBER,
        "PurchaseOrderItem": NUMBER,
        "Material": CODE,
        "Plant": CODE,
        "StorageLocation": CODE,
        "Supplier": CODE,
        "NetPriceAmount": QUANTITY,
        "PlannedDeliveryDurationInDays": INTEGER,
        "OverdelivTolrtdLmtRatioInPct": FLOAT,
        "IsCompletelyDelivered": FLAG,
        "GoodsReceiptIsExpected": FLAG,
    },
)

PURCHASE_LINE = Entity(
    "A_PurchaseOrderScheduleLine",
    "API_PURCHASEORDER_PROCESS_SRV",
    key_length=3,
    fields={
        "PurchasingDocument": NUMBER,
        "PurchasingDocumentItem": NUMBER,
        "ScheduleLine": NUMBER,
        "ScheduleLineOrderDate": TIMESTAMP,
        "ScheduleLineDeliveryDate": TIMESTAMP,
        "ScheduleLineOrderQuantity": QUANTITY,
        "ScheduleLineCommittedQuantity": QUANTITY,
    },
)

INBOUND_DELIVERY = Entity(
    "A_InbDeliveryItem",
    "API_INBOUND_DELIVERY_SRV",
    key_length=2,
    fields={
        "DeliveryDocument": NUMBER,
        "DeliveryDocumentItem": NUMBER,
        "ReferenceSDDocument": NUMBER,
        "ReferenceSDDocumentItem": NUMBER,
        "Material": CODE,
        "Plant": CODE,
        "StorageLocation": CODE,
        "ActualDeliveryQuantity": QUANTITY,
        "DeliveryQuantityUnit": CODE,
        "CreationDate": TIMESTAMP,
        "ProductAvailabilityDate": TIMESTAMP,
        "GoodsMovementStatus": CODE,
    },
)

BILLING_HEADER = Entity(
    "A_BillingDocument",
    "API_BILLING_DOCUMENT_SRV",
    key_length=1,
    fields={
        "BillingDocument": NUMBER,
        "SalesOrganization": CODE,
        "SoldToParty": CODE,
        "BillingDocumentDate": TIMESTAMP,
        "CreationDate": TIMESTAMP,
        "CreationTime": TEXT,
        "LastChangeDateTime": TIMESTAMP,
        "BillingDocumentIsCancelled": FLAG,
        "TransactionCurrency": CODE,
        "ExchangeRateDate": TIMESTAMP,
        "PaymentMethod": CODE,
        "FixedValueDate": TIMESTAMP,
        "DunningArea": CODE,
        "County": CODE,
    },
)

BILLING_ITEM = Entity(
    "A_BillingDocumentItem",
    "API_BILLING_DOCUMENT_SRV",
    key_length=2,
    fields={
        "BillingDocument": NUMBER,
        "BillingDocumentItem": NUMBER,
        "SalesDocument": NUMBER,
        "SalesDocumentItem": NUMBER,
        "Material": CODE,
        "Plant": CODE,
        "BillingQuantity": QUANTITY,
        "NetAmount": QUANTITY,
        "ProfitCenter": CODE,
        "CreationDate": TIMESTAMP,
        "CreationTime": TEXT,
        "Batch": CODE,
        "CostCenter": CODE,
        "RetailPromotion": CODE,
    },
)

PROFIT_CENTER = Entity(
    "A_ProfitCenter",
    "API_PROFITCENTER_SRV",
    key_length=2,
    fields={
        "ProfitCenter": CODE,
        "ControllingArea": CODE,
        "ValidityEndDate": TIMESTAMP,
    },
)

PROFIT_CENTER_TEXT = Entity(
    "A_ProfitCenterText",
    "API_PROFITCENTER_SRV",
    key_length=2,
    fields={
        "ProfitCenter": CODE,
        "Language": CODE,
        "ProfitCenterName": TEXT,
        "ProfitCenterLongName": TEXT,
    },
)

COMPANY_CODE = Entity(
    "A_CompanyCode",
    "API_COMPANYCODE_SRV",
    key_length=1,
    fields={
        "CompanyCode": CODE,
        "CompanyCodeName": TEXT,
        "CityName": TEXT,
        "Country": CODE,
        "Currency": CODE,
        "ControllingArea": CODE,
    },
)

BUSINESS_PARTNER = Entity(
    "A_BusinessPartner",
    "API_BUSINESS_PARTNER",
    key_length=1,
    fields={
        "BusinessPartner": CODE,
        "BusinessPartnerFullName": TEXT,
        "Customer": CODE,
        "Supplier": CODE,
        "BusinessPartnerCategory": CODE,
        "SearchTerm1": TEXT,
        "CreationDate": TIMESTAMP,
        "CreationTime": TEXT,
        "LastChangeDate": TIMESTAMP,
        "BusinessPartnerIsBlocked": FLAG,
    },
)

CUSTOMER = Entity(
    "A_Customer",
    "API_BUSINESS_PARTNER",
    key_length=1,
    fields={
        "Customer": CODE,
        "CustomerName": TEXT,
        "CustomerAccountGroup": CODE,
        "Industry": CODE,
        "CreationDate": TIMESTAMP,
        "DeletionIndicator": FLAG,
    },
)
