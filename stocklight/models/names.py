"""Output table names for the models. Downstream reports depend on these."""

PRODUCT_MASTER = "INT_ProductMaster"
PRODUCTS = "INT_Products"
INVENTORY = "INT_Inventory"
SALES = "INT_Sales"
PURCHASE_ORDERS = "INT_PurchaseOrders"
MART = "MART_Availability"
HIERARCHY = "MAP_ProductHierarchy"
CALENDAR = "DATE_DIM"
BILLING_MART = "MART_Billing"

# Raw landing tables.
LANDED_PAGES = "RAW_Pages"
HIERARCHY_FILE = "RAW_ProductHierarchy"
