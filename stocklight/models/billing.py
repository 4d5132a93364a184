"""The billing fact table: billing items enriched with header, fiscal year, customer, product group and profit centre."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, rtrim, to_date

from stocklight.functions.codes import all_non_blank
from stocklight.functions.fiscal import fiscal_year
from stocklight.functions.quantities import TOTAL_TYPE, parse_quantity
from stocklight.models.products import DEFAULT_LANGUAGE
from stocklight.operators.joins import lookup
from stocklight.operators.keyed import first_per_key
from stocklight.sources.pages import SCAN_ORDER

_HEADER_COLUMNS = (
    "billing_document_date",
    "sales_organization",
    "sold_to_party",
    "billing_document_is_cancelled",
    "transaction_currency",
)


def build_billing_mart(
    items: DataFrame,
    headers: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    center_texts: DataFrame,
    language: str = DEFAULT_LANGUAGE,
) -> DataFrame:
    """Return one row per billing item that has a header. Currencies are not converted, and source text is unchanged.

    Each lookup table is deduplicated to the earliest record per join key, so the joins never fan out. Trailing spaces
    in join keys are ignored, and blank keys never match.
    """
    center_names = center_texts.filter(rtrim("language_code") == language)
    billing_df = _join_earliest_record(
        items,
        "billing_document",
        headers,
        "billing_document",
        *_HEADER_COLUMNS,
        how="inner",
    )
    billing_df = _join_earliest_record(
        billing_df, "sold_to_party", customers, "customer", "customer_name"
    )
    billing_df = _join_earliest_record(
        billing_df, "material", products, "product", "product_group"
    )
    billing_df = _join_earliest_record(
        billing_df, "profit_center", center_names, "profit_center", "profit_center_name"
    )
    return billing_df.select(
        "billing_document",
        "billing_document_item",
        to_date("billing_document_date").alias("billing_date"),
        fiscal_year("billing_document_date").alias("fiscal_year"),
        "sales_organization",
        "sold_to_party",
        "customer_name",
        "material",
        "product_group",
        "plant",
        "profit_center",
        "profit_center_name",
        coalesce("billing_document_is_cancelled", lit(False)).alias("is_cancelled"),
        "transaction_currency",
        *[
            parse_quantity(name, TOTAL_TYPE).alias(name)
            for name in ("billing_quantity", "net_amount")
        ],
    )


def _join_earliest_record(
    fact_df: DataFrame,
    fact_key: str,
    lookup_df: DataFrame,
    lookup_key: str,
    *columns: str,
    how: str = "left"
) -> DataFrame:
    keyed_df = lookup_df.filter(all_non_blank(lookup_key)).select(
        rtrim(lookup_key).alias("_code"), *columns, *SCAN_ORDER
    )
    earliest_df = first_per_key(keyed_df, ["_code"], SCAN_ORDER).drop(*SCAN_ORDER)
    return lookup(
        fact_df.withColumn("_code", rtrim(fact_key)), earliest_df, ["_code"], how
    ).drop("_code")
