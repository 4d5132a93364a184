"""Validate the envelopes of landed OData responses and extract their records.

A response is valid if it has status 200 and its body is a single well-formed JSON object with a ``d.results`` array.
A page may be delivered more than once; deduplication keeps the valid response with the lowest ``page_id``.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    inline,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    struct,
    try_parse_json,
    try_variant_get,
    when,
)

from stocklight.functions.dates import service_timestamp
from stocklight.operators.columns import quote_identifier
from stocklight.operators.joins import lookup, filter_by_ids, exclude_ids
from stocklight.sources.entities import TEXT, TIMESTAMP, Entity, column_name
from stocklight.storage import MaterializedFrame

PAGE_SCHEMA = (
    "page_id bigint, feed string, entity string, scan_id bigint, page_no int,"
    " fetched_at timestamp_ntz, http_status int, body string"
)
FULL, DELTA = "full", "delta"
PAGE_KEY = ["feed", "entity", "scan_id", "page_no"]
SCAN_ORDER = ["scan_id", "page_no", "position"]
# Record type for callers that only need record counts.
EMPTY_STRUCT_TYPE = "struct<>"

# A missing envelope is an error for these entity sets; for all others it marks the end of the scan.
STRICT_ENTITY_PREFIXES = ("A_Product", "A_Billing")
TREATED_AS_END = "treated_as_end"
_END_SENTINEL = "end of the response body"


def select_pages(
    pages: DataFrame, feed: str, entities: Collection[Entity]
) -> DataFrame:
    """Filter responses by feed and entity set. Both predicates are pushed down to the scan."""
    return pages.filter(
        (col("feed") == feed)
        & col("entity").isin(sorted({entity.name for entity in entities}))
    )


def parse_responses(pages: DataFrame, record_type: str = "variant") -> DataFrame:
    """Parse each response, adding its ``verdict`` and, if it is valid, its ``records`` and ``record_count``.

    Duplicate JSON keys resolve to the last value. Spark only supports this through a session config, which is set here.
    """
    pages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Spark's parser ignores content after the first JSON value. To detect it, wrap the body in an array with a
    # trailing sentinel, which is the second element only if the body is exactly one value.
    is_ok = col("http_status").eqNullSafe(200)
    parsed = when(
        is_ok, try_parse_json(concat(lit("["), "body", lit(f',"{_END_SENTINEL}"]')))
    )
    is_json = try_variant_get("parsed", "$[1]", "string").eqNullSafe(_END_SENTINEL)
    records = when(
        is_json, try_variant_get("parsed", "$[0].d.results", f"array<{record_type}>")
    )
    # The generator blocks predicate pushdown, so downstream filters do not parse the body again.
    responses = pages.withColumn("parsed", parsed).select(
        *pages.columns,
        inline(array(struct(is_json.alias("is_json"), records.alias("records")))),
    )
    record_count = array_size("records")
    verdict = (
        when(record_count > 0, "data")
        .when(record_count == 0, "end")
        .when(~is_ok, "http_error")
        .when(~(col("is_json") & col("body").rlike(r"^\s*\{")), "malformed")
        .when(
            col("entity").rlike(f"^({'|'.join(STRICT_ENTITY_PREFIXES)})"),
            "envelope_missing",
        )
        .otherwise(TREATED_AS_END)
    )
    return responses.withColumns(
        {"verdict": verdict, "record_count": record_count}
    ).drop("is_json")


def failed_responses(responses: DataFrame) -> DataFrame:
    """Return the parsed responses that failed validation, with their verdict and full body."""
    failed = responses.filter(isnull("record_count"))
    return failed.select(
        "page_id", *PAGE_KEY, "fetched_at", "http_status", "verdict", "body"
    )


def drop_successful_bodies(responses: DataFrame) -> DataFrame:
    """Set ``body`` to null for valid responses. Failed responses keep theirs for debugging."""
    return responses.withColumn("body", when(isnull("record_count"), col("body")))


def deduplicate_responses(pages: DataFrame) -> DataFrame:
    """Drop valid responses that duplicate an earlier valid one, without shuffling bodies or records.

    Pages with multiple responses are identified by key, and only those responses are parsed.
    """
    duplicate_keys = pages.groupBy(*PAGE_KEY).count().filter("count > 1")
    candidates = filter_by_ids(
        pages,
        lookup(
            pages.select(*PAGE_KEY, "page_id"), duplicate_keys, PAGE_KEY, "left_semi"
        ).select("page_id"),
    )
    return exclude_ids(
        pages, _find_duplicate_responses(parse_responses(candidates, EMPTY_STRUCT_TYPE))
    )


def explode_records(responses: DataFrame) -> DataFrame:
    """Explode parsed responses into one row per ``record``, with its ``position`` in the page."""
    return responses.select(
        *PAGE_KEY, "page_id", posexplode("records").alias("position", "record")
    )


def parse_entity_responses(
    pages: DataFrame, feed: str, entity: Entity, fields: Sequence[str] | None = None
) -> DataFrame:
    """Parse one entity set's responses, projecting each record to ``fields`` (default: all known fields)."""
    kinds = {field: entity.fields.get(field, TEXT) for field in fields or entity.fields}
    struct_fields = [
        f"{quote_identifier(field)}: {'string' if kind is TIMESTAMP else kind.data_type}"
        for field, kind in kinds.items()
    ]
    return parse_responses(
        select_pages(pages, feed, [entity]), f"struct<{', '.join(struct_fields)}>"
    )


def extract_entity_rows(responses: DataFrame, entity: Entity) -> DataFrame:
    """Flatten the output of ``parse_entity_responses`` into staged columns, followed by lineage columns."""
    records = explode_records(responses)

    def to_staged_column(field: str) -> Column:
        value = col(f"record.{quote_identifier(field)}")
        return (
            service_timestamp(value) if entity.fields.get(field) is TIMESTAMP else value
        ).alias(column_name(field))

    return records.select(
        *map(to_staged_column, records.schema["record"].dataType.names),
        "page_id",
        *SCAN_ORDER,
    )


def read_entity(
    pages: DataFrame, feed: str, entity: Entity, fields: Sequence[str] | None = None
) -> DataFrame:
    """Read one entity set's records from its deduplicated responses."""
    deduplicated = deduplicate_responses(select_pages(pages, feed, [entity]))
    return extract_entity_rows(
        parse_entity_responses(deduplicated, feed, entity, fields), entity
    )


class ParsedPages(MaterializedFrame):
    """Parsed responses materialized in the scratch folder, for loads that read the records more than once."""

    def __init__(self, pages: DataFrame):
        """Parse in one pass without a shuffle, partitioning by entity set so each table reads only its partition."""
        responses = drop_successful_bodies(parse_responses(pages))
        exploded = responses.select(
            "*", posexplode_outer("records").alias("position", "record")
        ).drop("records")
        super().__init__(exploded, partition_by="entity")

    def entities(self) -> set[str]:
        """Return the names of entity sets with at least one response."""
        return {
            name.removeprefix("entity=")
            for name in self._folder.children()
            if name.startswith("entity=")
        }

    def responses(self) -> DataFrame:
        """Return one row per response with its verdict, its record count and, if it failed, its body."""
        return self.frame.filter("position IS NULL OR position = 0").drop(
            "position", "record"
        )

    def records(self) -> DataFrame:
        """Return the full records, excluding duplicate responses, which are identified from page metadata alone."""
        records = self.frame.filter(col("position").isNotNull()).select(
            "page_id", *PAGE_KEY, "position", "record"
        )
        return exclude_ids(records, _find_duplicate_responses(self.responses()))


def _find_duplicate_responses(responses: DataFrame) -> DataFrame:
    valid_responses = responses.filter(col("record_count").isNotNull())
    first_responses = valid_responses.groupBy(*PAGE_KEY).agg(
        F.min("page_id").alias("page_id")
    )
    return valid_responses.select("page_id").join(
        first_responses, "page_id", "left_anti"
    )
