"""Ingest entity sets from the live OData service into the landed pages table read by downstream loads."""

import base64
import json
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from urllib.parse import quote, urlencode
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stocklight.functions.dates import as_utc
from stocklight.sources.entities import Entity
from stocklight.sources.keyset import (
    PAGE_SIZE,
    Key,
    KeyRange,
    SourceError,
    follow_repeating_keys,
    read_in_tasks,
)
from stocklight.sources.pages import FULL, PAGE_SCHEMA, STRICT_ENTITY_PREFIXES
from stocklight.sources.scopes import Scope, quote_odata_string

TIMEOUT_SECONDS = 180
_PAGE_IDS_PER_SCAN = 10**9


@dataclass(frozen=True)
class Scan:
    """A paginated read of one key range of an entity set. Selects all fields unless ``fields`` is set."""

    entity: Entity
    key_range: KeyRange = KeyRange()
    scope: Scope | None = None
    fields: tuple[str, ...] = ()
    page_size: int = PAGE_SIZE
    skip: int = 0
    with_count: bool = False

    def query_options(self) -> dict[str, str]:
        """Build the OData query options for the first page of the key range."""
        key, key_range = self.entity.key, self.key_range
        filters = [
            self.scope and self.scope.odata_filter(),
            key_range.having
            and f"{key_range.having[0]} eq {quote_odata_string(key_range.having[1])}",
            _build_key_predicate(
                key, key_range.after, "gt", "ge" if key_range.resumed else "gt"
            ),
            _build_key_predicate(key, key_range.through, "lt", "le"),
        ]
        options = {
            "$format": "json",
            "$top": str(self.page_size),
            "$skip": str(self.skip or ""),
            "$inlinecount": "allpages" if self.with_count else "",
            "$orderby": ",".join(key),
            "$select": ",".join(self.fields),
            "$filter": " and ".join(
                f"({condition})" for condition in filters if condition
            ),
        }
        return {name: value for name, value in options.items() if value}


# Returns the body of a scan's first page and raises if the request fails. Serialized and sent to the executors.
Transport = Callable[[Scan], str]


@dataclass(frozen=True)
class HttpTransport:
    """HTTP transport with basic authentication. ``parameters`` (e.g. a client number) are added to every request."""

    base_url: str
    user: str
    password: str = field(repr=False)
    parameters: Mapping[str, str] = field(default_factory=dict)
    timeout: float = TIMEOUT_SECONDS

    def __call__(self, scan: Scan) -> str:
        query = urlencode(
            {**self.parameters, **scan.query_options()}, safe="$,", quote_via=quote
        )
        url = f"{self.base_url.rstrip('/')}/{scan.entity.service}/{scan.entity.name}?{query}"
        request = Request(url, headers={"Accept": "application/json"})
        token = base64.b64encode(f"{self.user}:{self.password}".encode()).decode()
        request.add_unredirected_header("Authorization", f"Basic {token}")
        try:
            with urlopen(request, timeout=self.timeout) as response:
                return response.read().decode("utf-8-sig")
        except OSError as error:
            raise SourceError(
                f"The request for {scan.entity.name} in {scan.key_range} failed: {error}"
            ) from error


def probe_key_boundaries(
    transport: Transport, entity: Entity, max_ranges: int
) -> list[Key]:
    """Fetch the boundary keys that split an entity set into up to ``max_ranges`` equal ranges of at least one page."""
    probe = Scan(entity, fields=entity.key, page_size=1)
    record_count = int(
        json.loads(transport(replace(probe, with_count=True)))["d"]["__count"]
    )
    step = max(math.ceil(record_count / max_ranges), PAGE_SIZE)
    pages = (
        _parse_records(entity, transport(replace(probe, skip=end - 1)))
        for end in range(step, record_count, step)
    )
    return [
        key for page in pages for key in _extract_keys(entity, page) if None not in key
    ]


def pull_pages(
    spark: SparkSession,
    transport: Transport,
    scans: Sequence[Scan],
    feed: str = FULL,
    first_scan_id: int = 1,
) -> DataFrame:
    """Run ``scans`` and return one landed page per response. A failed request or an unparseable body fails the job.

    Records that overlap with the next page are trimmed; duplicates in the source data are preserved.
    Every action on the result calls the service again, so write it out once and read from the stored copy.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(PAGE_SCHEMA))

    def read_scan(indexed_scan: tuple[int, Scan]) -> Iterator[pa.RecordBatch]:
        scan_id, scan = indexed_scan

        def fetch_page(
            key_range: KeyRange, skip: int
        ) -> tuple[tuple[str, list], list[Key]]:
            body = transport(replace(scan, key_range=key_range, skip=skip))
            records = _parse_records(scan.entity, body)
            return (body, records), _extract_keys(scan.entity, records)

        for page_no, ((body, records), keep_count) in enumerate(
            follow_repeating_keys(scan.key_range, fetch_page), start=1
        ):
            if keep_count < len(records):
                body = json.dumps(
                    {"d": {"results": records[:keep_count]}}, separators=(",", ":")
                )
            page_id = scan_id * _PAGE_IDS_PER_SCAN + page_no
            row = (
                page_id,
                feed,
                scan.entity.name,
                scan_id,
                page_no,
                as_utc(datetime.now(UTC)),
                200,
                body,
            )
            yield pa.record_batch([[value] for value in row], schema=arrow_schema)

    return read_in_tasks(
        spark, list(enumerate(scans, first_scan_id)), read_scan, PAGE_SCHEMA
    )


def _build_key_predicate(
    fields: Sequence[str], bound: Key, operator: str, last_operator: str
) -> str:
    """Build a lexicographic comparison with ``bound``: one OR clause per position where the key can first differ."""
    terms = list(zip(fields, bound))
    clauses = []
    for position, (name, value) in enumerate(terms, start=1):
        prefix_equalities = [
            _build_field_predicate(prefix_name, "eq", prefix_value)
            for prefix_name, prefix_value in terms[: position - 1]
        ]
        comparison = _build_field_predicate(
            name, last_operator if position == len(terms) else operator, value
        )
        clauses.append(" and ".join([*prefix_equalities, comparison]))
    return " or ".join(f"({clause})" for clause in clauses)


def _build_field_predicate(name: str, operator: str, value: str | None) -> str:
    """Build a null-safe comparison. The service sorts nulls first, but its range operators never match null."""
    if value is None:
        is_null = f"{name} eq null"
        is_not_null = f"{name} ne null"
        return {
            "gt": is_not_null,
            "ge": f"({is_null} or {is_not_null})",
            "lt": "false",
        }.get(operator, is_null)
    comparison = f"{name} {operator} {quote_odata_string(value)}"
    return (
        f"({comparison} or {name} eq null)" if operator in ("lt", "le") else comparison
    )


def _extract_keys(entity: Entity, records: Sequence[object]) -> list[Key]:
    return [
        tuple(
            record.get(name) if isinstance(record, dict) else None
            for name in entity.key
        )
        for record in records
    ]


def _parse_records(entity: Entity, body: str) -> list:
    try:
        document = json.loads(body)
    except ValueError as error:
        raise SourceError(
            f"{entity.name} answered with something other than JSON."
        ) from error
    match document:
        case {"d": {"results": list(records)}}:
            return records
        case dict() if "error" not in document and not entity.name.startswith(
            STRICT_ENTITY_PREFIXES
        ):
            return []
    raise SourceError(f"{entity.name} answered without records: {body[:200]}")
