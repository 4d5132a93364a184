"""Tests for the tables that audits write in addition to returning their results."""

from stocklight.audits import queries
from stocklight.sources.entities import PRODUCT, SALES_ITEM, SALES_LINE
from stocklight.sources.tables import ExtractFolder
from tests.builders import collect_row_counts


def test_failed_responses_are_quarantined_with_their_bodies(
    spark, awkward_extract, warehouse
):
    verdicts_df = queries.page_envelope_check(
        spark, awkward_extract, warehouse.root.path
    )
    failed_df = verdicts_df.filter(
        "verdict IN ('http_error', 'malformed', 'envelope_missing')"
    )
    expected = collect_row_counts(
        failed_df.join(ExtractFolder(spark, awkward_extract).pages(), "page_id"),
        "verdict",
        "body",
    )
    assert expected
    assert (
        collect_row_counts(
            warehouse.read(queries.QUARANTINED_RESPONSES), "verdict", "body"
        )
        == expected
    )
