from collections import defaultdict
from datetime import datetime

import pytest

from stocklight.definitions import resolve_sql_definition
from stocklight.reports import queries
from stocklight.reports.sales import classify_abc_xyz
from stocklight.reports.sketches import find_top_materials
from stocklight.sources.entities import SALES_ITEM, SALES_ORDER
from tests.builders import collect_by_key, staged
from tests.compare import run_sql


@pytest.fixture(params=["extract", "awkward_extract"])
def folder(request):
    return request.getfixturevalue(request.param)


def run_reference_sql(name, folder):
    return [
        tuple(row.values())
        for row in run_sql(resolve_sql_definition(name), folder).to_pylist()
    ]


def test_abc_xyz_classification_at_exact_thresholds(spark):
    # Per material: order value and monthly quantities with a coefficient of variation of exactly 0.5, exactly 1 and just over 1.
    materials = {
        "a": (80, ["0.1", "0.3"] * 6),
        "b": (15, ["0.7"] * 6),
        "c": (5, ["0.7"] * 5 + ["0.701"]),
    }
    headers = [
        (str(n), "EUR", datetime(2024 + (n + 3) // 12, (n + 3) % 12 + 1, 1))
        for n in range(12)
    ]
    items = [
        (
            str(month),
            material,
            material,
            qty,
            str(order_value * 12 // len(monthly_quantities)),
        )
        for material, (order_value, monthly_quantities) in materials.items()
        for month, qty in enumerate(monthly_quantities)
    ]
    classified_df = classify_abc_xyz(
        staged(
            spark,
            SALES_ORDER,
            "sales_order transaction_currency creation_date",
            *headers,
        ),
        staged(
            spark,
            SALES_ITEM,
            "sales_order sales_order_item material requested_quantity net_amount",
            *items,
        ),
        2024,
    )
    assert collect_by_key(classified_df, "material", "abc_class", "xyz_class") == {
        "a": ("A", "X"),
        "b": ("B", "Y"),
        "c": ("C", "Z"),
    }


def test_approx_customer_counts_are_within_tolerance(spark, folder):
    exact_counts = {
        row[:3]: row[3] for row in run_reference_sql("exact_active_customers", folder)
    }
    estimates = {
        row[:3]: row[3]
        for row in queries.approx_active_customers(spark, folder).collect()
    }
    assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_lead_time_quantile_rank_error_is_within_tolerance(spark, folder):
    lead_times = dict(run_reference_sql("lead_times", folder))
    rows = queries.approx_lead_time_quantiles(spark, folder).collect()
    assert {row.plant: row.line_count for row in rows} == {
        plant: len(days) for plant, days in lead_times.items()
    }
    for plant, line_count, *quantiles in rows:
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            assert quantile in lead_times[plant]
            assert (
                sum(days < quantile for days in lead_times[plant])
                <= (probability + 0.005) * line_count
            )
            assert (
                sum(days <= quantile for days in lead_times[plant])
                >= (probability - 0.005) * line_count
            )


def test_heavy_hitters_match_exact_top_materials_within_tolerance(spark, folder):
    exact_counts = defaultdict(dict)
    top_materials = defaultdict(set)
    for plant, material, row_count in run_reference_sql("material_row_counts", folder):
        exact_counts[plant][material] = row_count
    for plant, material, estimate, plant_row_count in queries.approx_heavy_materials(
        spark, folder
    ).collect():
        assert plant_row_count == sum(exact_counts[plant].values())
        assert abs(estimate - exact_counts[plant][material]) <= 0.001 * plant_row_count
        top_materials[plant].add(material)
    for plant, counts in exact_counts.items():
        assert len(top_materials[plant]) == min(20, len(counts))
        max_excluded_count = max(
            (counts[material] for material in counts.keys() - top_materials[plant]),
            default=0,
        )
        assert max_excluded_count <= min(
            map(counts.get, top_materials[plant])
        ) + 0.002 * sum(counts.values())


def test_find_top_materials_returns_full_top_k_for_near_uniform_demand(spark):
    items_df = spark.range(5_001).selectExpr(
        "'P' AS production_plant", "string(id % 5000) AS material"
    )
    assert collect_by_key(
        find_top_materials(items_df, per_plant=2), "material", "estimated_rows"
    ) == {"0": 2, "1": 1}
