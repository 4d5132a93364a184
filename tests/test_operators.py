import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from statistics import median

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from stocklight.operators import columns, decoding, graphs, joins, keyed, running
from tests.builders import collect_by_key, collect_row_counts


def create_df(spark, **values):
    return spark.createDataFrame(pa.table(values))


@pytest.fixture
def many_slices(settings):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "13",
        }
    )


@pytest.fixture
def skewed(spark):
    rng = random.Random(1)
    return create_df(
        spark,
        key=rng.choices(["hot", None, "a", "b", "c"], [20, 10, 1, 1, 1], k=600),
        step=rng.sample(range(600), 600),
        value=rng.choices([None, *range(-50, 50)], [60] + [1] * 100, k=600),
    )


@pytest.mark.parametrize(
    "scan, aggregate, options",
    [
        (running.running_sum, F.sum, {}),
        (running.running_min, F.min, {}),
        (running.running_min, F.min, {"inclusive": False}),
        (running.running_max, F.max, {"inclusive": False}),
    ],
)
def test_partitioned_running_aggregates_match_window_functions(
    many_slices, skewed, scan, aggregate, options
):
    window = (
        Window.partitionBy("key")
        .orderBy(desc("step"))
        .rowsBetween(Window.unboundedPreceding, -len(options))
    )
    result_df = scan(skewed, ["key"], [desc("step")], "value", "so_far", **options)
    assert collect_row_counts(result_df) == collect_row_counts(
        skewed.withColumn("so_far", aggregate("value").over(window))
    )


@pytest.mark.parametrize("inclusive", [True, False])
def test_multi_column_running_min_splitting_only_hot_keys_matches_window_functions(
    many_slices, skewed, inclusive
):
    window = (
        Window.partitionBy("key")
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    is_hot = joins.has_hot_key(skewed, ["key"])
    assert set(collect_row_counts(skewed.select(is_hot))) == {(True,), (False,)}
    result_df = running.running_min(
        skewed,
        ["key"],
        ["step"],
        ["value", "step"],
        ["least", "first"],
        inclusive,
        is_hot,
    )
    assert collect_row_counts(result_df) == collect_row_counts(
        skewed.select("*", F.min("value").over(window), F.min("step").over(window))
    )


def test_histogram_medians_are_exact(spark, many_slices):
    rng = random.Random(2)
    samples = {
        key: rng.choices(range(300), k=size)
        for key, size in enumerate([1, 2, 3, 4, 10, 11, 900, 901])
    }
    samples[None] = [1, 1, 4, 4]
    counts = Counter(
        (key, value) for key, values in samples.items() for value in values
    )
    keys, values = zip(*counts)
    histogram_df = create_df(
        spark, key=list(keys), value=list(values), weight=list(counts.values())
    )
    medians_df = running.exact_median(
        histogram_df, ["key"], "value", "weight", "middle"
    )
    assert collect_by_key(medians_df, "key", "middle", "weight") == {
        key: (median(v), len(v)) for key, v in samples.items()
    }


@pytest.mark.parametrize("hub_rows", [3, joins.HOT_KEY_ROW_THRESHOLD])
def test_roots_depths_and_subtree_sums_match_reference_traversal(spark, hub_rows):
    rng = random.Random(3)
    chain = {node: node - 1 if node else None for node in range(130)}
    random_branches = {node: rng.randrange(node) for node in range(130, 300)}
    edge_cases = {300: 300, 301: 302, 302: 303, 303: 301, 304: 301, 305: 304, 306: None}
    parents = chain | random_branches | edge_cases

    paths = {}
    for node in parents:
        path = [node]
        while parents[path[-1]] is not None and len(path) <= len(parents):
            path.append(parents[path[-1]])
        paths[node] = path if len(path) <= len(parents) else []
    subtree_sizes = Counter(ancestor for path in paths.values() for ancestor in path)

    nodes_df = create_df(
        spark,
        node=list(parents),
        parent=list(parents.values()),
        size=[1] * len(parents),
    )
    assert collect_by_key(
        graphs.trace_roots(nodes_df, ["size"], hub_rows),
        "node",
        "root",
        "depth",
        "size",
    ) == {
        node: (
            (path[-1], len(path) - 1, subtree_sizes[node])
            if path
            else (None, None, None)
        )
        for node, path in paths.items()
    }


@pytest.mark.parametrize("hub_rows", [10, joins.HOT_KEY_ROW_THRESHOLD])
def test_connected_components_match_disjoint_set_reference(spark, hub_rows):
    rng = random.Random(4)
    chain_nodes = rng.sample(range(60), 60)
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *((199, leaf) for leaf in range(100, 140)),
        (70, 71),
        (71, 70),
        (70, 70),
    ]
    component_by_node = defaultdict(set)
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst] | {src, dst}
        component_by_node.update(dict.fromkeys(merged, merged))
    src_nodes, dst_nodes = zip(*edges)
    components_df = graphs.connected_components(
        create_df(spark, one=list(src_nodes), other=list(dst_nodes)), hub_rows
    )
    assert collect_by_key(components_df, "node", "component") == {
        node: min(component) for node, component in component_by_node.items()
    }


def test_first_and_last_per_key_group_null_keys_and_sort_nulls_first(spark):
    df = create_df(
        spark,
        **{"a.b": list("wxyz")},
        key=[None, None, "k", "k"],
        order=[2, 1, None, 5]
    )
    assert collect_row_counts(keyed.first_per_key(df, ["key"], ["order"])) == Counter(
        [("x", None, 1), ("y", "k", None)]
    )
    assert collect_row_counts(keyed.last_per_key(df, ["key"], ["order"])) == Counter(
        [("w", None, 2), ("z", "k", 5)]
    )


@pytest.mark.parametrize("copies", [1, 9])
def test_keyset_pagination_resumes_mid_document_regardless_of_duplicates(spark, copies):
    df = create_df(spark, order=list("AAABBC") * copies, item=list("123121") * copies)

    def fetch_page(*cursor):
        return sorted(
            collect_row_counts(
                keyed.paginate_by_keyset(df, ["order", "item"], cursor, 2)
            )
        )

    assert fetch_page() == [(1, "A", "1"), (2, "A", "2")]
    assert fetch_page("A", "2") == [(1, "A", "3"), (2, "B", "1")]
    assert fetch_page("B", "2") == [(1, "C", "1")]


def test_lookup_is_null_safe_and_distinguishes_null_from_empty_string(spark):
    result_df = joins.lookup(
        create_df(spark, key=[None, "", "a"]),
        create_df(spark, key=[None, "a"], value=[1, 2]),
        ["key"],
    )
    assert collect_by_key(result_df, "key", "value") == {None: 1, "": None, "a": 2}


@pytest.mark.parametrize(
    "limits, step",
    [((3, 3), "Filter"), ((2, 3), "BroadcastHashJoin"), ((1, 2), "SortMergeJoin")],
)
def test_id_filter_strategy_follows_inline_and_broadcast_thresholds(
    spark, capsys, limits, step
):
    filtered_df = joins.exclude_ids(spark.range(5), spark.range(3), *limits)
    filtered_df.explain()
    assert step in capsys.readouterr().out
    assert collect_row_counts(filtered_df) == Counter([(3,), (4,)])
    assert collect_row_counts(
        joins.filter_by_ids(spark.range(5), spark.range(3), *limits)
    ) == Counter([(0,), (1,), (2,)])


def test_union_by_name_aligns_columns_and_keeps_duplicates(spark):
    combined_df = joins.union_by_name(
        [create_df(spark, a=[1, 1]), create_df(spark, b=["x"], a=[2])]
    )
    assert collect_row_counts(combined_df) == Counter([(1, None), (1, None), (2, "x")])


def test_column_name_helpers():
    fields = [
        "ProductOldID",
        "ANPCode",
        "ReferenceSDDocumentItem",
        "Subtotal4Amount",
        "to_Item.Count",
    ]
    expected_names = [
        "product_old_id",
        "anp_code",
        "reference_sd_document_item",
        "subtotal4_amount",
        "to_item_count",
    ]
    assert list(map(columns.snake_case, fields)) == expected_names
    assert columns.deduplicate_column_names(["Batch", "batch", "batch_2"]) == [
        "Batch",
        "batch_2",
        "batch_2_2",
    ]
    assert columns.append_key_columns(["Type"], ["Product"]) == ("Type", "Product")
    assert columns.append_key_columns(["Product", "Type"], ["Product"]) == (
        "Product",
        "Type",
    )


def test_drop_columns_treats_dotted_names_literally_and_ignores_missing_columns(spark):
    df = create_df(
        spark,
        **dict.fromkeys(
            ["__metadata.uri", "to_X.__deferred.uri", "a.b", "Batch", "Kept"], [1]
        )
    )
    assert columns.drop_protocol_columns(df).columns == ["a.b", "Batch", "Kept"]
    assert columns.drop_columns(df, ["a.b", "Batch", "Absent", "kept"]).columns[2:] == [
        "Kept"
    ]


def test_decode_dates_by_content_requires_over_80_percent_dates(spark):
    odata_date = "/Date(86400000)/"
    df = create_df(
        spark,
        few=[odata_date] * 4 + ["x", None],
        many=[odata_date] * 5 + ["x"],
        none=pa.nulls(6, pa.string()),
    )
    decoded_df = decoding.decode_dates_by_content(df)
    assert dict(decoded_df.dtypes) == {
        "few": "string",
        "many": "timestamp_ntz",
        "none": "string",
    }
    assert collect_row_counts(decoded_df, "many") == {
        (datetime(1970, 1, 2),): 5,
        (None,): 1,
    }


def test_decode_dates_by_name_combines_date_and_time_columns(spark):
    odata_date = "/Date(1704067200000)/"
    df = create_df(
        spark,
        CreationDate=[odata_date],
        CreationTime=["PT13H05M09S"],
        LastChangeDateTime=[odata_date],
    )
    assert decoding.decode_dates_by_name(df).first().asDict() == {
        "CreationDate": datetime(2024, 1, 1),
        "CreationTime": "PT13H05M09S",
        "CreationTime_td": timedelta(seconds=47109),
        "CreationDateTime": datetime(2024, 1, 1, 13, 5, 9),
        "LastChangeDateTime": odata_date,
        "LastChangeDateTime_td": None,
    }
