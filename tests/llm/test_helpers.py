import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, spark_partition_id, when, xxhash64

from stocklight.llm import skew
from stocklight.llm.arrays import iter_row_slices, flatten_bytes, lengths_to_offsets
from stocklight.llm.components import find_connected_components
from stocklight.llm.labelled import sample_labelled_texts
from stocklight.llm.rows import hash_sample, add_row_index
from stocklight.llm.words import split_words
from tests.llm.corpus import components, to_multiset, documents, table


@settings(deadline=None, database=None)
@given(
    st.lists(st.text(" \t\n\x0b\x0c\r\x1c\xa0abé", max_size=12), min_size=1, max_size=6)
)
def test_words_are_split_on_ascii_whitespace_only(texts):
    words = split_words(pa.array(["sliced off", *texts])[1:])
    decoded_words = words.vocabulary.take(words.codes).to_pylist()
    actual = [
        decoded_words[start:stop]
        for start, stop in zip(words.offsets, words.offsets[1:])
    ]
    assert actual == [
        [word.decode() for word in text.encode().split()] for text in texts
    ]


def test_row_slices_are_bounded_but_never_split_a_row():
    slices = list(iter_row_slices(lengths_to_offsets(np.array([2, 2, 0, 9, 1, 0])), 4))
    assert slices == [slice(0, 3), slice(3, 4), slice(4, 6)]
    assert flatten_bytes(pa.array(["ab", "", "cé"])[1:])[0].tobytes() == "cé".encode()


def test_salted_join_matches_regular_join_and_distributes_hot_key(spark, settings):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    skewed_df = spark.range(9_000).select(
        "id", when(col("id") < 6_000, 0).otherwise(col("id")).alias("key")
    )
    lookup_df = spark.range(8_000).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    joined_df = skew.salted_join(
        skewed_df, lookup_df, "key", "id", skewed_df.groupBy("key").count(), "left"
    )
    rows = joined_df.select("id", "value", spark_partition_id()).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        skewed_df.join(lookup_df, "key", "left").select("id", "value").collect()
    )
    assert max(to_multiset(row[2:] for row in rows).values()) < 3_000


def test_table_above_row_limit_is_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 2)
    fact_df = spark.range(300).select("id", (col("id") % 3).alias("key"))
    lookup_df = fact_df.groupBy("key").count().withColumn("value", col("key") + 10)
    assert (
        skew.broadcast_or_salted_join(fact_df, lookup_df, "key", "id")
        .filter("value = key + 10")
        .count()
        == 300
    )
    assert (
        "SortMergeJoin"
        in fact_df.join(skew.broadcast_if_small(lookup_df), "key")
        ._jdf.queryExecution()
        .toString()
    )


@pytest.mark.parametrize("links_per_task", [20, 10_000])
def test_connected_components_are_independent_of_links_per_task(spark, links_per_task):
    rng = random.Random(1)
    chain = rng.sample(range(100, 160), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((7, leaf) for leaf in range(-5, 40)),
        (200, 201),
        (201, 200),
    ]
    components_df = find_connected_components(
        table(spark, edges, "a bigint, b bigint").select("a", "b"), links_per_task
    )
    assert dict(components_df.collect()) == components(
        {node for edge in edges for node in edge}, edges
    )


def test_labelled_sample_deduplicates_texts_and_respects_limit(spark):
    docs_df = documents(
        spark,
        [
            (1, "a"),
            (2, "a"),
            (3, "a"),
            (4, "b"),
            (4, "b"),
            (5, None),
            (6, "c"),
            (None, "d"),
        ],
    )
    label_rows = [(1, 1), (2, 0), (3, 0), (4, 1), (5, 0), (6, None), (9, 1), (None, 1)]
    labels_df = spark.createDataFrame(label_rows, "doc_id bigint, label int")
    assert sorted(
        sample_labelled_texts(docs_df, labels_df, 10).select("text", "label").collect()
    ) == [("", 0), ("a", 0), ("b", 1)]
    assert sample_labelled_texts(docs_df, labels_df, 2).count() == 2


@pytest.mark.parametrize("rows, size", [(0, 5), (3, 5), (50_000, 1), (50_000, 400)])
def test_hash_sample_returns_rows_with_smallest_hashes(spark, rows, size):
    df = spark.range(rows, numPartitions=7)
    hash_expr = xxhash64("id")
    assert (
        hash_sample(df, hash_expr, size).collect()
        == df.orderBy(hash_expr).limit(size).collect()
    )


def test_row_index_follows_storage_order_regardless_of_file_splits(
    spark, settings, tmp_path
):
    df = spark.range(20_000).selectExpr(
        "id", "'old' AS place", "0 AS row", "NULL + id AS file", "1 AS _metadata"
    )
    sorted_df = df.repartitionByRange(5, "id").sortWithinPartitions("id")
    sorted_df.write.option("parquet.block.size", 4_096).parquet(
        path := str(tmp_path / "sorted")
    )
    indexed_df = add_row_index(spark.read.parquet(path), "place")
    settings({"spark.sql.files.maxPartitionBytes": "8kb"})
    assert indexed_df.columns == df.columns
    assert sorted(indexed_df.select("id", "place").collect()) == [
        (index, index) for index in range(20_000)
    ]


def test_row_index_follows_dataframe_order_for_non_file_sources(spark):
    indexed_df = add_row_index(spark.range(50).orderBy(desc("id")), "place")
    assert dict(indexed_df.collect()) == {49 - index: index for index in range(50)}
    assert add_row_index(spark.range(0), "place").collect() == []
