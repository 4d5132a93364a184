import uuid
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest

from stocklight.definitions import resolve_sql_definition
from stocklight.sinks import export, queries
from stocklight.sinks.warehouse import FULL, MORE, SWAP, MissingTableError, Warehouse
from stocklight.sources.entities import PRODUCT, PRODUCT_DESCRIPTION
from stocklight.storage import CHECKPOINT_SETTING, MaterializedFrame, new_scratch_folder
from tests.builders import collect_row_counts, staged
from tests.compare import assert_same_table, run_sql


def create_descriptions_df(spark, *texts):
    return staged(
        spark,
        PRODUCT_DESCRIPTION,
        "product product_description",
        *[("#1", text) for text in texts],
    )


def test_replace_supports_self_overwrite_with_new_schema(spark, warehouse):
    with pytest.raises(MissingTableError):
        warehouse.read("t")
    original_df = warehouse.replace("t", spark.range(2))
    warehouse.replace("t", warehouse.read("t").selectExpr("string(id + 5) AS text"))
    assert collect_row_counts(Warehouse(spark, warehouse.root.path).read("t")) == {
        ("5",): 1,
        ("6",): 1,
    }
    assert original_df.count() == 2
    assert len(warehouse.superseded("t")) == 1


def test_uncommitted_writes_are_ignored(spark, warehouse):
    warehouse.replace("t", spark.range(1))
    for kind in (FULL, MORE, SWAP):
        no_marker_writer = spark.range(9).write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        no_marker_writer.parquet(warehouse.next_folder("t", "stopped", kind))
    warehouse.append("t", spark.range(1))
    assert collect_row_counts(warehouse.read("t")) == {(0,): 2}
    assert not warehouse.has_part("t", "stopped")


def test_replace_keys_preserves_existing_files_until_compaction(
    spark, warehouse, monkeypatch
):
    def create_df(*values):
        return spark.sql(
            f"SELECT int(k) AS key, v AS value FROM VALUES {', '.join(values)} AS t(k, v)"
        )

    monkeypatch.setattr("stocklight.sinks.warehouse.MAX_SWAPS", 1)
    original_df = warehouse.replace(
        "t", create_df("(1, 'kept')", "(2, 'old')", "(2, 'old')", "(NULL, 'gone')")
    )
    warehouse.replace_keys(
        "t", create_df("(2, '')", "(NULL, '')").select("key"), create_df("(2, 'new')")
    )
    warehouse.append("t", create_df("(2, 'more')"))
    assert collect_row_counts(warehouse.read("t")) == Counter(
        [(1, "kept"), (2, "new"), (2, "more")]
    )
    assert set(original_df.inputFiles()) < set(warehouse.read("t").inputFiles())
    compacted_df = warehouse.replace_keys(
        "t", create_df("(2, '')").select("key"), create_df("(2, 'last')")
    )
    assert collect_row_counts(compacted_df) == Counter([(1, "kept"), (2, "last")])
    assert len(warehouse.parts("t")) == 1


def test_rejects_append_schema_mismatch_and_invalid_label(spark, warehouse):
    warehouse.replace("t", spark.range(1))
    with pytest.raises(ValueError, match="Cannot append"):
        warehouse.append("t", spark.range(1).selectExpr("string(id) AS id"))
    with pytest.raises(ValueError, match="label"):
        warehouse.replace("t", spark.range(1), label="../up")


def test_materialized_frames_use_checkpoint_dir_and_discard_only_own_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(spark.conf, "get", {CHECKPOINT_SETTING: str(tmp_path)}.get)
    retained = MaterializedFrame(spark.range(3))
    discarded = MaterializedFrame(spark.range(2))
    discarded.discard()
    assert retained.frame.count() == 3
    assert len(list(tmp_path.rglob("_SUCCESS"))) == 1


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_folder(cluster_session, "anything")


def test_sanitized_lines(spark, warehouse):
    expected_lines = {
        None: "#1||",
        "": "#1||",
        "a\r\nb": "#1||a  b",
        " padded\t\\ ": "#1|| padded\t\\ ",
        '3" é': '#1||"3"" é"',
        "a|b": '#1||"a|b"',
    }
    path = export.export_sanitized(
        create_descriptions_df(spark, *expected_lines), warehouse, "out"
    )
    assert collect_row_counts(spark.read.text(path)) == Counter(
        zip(expected_lines.values())
    )


def test_delimited_export_writes_header_per_file_and_overwrites_previous_export(
    spark, warehouse
):
    first_path = export.export_delimited(
        create_descriptions_df(spark, "old"), warehouse, "out"
    )
    df = create_descriptions_df(
        spark, "a\rb", "a\r\nb", '"', '\\"', " ", None
    ).repartition(2)
    path = export.export_delimited(df, warehouse, "out")
    with pytest.raises(Exception, match="disk full"):
        export.export_delimited(
            df.selectExpr("string(raise_error('disk full'))"), warehouse, "out"
        )
    assert path == first_path == (warehouse.root / "out").path
    headers = [file.read_text().splitlines()[0] for file in Path(path).rglob("*.csv")]
    assert headers == ["product|language_code|product_description"] * 2
    assert collect_row_counts(
        export.read_delimited(spark, path, df.schema)
    ) == collect_row_counts(df)


@pytest.mark.parametrize("chunk_rows", [37, export.CHUNK_ROWS])
def test_chunked_export_respects_row_limit_and_preserves_lines(
    spark, awkward_extract, chunk_rows
):
    exported_df = queries.export_chunked(spark, awkward_extract, chunk_rows=chunk_rows)
    assert max(collect_row_counts(exported_df, "chunk").values()) <= chunk_rows
    expected = run_sql(resolve_sql_definition("export_chunked_lines"), awkward_extract)
    assert_same_table(exported_df.select("line").toArrow(), expected)


@pytest.fixture
def embedded_url():
    """Return the JDBC URL of an in-memory Derby database embedded in the Spark JVM."""
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
