"""Tests for safe table replacement and table visibility in the SQL catalog."""

from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from feira.session import run_concurrently
from feira.storage.files import HadoopFileSystem
from feira.storage.frames import materialize, create_local_df
from feira.storage.scratch import CHECKPOINT_CONFIG_KEY, cleaning_up, new_scratch_path
from feira.storage.warehouse import ContactDataError, Layer, Warehouse
from tests.support import JOB_ERRORS, get_table_tags, count_tuples


@pytest.fixture
def table(warehouse):
    return warehouse.table(Layer.MARTS, "numbers")


def test_table_can_be_replaced_by_query_that_reads_it(spark, table):
    first_version = table.replace(spark.range(2))
    table.replace(table.read().select((F.col("id") + 10).alias("id")))
    assert (
        count_tuples(table.read())
        == count_tuples(spark.table(table.catalog_name))
        == Counter([(10,), (11,)])
    )
    assert count_tuples(table.read(first_version)) == Counter([(0,), (1,)])
    assert table.warehouse.superseded(Layer.MARTS) == table.versions.paths(
        first_version
    )


def test_failed_write_preserves_previous_version(spark, table):
    table.replace(spark.range(2))
    with pytest.raises(JOB_ERRORS):
        table.replace(spark.range(100).filter(F.assert_true(F.col("id") < 99).isNull()))
    assert table.read().count() == spark.table(table.catalog_name).count() == 2


def test_concurrent_writer_that_commits_second_fails(spark, table):
    def simulate_concurrent_write(path: str) -> dict:
        table.replace(spark.range(3))
        return {}

    with pytest.raises(FileExistsError):
        table.versions.replace(simulate_concurrent_write)
    assert table.read().count() == 3


def test_catalog_reflects_schema_change(spark, table):
    table.replace(spark.range(1))
    table.replace(create_local_df(spark, [("x",)], "name string"))
    assert spark.table(table.catalog_name).first().asDict() == {"name": "x"}


def test_partitions_are_replaced_emptied_or_preserved(spark, table):
    schema = "value int, part string"
    table.replace_partitions(
        create_local_df(spark, [(1, "kept"), (2, "replaced"), (3, "emptied")], schema),
        "part",
    )
    unchanged_files = {
        path for path in table.read().inputFiles() if "part=kept" in path
    }
    table.replace_partitions(
        create_local_df(spark, [(4, "replaced"), (5, "new")], schema),
        "part",
        emptied=["emptied"],
    )

    expected = Counter([(1, "kept"), (4, "replaced"), (5, "new")])
    assert (
        count_tuples(table.read())
        == count_tuples(spark.table(table.catalog_name))
        == expected
    )
    assert unchanged_files and unchanged_files < set(table.read().inputFiles())


def test_contact_data_is_written_only_to_restricted_root(spark, tmp_path):
    warehouse = Warehouse(
        spark, f"{tmp_path}/open", "apart", restricted_root=f"{tmp_path}/it's closed"
    )
    contacts_df = create_local_df(spark, [("x",)], "email string")
    with pytest.raises(ContactDataError):
        warehouse.publish(Layer.MARTS, "contacts", contacts_df)
    warehouse.publish(Layer.RESTRICTED, "contacts", contacts_df)

    assert get_table_tags(spark, "apart_restricted.contacts") == "pii,sensitive"
    assert spark.table("apart_restricted.contacts").count() == 1
    assert not (tmp_path / "open").exists()


def test_catalog_names_reject_sql_injection_and_path_traversal(spark, warehouse):
    with pytest.raises(ValueError, match="catalog"):
        warehouse.with_prefix("a; DROP SCHEMA b")
    with pytest.raises(ValueError, match="catalog"):
        warehouse.table(Layer.MARTS, "../raw")


def test_materialize_writes_to_checkpoint_dir(spark):
    df, metrics = materialize(spark.range(5), keep=F.col("id") > 2, highest=F.max("id"))
    assert (df.count(), metrics) == (2, {"row_count": 5, "highest": 4})
    assert all(
        spark.conf.get(CHECKPOINT_CONFIG_KEY) in path for path in df.inputFiles()
    )


def test_run_cleans_up_only_its_own_intermediate_results(spark):
    existing_df, _ = materialize(spark.range(1))
    with cleaning_up(spark):
        scratch_file = materialize(spark.range(1))[0].inputFiles()[0]
    assert not HadoopFileSystem(spark, scratch_file).exists(scratch_file)
    assert existing_df.count() == 1


def test_cluster_requires_configured_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_CONFIG_KEY):
        new_scratch_path(cluster_session, "step")


def test_one_failing_step_does_not_stop_the_others(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            [lambda: 1 / 0, lambda: results.append(spark.range(3).count())],
            at_once=1,
        )
    assert results == [3]
