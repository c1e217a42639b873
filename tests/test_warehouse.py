from pathlib import Path
from types import SimpleNamespace

import pytest

from bedcensus.schema import BEDS, WAREHOUSE_TABLES, WEEK
from bedcensus.sources.scratch import materialize, get_shared_folder, temporary_folder
from bedcensus.sources.warehouse import ConcurrentCommitError, Warehouse
from tests.support import assert_rows, bed_row, to_full_rows, day, make_df, write_tables

TWO_WEEK_BED_ROWS = [
    bed_row("H1", "10-07", adult_beds=1),
    bed_row("H1", "10-14", adult_beds=2),
]


def test_new_tables_are_empty_with_expected_schema(warehouse):
    for table, df in zip(WAREHOUSE_TABLES, warehouse.tables()):
        assert df.dtypes == list(table.columns.items()) and df.isEmpty()


def test_rows_are_visible_only_after_commit_and_create_is_idempotent(spark, warehouse):
    staged = warehouse.stage_append(BEDS.name, make_df(spark, BEDS, TWO_WEEK_BED_ROWS))
    assert Warehouse(spark, warehouse.root).read(BEDS.name).isEmpty()
    warehouse.commit(staged)
    assert_rows(
        Warehouse.create(spark, warehouse.root).read(BEDS.name),
        to_full_rows(BEDS, TWO_WEEK_BED_ROWS),
    )


def test_partition_overwrite_preserves_other_partitions_and_earlier_versions(
    spark, tmp_path
):
    warehouse = Warehouse.create(
        spark, adopt=write_tables(tmp_path, hospital_beds=TWO_WEEK_BED_ROWS)
    )
    for revised_rows in ([bed_row("H2", "10-14")], [bed_row("H3", "10-14")], []):
        revised_df = make_df(spark, BEDS, revised_rows)
        warehouse.commit(
            warehouse.stage_partitions(
                BEDS.name, revised_df, WEEK, partitions=[day("10-14")]
            )
        )
        assert_rows(
            warehouse.read(BEDS.name),
            to_full_rows(BEDS, [TWO_WEEK_BED_ROWS[0], *revised_rows]),
        )
        assert len(warehouse.paths(BEDS.name)) == len(revised_rows)
        assert not any(
            path.startswith(tuple(warehouse.stale_paths()))
            for path in warehouse.paths(BEDS.name)
        )
    assert len(warehouse.stale_paths()) == 3
    assert_rows(
        Warehouse(spark, warehouse.root, version=1).read(BEDS.name),
        to_full_rows(BEDS, TWO_WEEK_BED_ROWS),
    )


def test_only_overwritten_partition_becomes_stale(spark, warehouse):
    warehouse.publish(BEDS.name, make_df(spark, BEDS, TWO_WEEK_BED_ROWS))
    _, second_week_path = warehouse.paths(BEDS.name)
    revised_df = make_df(spark, BEDS, TWO_WEEK_BED_ROWS[1:])
    warehouse.commit(
        warehouse.stage_partitions(
            BEDS.name, revised_df, WEEK, partitions=[day("10-14")]
        )
    )
    assert warehouse.stale_paths() == [second_week_path]


def test_concurrent_writer_cannot_overwrite_commit(spark, warehouse):
    concurrent_writer = Warehouse(spark, warehouse.root)
    warehouse.commit(progress={"writer": "first"})
    with pytest.raises(ConcurrentCommitError):
        concurrent_writer.commit(progress={"writer": "second"})
    assert Warehouse(spark, warehouse.root).progress == {"writer": "first"}


def test_append_rejects_schema_mismatch(spark, warehouse):
    with pytest.raises(ValueError, match="columns"):
        warehouse.stage_append(
            BEDS.name, make_df(spark, BEDS, TWO_WEEK_BED_ROWS).drop(BEDS.values[0])
        )


def test_temporary_folder_is_under_shared_folder_and_deletes_only_its_own_files(spark):
    retained_df = materialize(spark.range(3))
    with temporary_folder(spark) as folder:
        assert materialize(spark.range(2), folder).count() == 2
    assert Path(folder).parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert not Path(folder).exists() and retained_df.count() == 3


def test_cluster_without_shared_folder_raises_error():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
