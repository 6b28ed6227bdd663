from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from milepost.files import FileSystem
from milepost.plans.queries import silver_upsert
from milepost.session import SHUFFLE_PARTITIONS, overriding, sized_shuffle_partitions
from milepost.sources import inputs
from milepost.workspace import (
    LOCAL_CHECKPOINT_VARIABLE,
    Snapshot,
    materialise,
    get_checkpoint_root,
    temporary_workspace,
)
from tests.building import make_record, write_inputs
from tests.comparing import collect_rows


def get_input_folder(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_snapshot_is_stored_in_checkpoint_dir_and_deleted_on_exit(spark):
    with Snapshot(spark.range(5), top=F.max("id")) as snapshot:
        snapshot_dir = get_input_folder(snapshot.rows)
        assert snapshot_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        assert snapshot.measures == {"rows": 5, "top": 4}
    assert not snapshot_dir.exists()


def test_temporary_workspace_cleans_up_only_its_own_files(spark):
    existing_dir = get_input_folder(materialise(spark.range(1)))
    with temporary_workspace(spark):
        temp_dir = get_input_folder(materialise(spark.range(1)))
        assert temp_dir.exists()
    assert existing_dir.exists() and not temp_dir.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master, monkeypatch, tmp_path):
    monkeypatch.setenv(LOCAL_CHECKPOINT_VARIABLE, str(tmp_path))
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(fake_spark)


def test_overridden_config_is_restored_after_error(spark):
    with pytest.raises(KeyError), overriding(
        spark, {"spark.sql.shuffle.partitions": "3", "some.setting": "on"}
    ):
        raise KeyError
    assert (
        spark.conf.get("spark.sql.shuffle.partitions"),
        spark.conf.get("some.setting", None),
    ) == ("8", None)


def test_config_overrides_can_exit_in_any_order(spark):
    first, second = (
        overriding(spark, {"some.setting": value}) for value in ("first", "second")
    )
    with ExitStack() as stack:
        with first:
            stack.enter_context(second)
        assert spark.conf.get("some.setting") == "second"
    assert spark.conf.get("some.setting", None) is None


def test_wall_clock_times_are_independent_of_session_time_zone(spark, tmp_path):
    with overriding(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        reports_df = inputs.reports(
            spark, write_inputs(tmp_path, accident_reports=[make_record()])
        )
        assert collect_rows(reports_df.select(F.hour("start_time"))) == [(12,)]


def test_job_leaves_session_config_unchanged(spark, empty_dir):
    conf_before = spark.conf.getAll
    silver_upsert(spark, empty_dir).collect()
    assert spark.conf.getAll == conf_before

    # Earlier jobs have also run in this session, so compare the codegen settings against the startup config.
    startup_conf = dict(spark.sparkContext.getConf().getAll())
    assert all(
        startup_conf.get(key) == value
        for key, value in conf_before.items()
        if "codegen" in key
    )


@pytest.mark.parametrize(
    ("chosen", "gigabytes", "partitions"),
    [(None, 1, "200"), (None, 100, "3200"), (None, 10**5, "200000"), ("8", 100, "8")],
)
def test_shuffle_partitions_scale_with_input_size_unless_configured(
    spark, monkeypatch, chosen, gigabytes, partitions
):
    monkeypatch.setattr(
        "milepost.files.FileSystem.size", lambda self, path: gigabytes * 2**30
    )
    session = spark.newSession()
    session.conf.unset(SHUFFLE_PARTITIONS)
    if chosen:
        session.conf.set(SHUFFLE_PARTITIONS, chosen)
    with sized_shuffle_partitions(session, "bronze"):
        assert session.conf.get(SHUFFLE_PARTITIONS) == partitions
    assert session.conf.get(SHUFFLE_PARTITIONS, None) == chosen


def test_filesystem_moves_many_files_and_reports_total_size(spark, tmp_path):
    fs = FileSystem(spark, str(tmp_path))
    file_names = [f"file-{i}" for i in range(100)]
    for name in file_names:
        (tmp_path / name).write_text("abc")
    fs.move({f"{tmp_path}/{name}": f"{tmp_path}/moved/{name}" for name in file_names})
    assert sorted(fs.names_in(f"{tmp_path}/moved")) == sorted(file_names)
    assert (fs.size(f"{tmp_path}/moved"), fs.size(f"{tmp_path}/absent")) == (300, 0)
