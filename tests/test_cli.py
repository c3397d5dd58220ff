"""The command line runs batch jobs and monitors."""

from __future__ import annotations

import pytest

from sensorwatch.__main__ import main
from tests.conftest import folder_for

PROVIDER = "spark.sql.streaming.stateStore.providerClass"


@pytest.fixture(autouse=True)
def keep_state_store_setting(spark):
    before = spark.conf.get(PROVIDER, None)
    yield
    if before is None:
        spark.conf.unset(PROVIDER)
    else:
        spark.conf.set(PROVIDER, before)


def test_run_batch_job_writes_its_result(spark, scratch_dir):
    folder = folder_for("sf0.001")
    assert main(["run", "offset_gaps", "--landing", folder, "--output", f"{scratch_dir}/gaps"]) == 0
    assert spark.read.parquet(f"{scratch_dir}/gaps").count() > 0


def test_monitor_runs_once_with_bounded_batches(spark, scratch_dir):
    folder = folder_for("sf0.001")
    args = ["threshold-monitor", "--landing", folder, "--starting", "earliest", "--once", "--max-per-trigger", "1",
            "--output", f"{scratch_dir}/out", "--checkpoint", f"{scratch_dir}/ck"]
    assert main(args) == 0
    assert spark.read.parquet(f"{scratch_dir}/out/temperature").count() > 0


def test_batch_job_needs_an_output():
    with pytest.raises(SystemExit):
        main(["run", "offset_gaps", "--landing", "/nonexistent"])


def test_new_monitors_and_compaction_run(spark, scratch_dir, capsys):
    folder = folder_for("sf0.001")
    for name in ("alert-once-monitor", "incident-monitor", "board-monitor", "silence-monitor"):
        args = [name, "--landing", folder, "--starting", "earliest", "--once", "--state-partitions", "2",
                "--output", f"{scratch_dir}/{name}", "--checkpoint", f"{scratch_dir}/ck-{name}"]
        assert main(args) == 0
    assert main(["compact", f"{scratch_dir}/incident-monitor"]) == 0
    assert "0 batches merged" in capsys.readouterr().out  # a single batch is left to its monitor
