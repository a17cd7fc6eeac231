"""Tests that publishing is atomic and does not affect readers or unrelated files."""

import random
import time

import pytest

from annalake.errors import ConcurrentRunError
from annalake.storage.paths import SharedPath
from annalake.storage.scratch import scratch_scope, stage
from tests.builders import column


def test_active_run_holds_lock_beyond_lease_duration(lake, short_lease):
    with lake.exclusive_run(), pytest.raises(ConcurrentRunError), lake.exclusive_run():
        pass
    assert lake.root.glob("locks/*") == []


def test_exclusive_run_waits_for_stale_lease_to_expire(lake, short_lease):
    expiry = time.time() + short_lease
    (lake.root / f"locks/until-{expiry}-crashed/file").write_text("")
    with lake.exclusive_run():
        assert time.time() >= expiry


def test_staged_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope():
        staged_file = SharedPath(spark, stage(spark.range(3)).inputFiles()[0])
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir()
        )
        assert staged_file.exists() and staged_file.uri.startswith(
            SharedPath(spark, checkpoint_dir).uri
        )
    assert not staged_file.exists()
