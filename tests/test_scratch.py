"""Test shuffle file cleanup when materializing intermediate tables."""

import time
from pathlib import Path

from fleetmuster.sources.scratch import ScratchSpace


def test_tidy_option_cleans_up_shuffle_files_from_earlier_steps(spark):
    local_dirs = list(
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*")
        }

    with ScratchSpace(spark, "steps", tidy=True) as scratch:
        existing_files = list_shuffle_files()
        materialized_df = scratch.keep(spark.range(100).repartition(4))
        new_files = list_shuffle_files() - existing_files
        deadline = time.monotonic() + 60
        while new_files & list_shuffle_files() and time.monotonic() < deadline:
            scratch.keep(materialized_df)
        assert new_files and not new_files & list_shuffle_files()
        assert materialized_df.count() == 100
