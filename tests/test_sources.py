"""Tests for stored tables, scratch space and the landing folder."""

import json
import os
from datetime import UTC, date
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pytest

from ledgerlake.sources.landing import read_landing_folder
from ledgerlake.sources.layouts import by_block_date
from ledgerlake.sources.scratch import shared_folder, staged
from tests.builders import march, collect_sorted

LAYOUT = by_block_date("block_id", lookup_columns=("run_id",))


def create_blocks_df(spark, *rows):
    return spark.createDataFrame(
        list(rows), "block_id bigint, block_timestamp timestamp_ntz, run_id string"
    )


def test_staged_data_is_written_to_shared_folder_and_deleted_on_context_exit(spark):
    with staged(spark.range(3)) as staged_df:
        path = Path(staged_df.inputFiles()[0].removeprefix("file:"))
        assert (
            path.is_relative_to(shared_folder(spark).removeprefix("file:"))
            and staged_df.count() == 3
        )
    assert not path.exists()


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)


def test_read_landing_folder_preserves_payload_and_parses_partition_key_from_path(
    spark, tmp_path
):
    def write_landing_file(folder, text, modified_at):
        path = tmp_path / folder / "responses.json"
        path.parent.mkdir()
        path.write_text(text)
        os.utime(path, (0, modified_at.replace(tzinfo=UTC).timestamp()))

    assert read_landing_folder(spark, str(tmp_path)).isEmpty()
    payload = '{\r\n "name": "é 😀"\n}'
    write_landing_file(
        "partition_key=10000",
        json.dumps({"block_number": 7, "payload": payload}, ensure_ascii=False),
        march(1),
    )
    # Simulate a truncated JSON line.
    write_landing_file("manual", '{"block_number": 8, "payl', march(3))
    assert collect_sorted(
        read_landing_folder(spark, str(tmp_path)),
        "partition_key",
        "payload",
        "last_modified",
    ) == [
        (None, None, march(3)),
        (10000, payload, march(1)),
    ]
    assert collect_sorted(
        read_landing_folder(spark, str(tmp_path), modified_after=march(2, 23)),
        "last_modified",
    ) == [(march(3),)]
