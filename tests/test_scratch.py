import pytest
from pyspark.errors import PySparkException

from chartprep.operators.linking import find_connected_components
from chartprep.sources import files, scratch
from tests.helpers import collect_sorted_rows


@pytest.fixture
def shared(tmp_path, monkeypatch):
    folder = tmp_path / "shared [1]"
    folder.mkdir()
    monkeypatch.setattr(scratch, "_shared_folder", lambda spark: str(folder))
    return folder


def test_connected_components_keeps_only_latest_checkpoint(spark, shared):
    components_df = find_connected_components(
        spark.range(8).selectExpr("id + 1 AS high", "id AS low")
    )
    assert collect_sorted_rows(components_df) == [
        (node_id, 0) for node_id in range(1, 9)
    ]
    assert len(list(shared.iterdir())) == 1


def test_failed_checkpoint_preserves_previous_checkpoint(spark, shared):
    checkpoint = scratch.RollingCheckpoint()
    checkpointed_df = checkpoint.advance(spark.range(1))
    with pytest.raises(PySparkException):
        checkpoint.advance(checkpointed_df.selectExpr("int(raise_error('stop')) AS id"))
    assert collect_sorted_rows(checkpointed_df) == [(0,)]


def test_cleanup_skips_folders_not_created_by_this_application(spark, shared):
    files.release_temporary_folder(spark, str(shared))
    assert shared.exists()
