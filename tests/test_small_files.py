"""Test that the small-file CSV writer matches Spark's output without its per-file overhead."""

import pytest
from pyspark.errors import AnalysisException

from jobmart.plans.snapshots import snapshot_cards
from jobmart.sources.files import write_files
from jobmart.sources.small_files import write_small_csv_files
from jobmart.sources.tables import read_table
from tests.helpers import read_part_files, settings


def read_partition_contents(output_dir):
    return sorted(
        (p.parent.relative_to(output_dir), text)
        for p, text in read_part_files(output_dir).items()
    )


@pytest.mark.parametrize("byte_order_mark", [False, True])
def test_partition_paths_and_contents_match_spark_csv_writer(
    spark, tmp_path, byte_order_mark
):
    # Synthetic edge cases for field values and partition directory names.
    texts = [
        None,
        "",
        " a ",
        'q"q',
        "a,b",
        "x\ny\r\n",
        "#1",
        "\\",
        "職缺🔥",
        "\t",
        "\0",
    ]
    partition_keys = [None, "077", "../a=b", "50% [x]", "a b"]
    df = spark.createDataFrame(
        [
            (text, key, 1e22 if text else None, [text, "z"], text)
            for text in texts
            for key in partition_keys
        ],
        "first string, key string, figure double, items array<string>, last string",
    ).coalesce(1)
    write_files(df, f"{tmp_path}/usual", "csv", ["key"], byte_order_mark)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        write_small_csv_files(
            df, f"file:{tmp_path}/small ones", ["key"], byte_order_mark
        )
    assert len(read_partition_contents(tmp_path / "usual")) == len(partition_keys)
    assert read_partition_contents(tmp_path / "small ones") == read_partition_contents(
        tmp_path / "usual"
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_small_csv_files(df, f"{tmp_path}/usual", ["key"])


def test_snapshots_avoid_per_file_chmod(spark, awkward_dir, tmp_path):
    input_dfs = (
        read_table(spark, awkward_dir, name) for name in ("job_cards", "crawl_runs")
    )
    with settings(spark, {"fs.permissions.umask-mode": "004"}):
        snapshot_cards(*input_dfs, f"{tmp_path}/out")
    (tmp_path / "plain").touch()
    modes = {path.stat().st_mode for path in tmp_path.rglob("part-*.csv")}
    assert modes == {(tmp_path / "plain").stat().st_mode}
