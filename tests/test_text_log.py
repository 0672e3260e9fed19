"""Tests for reading the text log. All lines, valid and malformed, are synthetic test data."""

import pytest
from reelkin.sources.text_log import read_lines
from tests.datasets import VALID_LINES


def write_log(log_dir, *file_contents: list[str]) -> str:
    log_dir.mkdir()
    for file_index, lines in enumerate(file_contents):
        (log_dir / f"{file_index}.csv").write_bytes("\r\n".join(lines).encode())
    return str(log_dir)


def test_partition_count_is_configurable(spark, tmp_path):
    log_dir = write_log(tmp_path / "log", list(VALID_LINES))
    assert read_lines(spark, log_dir, partitions=5).rdd.getNumPartitions() == 5
