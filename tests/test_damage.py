"""Test handling of corrupt compressed files. All corruption in these tests is synthetic."""

import bz2
import gzip
import random
import zlib

import pyarrow as pa
import pytest

from marketlake.catalog import task_files
from marketlake.sources import damage
from marketlake.sources.stage import load_stage
from tests.support import assert_rows, quote

COMPRESSORS = {
    "gz": gzip.compress,
    "bz2": lambda content: bz2.compress(content, compresslevel=1),
    "deflate": zlib.compress,
    "zst": lambda content: pa.compress(content, "zstd", asbytes=True),
}
LINE_COUNT = 12_000
CONTENT = "".join(
    f"{quote(random.Random(seed).random())}\n" for seed in range(LINE_COUNT)
).encode()


def check_integrity(extension, compressed):
    return damage.CODEC_VALIDATORS[extension](pa.BufferReader(compressed))


def get_load_results(stage, warehouse, archive=None):
    report = load_stage(str(stage), warehouse, archive=archive and str(archive))
    return report.selectExpr(
        "substring_index(source_file, '/', -1)",
        "rows_loaded",
        "status",
        "damage IS NOT NULL",
    )


@pytest.fixture
def stage(tmp_path):
    (tmp_path / "stage 100%").mkdir()
    return tmp_path / "stage 100%"


@pytest.mark.parametrize("ending", COMPRESSORS)
def test_detects_truncation_at_any_byte(ending, monkeypatch):
    monkeypatch.setattr(damage, "PIECE_BYTES", 50)
    compressed = COMPRESSORS[ending](CONTENT[:1000])
    assert [
        size
        for size in range(1, len(compressed) + 1)
        if not check_integrity(ending, compressed[:size])
    ] == [len(compressed)]
    assert (
        check_integrity(ending, compressed * 3) is None
        and check_integrity(ending, COMPRESSORS[ending](b"")) is None
    )
    assert check_integrity(ending, compressed + compressed[:20]) and check_integrity(
        ending, compressed + b"not compressed"
    )


@pytest.mark.parametrize("ending", ["gz", "bz2", "deflate"])
def test_detects_bit_flip(ending):
    compressed = bytearray(COMPRESSORS[ending](CONTENT))
    compressed[len(compressed) // 2] ^= 1
    assert check_integrity(ending, compressed)


@pytest.mark.parametrize("tasks_can_open_files", [True, False])
def test_corrupt_files_do_not_block_valid_files_for_any_codec(
    warehouse, stage, tmp_path, monkeypatch, tasks_can_open_files
):
    if not tasks_can_open_files:
        monkeypatch.setattr(task_files, "_arrow_store", lambda _: (None, ""))
    expected_failed = []
    for extension, compress in COMPRESSORS.items():
        compressed = compress(CONTENT)
        corrupt_files = {
            f"cut at {size}": compressed[:size]
            for size in (0, 8, len(compressed) // 2, -3)
        } | {"junk": b"not packed"}
        for name, content in {"whole [1]": compressed, **corrupt_files}.items():
            (stage / f"{name}.{extension}").write_bytes(content)
        expected_failed += [
            (f"{name}.{extension}", 0, "LOAD_FAILED", True) for name in corrupt_files
        ]
    expected_loaded = [
        (f"whole [1].{extension}", LINE_COUNT, "LOADED", False)
        for extension in COMPRESSORS
    ]

    assert_rows(
        get_load_results(stage, warehouse, tmp_path / "archive"),
        expected_failed + expected_loaded,
    )
    assert warehouse.raw.read().count() == LINE_COUNT * len(COMPRESSORS) and not any(
        stage.iterdir()
    )
    assert {path.name for path in tmp_path.glob("archive/damaged/*/*")} == {
        name for name, *_ in expected_failed
    }


def test_reports_corruption_that_spark_silently_ignores(warehouse, stage):
    (stage / "junk.json.BZ2").write_text("not compressed")
    assert_rows(
        get_load_results(stage, warehouse), [("junk.json.BZ2", 0, "LOAD_FAILED", True)]
    )


def test_corrupt_file_over_binary_size_limit_does_not_block_valid_files(
    warehouse, stage
):
    (stage / "good.json.gz").write_bytes(gzip.compress(quote("a").encode()))
    with open(stage / "huge.json.gz", "wb") as sparse_file:
        sparse_file.write(gzip.compress(CONTENT))
        sparse_file.truncate(3 << 30)
    expected = [
        ("good.json.gz", 1, "LOADED", False),
        ("huge.json.gz", 0, "LOAD_FAILED", True),
    ]
    assert_rows(get_load_results(stage, warehouse), expected)


@pytest.mark.parametrize("codec", ["lz4", "snappy"])
def test_truncated_hadoop_codec_file_does_not_block_valid_files(
    spark, warehouse, stage, tmp_path, codec
):
    spark.range(0, 1000, numPartitions=1).selectExpr("string(id)").write.text(
        str(tmp_path / "made"), compression=codec
    )
    compressed = next(tmp_path.glob("made/part-*")).read_bytes()
    (stage / f"whole.{codec}").write_bytes(compressed)
    (stage / f"cut.{codec}").write_bytes(compressed[:500])
    expected = [
        (f"whole.{codec}", 1000, "LOADED", False),
        (f"cut.{codec}", 0, "LOAD_FAILED", True),
    ]
    assert_rows(get_load_results(stage, warehouse), expected)
