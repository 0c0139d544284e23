"""Tests for file I/O, versioned tables and scratch storage."""

import random
from datetime import datetime
from types import SimpleNamespace
from unittest.mock import patch
from uuid import uuid4

import pytest
from pyspark.errors import PySparkException

from forecourt.errors import InvalidInputError, MissingTable
from forecourt.schemas import BIGINT, STRING, TIMESTAMP_NTZ, schema
from forecourt.sources import files, scratch, stored
from forecourt.sources.csv_files import read_csv, write_csv
from forecourt.sources.tables import read_table, rejecting_damaged_input
from forecourt.sources.warehouse import Warehouse
from tests.support import read_export, make_df, to_sorted_tuples

TITLES_SCHEMA = schema(listing_id=BIGINT, title=STRING)


def titles(spark, *rows):
    return make_df(spark, "listing_id bigint, title string", rows)


def make_fake_cluster_session():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf={})


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    rng = random.Random(0)
    tokens = [*'a,"\\\n\r\t #\0\xa0\ufeff\U0001f697', "\r\n", '""', "N/A", "null"]
    rows = [
        (n, "".join(rng.choices(tokens, k=rng.randrange(1, 6)))) for n in range(5_000)
    ]
    rows += [(None, None), (-1, "x" * 200_000)]
    write_csv(titles(spark, *rows, (-2, "")), str(tmp_path / "out"))
    actual_df = read_csv(spark, [str(tmp_path / "out")], TITLES_SCHEMA, ["listing_id"])
    assert to_sorted_tuples(actual_df) == to_sorted_tuples([*rows, (-2, None)])


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_csv_matches_columns_by_trimmed_header(spark, tmp_path, line_end):
    path = tmp_path / "cards.csv"
    path.write_bytes(f"\ufeffextra, listing_id {line_end}x,7{line_end}".encode())
    assert to_sorted_tuples(
        read_csv(spark, [str(path)], TITLES_SCHEMA, ["listing_id"])
    ) == [(7, None)]


def test_read_csv_raises_on_missing_file_or_key_column(spark, tmp_path):
    path = tmp_path / "cards.csv"
    with pytest.raises(InvalidInputError, match="missing"):
        read_csv(spark, [str(path)], TITLES_SCHEMA, ["listing_id"])
    with pytest.raises(InvalidInputError, match="missing"):
        Warehouse(spark, tmp_path).snapshot_files("never_landed", TITLES_SCHEMA).read()
    path.write_text("id,title\n1,x\n")
    with pytest.raises(InvalidInputError, match="lacks listing_id"):
        read_csv(spark, [str(path)], TITLES_SCHEMA, ["listing_id"])


def test_rewriting_snapshot_overwrites_only_its_partition(spark, tmp_path):
    card_schema = schema(as_of=TIMESTAMP_NTZ, listing_id=BIGINT)
    snapshots = Warehouse(spark, tmp_path).snapshot_files("cards", card_schema)
    first = datetime(2024, 3, 10, 2, 30)
    second = datetime(2024, 3, 10, 2, 30, 0, 120)
    schema_ddl = "as_of timestamp_ntz, listing_id bigint"
    assert snapshots.write(make_df(spark, schema_ddl, [(first, 1), (second, 2)])) == [
        first,
        second,
    ]
    assert snapshots.write(make_df(spark, schema_ddl, [(second, 3)])) == [second]
    assert set(to_sorted_tuples(snapshots.read())) == {(first, 1), (second, 3)}


def test_table_append_insert_and_upsert(spark, tmp_path):
    table = Warehouse(spark, tmp_path / "with space").table("titles", TITLES_SCHEMA)
    with pytest.raises(MissingTable):
        table.append(titles(spark, (1, "a")))
    assert table.create().read().isEmpty()

    for _ in range(2):
        table.append(titles(spark, (1, "a")), label="first")
    before_df = table.read()
    inserted_df = table.insert_if_absent(
        titles(spark, (1, "b"), (2, "c")), ["listing_id"]
    )
    assert to_sorted_tuples(inserted_df) == [(2, "c")]

    table.upsert(titles(spark, (3, "d")), ["listing_id"])
    assert not table.current()[-1].replaces
    table.upsert(titles(spark, (1, None)), ["listing_id"])
    assert to_sorted_tuples(table.read()) == [(1, None), (2, "c"), (3, "d")]
    assert to_sorted_tuples(before_df) == [(1, "a")]
    assert to_sorted_tuples(table.read(table.current()[-1:])) == [(1, None)]

    stale_df = table.read().filter("listing_id > 1")
    inserted_df = table.upsert(
        titles(spark, (3, "e"), (4, "f")), ["listing_id"], instead_of=stale_df
    )
    assert to_sorted_tuples(inserted_df) == [(4, "f")]
    assert to_sorted_tuples(table.read()) == [(1, None), (3, "e"), (4, "f")]
    assert [version.number for version in table.superseded()] == [1, 2, 3, 4, 5]


def test_upserts_are_compacted_past_limit_and_mirrored_to_csv(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "MAX_CORRECTIONS", 2)
    warehouse = Warehouse(spark, tmp_path)
    table = warehouse.table("titles", TITLES_SCHEMA).create(
        titles(spark, (1, "a"), (2, "a"))
    )
    for title, expected_version_count in zip("bcd", (2, 3, 1)):
        table.upsert(titles(spark, (1, title)), ["listing_id"])
        warehouse.mirror(table, "titles")
        assert len(table.current()) == expected_version_count
        assert to_sorted_tuples(warehouse.read("titles")) == [(1, title), (2, "a")]
        assert sorted(
            row["title"] for row in read_export(spark, tmp_path, "titles")
        ) == ["a", title]


def test_version_is_superseded_once_all_its_partitions_are_overwritten(spark, tmp_path):
    table = Warehouse(spark, tmp_path).period_table("days", schema(as_of=TIMESTAMP_NTZ))
    for days, expected_superseded in [
        ((1, 2), []),
        ((2,), []),
        ((2, 3), [2]),
        ((1,), [1, 2]),
    ]:
        table.write(
            make_df(
                spark, "as_of timestamp_ntz", [(datetime(2025, 5, n),) for n in days]
            )
        )
        assert [version.number for version in table.superseded()] == expected_superseded
    with patch.object(files, "glob", wraps=files.glob) as glob_spy:
        assert len(table.folders()) == 3
    assert glob_spy.call_count == 1


def test_only_corrupt_files_raise_invalid_input_error(spark, tmp_path):
    (tmp_path / "fuel_pages.parquet").write_text("made-up bytes in place of a table")
    with pytest.raises(InvalidInputError, match="fuel_pages is damaged"):
        read_table(spark, tmp_path, "fuel_pages")
    with pytest.raises(PySparkException, match="no disk"), rejecting_damaged_input():
        spark.sql("SELECT raise_error('no disk for /fuel_pages.parquet')").collect()


def test_intermediate_results_are_staged_in_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in scratch.staged(spark.range(3)).inputFiles()
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(make_fake_cluster_session())
