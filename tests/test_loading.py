"""Tests that load jobs match a pure-Python reference loader and ingest each file exactly once."""

import os
from collections import Counter, defaultdict
from itertools import count, groupby

import pytest
from rankcast.queries import loading
from rankcast.schemas import CUTOFF_VALUE_COLUMNS, SNAPSHOT_FILES
from rankcast.sources import file_tasks
from rankcast.sources.file_tree import read_ranges, write_files
from tests.brute_force import (
    read_accepted_records,
    read_file_records,
    read_snapshot_texts,
    parse_csv_text,
    read_table_rows,
)
from tests.compare import assert_same_rows, to_sorted_tuples


def stored_rows(data_dir: str) -> list[tuple]:
    return sorted(tuple(row.values()) for row in read_table_rows(data_dir, "cutoffs"))


def read_old_and_new_ranks(data_dir: str) -> list[dict]:
    old_rows = [row[1:] for row in stored_rows(data_dir)]
    new_rows = [record.values for record in read_accepted_records(data_dir)]
    return [
        {(*row[:5], *row[7:]): row[5:7] for row in rows}
        for rows in (old_rows, new_rows)
    ]


def test_ingest_assigns_unique_ordered_ids_to_accepted_rows(spark, data_dir):
    rows = loading.snapshot_ingest(spark, data_dir).orderBy("id").collect()
    expected = [
        (r.source, r.number, *r.values) for r in read_accepted_records(data_dir)
    ]
    assert [(*row[:2], *row[3:]) for row in rows] == expected
    assert rows[0].id > 0 and len({row.id for row in rows}) == len(rows)


def test_ingest_reports_rejected_records(spark, data_dir):
    rejected = [r for r in read_file_records(data_dir) if r.fault]
    expected = [
        (r.source, r.number, r.fault[0], len(r.fields), r.fault[1]) for r in rejected
    ]
    assert_same_rows(loading.ingest_rejects(spark, data_dir), expected)


def test_audit_counts_accepted_and_rejected_records_per_file(spark, data_dir):
    counts = Counter(
        ((r.source, *r.period), r.fault is None) for r in read_file_records(data_dir)
    )
    expected = {(*file, counts[file, True], counts[file, False]) for file, _ in counts}
    assert_same_rows(loading.ingest_audit(spark, data_dir), expected)


def test_infers_schema_from_headers(spark, data_dir):
    expected_columns = dict(enumerate(CUTOFF_VALUE_COLUMNS[:7], start=1))
    expected = []
    for text, path, *_ in read_snapshot_texts(data_dir):
        for first_record in parse_csv_text(text.removeprefix("\N{BOM}"))[:1]:
            for position, header in enumerate(first_record, start=1):
                name = header.lower().translate(str.maketrans(" -", "__", "."))
                dtype = "double" if "rank" in name else "string"
                expected.append(
                    (
                        path,
                        position,
                        header,
                        name,
                        dtype,
                        expected_columns.get(position) == name,
                    )
                )
    assert_same_rows(loading.snapshot_header_schema(spark, data_dir), expected)


def test_append_assigns_ids_above_existing_max(spark, messy_dir):
    rows = loading.snapshot_append_load(spark, messy_dir).collect()
    stored = stored_rows(messy_dir)
    appended = [(None, *r.values) for r in read_accepted_records(messy_dir)]
    assert_same_rows([row[1:] for row in rows], stored + appended)
    assert len({row.id for row in rows}) == len(rows)
    assert all(
        row.id == row.stored_id if row.stored_id else row.id > stored[-1][0]
        for row in rows
    )


def test_replace_rounds_is_idempotent(spark, messy_dir):
    new_records = read_accepted_records(messy_dir)
    retained_rows = [
        row
        for row in stored_rows(messy_dir)
        if row[-2:] not in {r.period for r in new_records}
    ]
    expected = retained_rows + [(None, *r.values) for r in new_records]
    assert_same_rows(loading.snapshot_replace_rounds(spark, messy_dir), expected)


def test_upsert_merges_ranks_and_labels_actions(spark, messy_dir):
    old, new = read_old_and_new_ranks(messy_dir)
    expected = []
    for key, ranks in (old | new).items():
        matched_action = "unchanged" if old.get(key) == new.get(key) else "updated"
        action = (
            "inserted"
            if key not in old
            else "kept" if key not in new else matched_action
        )
        expected.append(
            (*key[:5], *ranks, *key[5:], action, old.get(key, (None, None))[1])
        )
    assert {row[-2] for row in expected} >= {"inserted", "kept", "updated"}
    assert_same_rows(loading.snapshot_upsert(spark, messy_dir), expected)


def test_replace_lists_applies_files_sequentially(spark, data_dir):
    ranks_by_list = defaultdict(dict)
    for key, ranks in read_old_and_new_ranks(data_dir)[0].items():
        ranks_by_list[key[0], *key[5:]][key] = ranks
    for _, records in groupby(read_file_records(data_dir), lambda r: r.source):
        records = [((*r.fields[:5], *r.period), r) for r in records]
        file_keys = {key for key, _ in records}
        valid_rows = [
            ((key[0], *r.period), key, r.values[5:7])
            for key, r in records
            if not r.fault
        ]
        for list_key in {list_key for list_key, *_ in valid_rows}:
            ranks_by_list[list_key] = {
                key: ranks
                for key, ranks in ranks_by_list[list_key].items()
                if key in file_keys
            }
        for list_key, key, ranks in valid_rows:
            ranks_by_list[list_key][key] = ranks
    expected = [
        (*k[:5], *ranks, *k[5:])
        for entries in ranks_by_list.values()
        for k, ranks in entries.items()
    ]
    assert_same_rows(loading.snapshot_replace_lists(spark, data_dir), expected)


def test_revision_diff_reports_added_withdrawn_and_changed_rows(spark, data_dir):
    old, new = read_old_and_new_ranks(data_dir)
    old_lists, new_lists = (
        {(key[0], *key[5:]) for key in ranks_by_key} for ranks_by_key in (old, new)
    )
    expected = [
        (
            *key,
            "added" if key not in old else "withdrawn" if key not in new else "changed",
        )
        + old.get(key, (None, None))
        + new.get(key, (None, None))
        for key in old | new
        if (key[0], *key[5:]) in old_lists & new_lists and old.get(key) != new.get(key)
    ]
    assert_same_rows(loading.snapshot_revision_diff(spark, data_dir), expected)


def test_resumed_ingest_loads_each_file_exactly_once(spark, messy_dir):
    expected = []
    by_file = groupby(
        read_accepted_records(messy_dir), lambda r: (r.source, r.period, r.saved_at)
    )
    for (path, period, saved_at), records in by_file:
        cutoffs = [r.values[6] for r in records]
        in_first_run = saved_at < loading.FIRST_RUN_AT
        expected.append(
            (path, *period, in_first_run, len(cutoffs), sum(filter(None, cutoffs)))
        )
    assert_same_rows(loading.snapshot_ingest_resume(spark, messy_dir), expected)


def test_write_files_limits_batch_size(spark, tmp_path, monkeypatch):
    original_save_files = file_tasks.save_files
    original_conf = spark.conf.getAll

    def save_with_size_limit(root, batches):
        for batch in batches:
            if batch.nbytes > 4 * 2**20:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield from original_save_files(root, [batch])

    monkeypatch.setattr(file_tasks, "save_files", save_with_size_limit)
    files_df = spark.range(0, 100, 1, 1).selectExpr(
        "concat(id, '.psv') as path",
        "now() as modified_at",
        "binary(space(100000)) as content",
    )
    write_files(files_df, str(tmp_path / "tree"))
    assert [file.stat().st_size for file in (tmp_path / "tree").iterdir()] == [
        100_000
    ] * 100
    assert spark.conf.getAll == original_conf
