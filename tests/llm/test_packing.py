"""Test packed aggregations against equivalent grouping in plain Python."""

from __future__ import annotations

import random
from collections import Counter

from settlebook.llm.packing import packed_counts, group_shared_hashes
from tests.support import assert_same_rows, make_df

ROWS_SCHEMA = "hash long, member long"


def collect_groups(spark, rows, member_bits):
    """Return the members of each complete group and all overflow members (flagged `apart`)."""
    result_rows = group_shared_hashes(
        make_df(spark, rows, ROWS_SCHEMA).repartition(3), len(rows), member_bits
    ).collect()
    complete_groups = [
        [entry % 2**member_bits for entry in row.entries]
        for row in result_rows
        if not row.apart
    ]
    overflow_members = [
        entry % 2**member_bits
        for row in result_rows
        if row.apart
        for entry in row.entries
    ]
    return sorted(complete_groups), sorted(overflow_members)


def test_groups_of_any_size_are_complete_or_overflow_entirely(spark):
    rng = random.Random(1)
    sizes = [
        *[1] * 200,
        *range(2, 20),
        511,
        512,
        513,
        1023,
        1024,
        1025,
        1026,
        2048,
        2049,
        3100,
    ]
    groups = {
        rng.getrandbits(64) - 2**63: sorted(rng.choices(range(5000), k=n))
        for n in sizes
    }
    rows = [(key, member) for key, members in groups.items() for member in members]
    complete_groups = [
        members for members in groups.values() if 1 < len(members) <= 1024
    ]
    overflow_members = [
        member
        for members in groups.values()
        if len(members) > 1024
        for member in members
    ]
    actual = collect_groups(spark, [*rows, (None, 0), (None, 7), (None, 7)], 35)
    assert actual == (sorted(complete_groups), sorted([*overflow_members, 0, 7, 7]))


def test_wide_member_ids_merge_but_never_split_groups(spark):
    rng = random.Random(2)
    hashes = [rng.getrandbits(64) - 2**63 for _ in range(300)]
    complete_groups, overflow_members = collect_groups(
        spark, [(hashes[n // 2], 2**60 + n) for n in range(600)], 61
    )
    group_by_member = {
        member: i
        for i, members in enumerate([*complete_groups, overflow_members])
        for member in members
    }
    assert len(group_by_member) == 600 and len(complete_groups) < 300
    assert all(
        group_by_member[member] == group_by_member[member ^ 1]
        for member in group_by_member
    )


def test_packed_counts(spark):
    values = random.Random(3).choices(range(-300, 300), k=2000)
    input_df = make_df(spark, zip(values), "value long").repartition(3)
    assert_same_rows(
        packed_counts(input_df, "value", len(values)), list(Counter(values).items())
    )
