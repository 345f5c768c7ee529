"""Tests for Hilbert curve indexing and sharding."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from ledgermill.llm.sharding import (
    assign_shards,
    hilbert_index,
    find_shards_in_ranges,
    write_shards,
)
from tests.llm.support import table, with_conflicting_columns


@pytest.mark.parametrize("axes, bits", [(1, 4), (2, 1), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes)))
    index = hilbert_index(cells.T, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[index.argsort()], axis=0)).sum(axis=1) == 1).all()


def assert_balanced_contiguous_shards(rows, n_shards):
    sizes = Counter(row.shard for row in rows)
    assert set(sizes) <= set(range(n_shards))
    assert max(sizes.values()) - min(sizes[shard] for shard in range(n_shards)) <= 1
    rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    assert [row.slot for row in rows] == [
        slot for shard in sorted(sizes) for slot in range(sizes[shard])
    ]
    assert [row.curve_index for row in rows] == sorted(row.curve_index for row in rows)


def test_filter_on_either_dimension_prunes_most_shards(spark, tmp_path):
    grid = [
        (n, f"site{x:02}", 2.0**y)
        for n, (x, y) in enumerate(product(range(32), repeat=2))
    ]
    docs_df = table(spark, "doc_id bigint, site string, size double", grid)
    output_dir = str(tmp_path / "out")
    rows = write_shards(docs_df, output_dir, ["site", "size"], 16).collect()
    assert_balanced_contiguous_shards(rows, 16)
    assert sorted((row.doc_id, row.site, row.size) for row in rows) == grid
    site_shards = find_shards_in_ranges(spark, output_dir, site=("site09", "site12"))
    assert site_shards == sorted(
        {row.shard for row in rows if "site09" <= row.site <= "site12"}
    )
    assert (
        len(site_shards)
        == len(find_shards_in_ranges(spark, output_dir, size=(1, 100)))
        == 4
    )
    assert (
        len(
            find_shards_in_ranges(
                spark, output_dir, site=("site09", "site12"), size=(1, 100)
            )
        )
        == 1
    )


def test_handles_skew_nulls_duplicates_and_conflicting_columns(spark):
    rng = random.Random(1)
    rows = [(n, "hot", 1, "") for n in range(300)]
    rows += [
        (n, rng.choice(["a", "", None]), rng.choice([None, n]), None)
        for n in range(300, 500)
    ]
    rows += [(None, None, None, "x" * 2_000_000), *[(7, "hot", 1, "")] * 40]
    docs_df = table(spark, "doc_id bigint, source string, n bigint, text string", rows)
    conflicting_df = with_conflicting_columns(docs_df, "run", "rank", "shard")
    result_rows = assign_shards(conflicting_df, ["source", "n"], 7).collect()
    assert_balanced_contiguous_shards(result_rows, 7)
    assert Counter(tuple(row)[:6] for row in result_rows) == Counter(
        (*row, "mine", "mine") for row in rows
    )
    repartitioned_rows = assign_shards(
        docs_df.repartition(5), ["source", "n"], 7, size="n"
    ).collect()
    assert {(r.doc_id, r.shard, r.slot) for r in repartitioned_rows} == {
        (r.doc_id, r.shard, r.slot) for r in result_rows
    }


def test_handles_fewer_rows_than_shards(spark, tmp_path):
    docs_df = table(spark, "doc_id bigint, lang string", [(1, None), (2, None)])
    assert_balanced_contiguous_shards(
        assign_shards(docs_df, ["lang"], 16).collect(), 16
    )
    assert (
        write_shards(docs_df.limit(0), str(tmp_path / "out"), ["lang"], 16).collect()
        == []
    )
    with pytest.raises(ValueError):
        assign_shards(docs_df, [], 16)
