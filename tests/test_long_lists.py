"""Lists too long to broadcast: the same visits stay as in a plain set lookup, and few others meet the list.  All names are made up."""

import pytest

from clickguard.operators import long_lists
from tests.helpers import at, names, visits


@pytest.fixture(scope="module")
def people(spark):
    return visits(spark, [(i, f"n{i % 5000}", i) for i in range(10_000)] + [(1, None, 5), (2, "", 6), (3, "N1", 7)])


@pytest.mark.parametrize("max_rows, most_unsure", [(long_lists.MAX_ROWS, 0.05), (1, 1.0)])
def test_filter_never_changes_the_result(spark, people, max_rows, most_unsure):
    listed = [f"n{i}" for i in range(0, 40_000, 4)] + [None, "n0"]
    flt = long_lists.name_filter(names(spark, listed), max_rows=max_rows)
    split = long_lists.split_by_filter(people, flt)
    kept = long_lists.exclude_split(split, names(spark, listed))
    assert kept.columns == people.columns
    want = sorted(r.line_no for r in people.collect() if r.name is None or r.name not in set(listed))
    assert sorted(r.line_no for r in kept.collect()) == want
    unsure = {r.line_no for r in split.where("possible").collect()} & set(want)
    assert len(unsure) <= most_unsure * len(want)
    assert not split.where("possible and name is null").count()


def test_empty_list_keeps_all(spark, people):
    flt = long_lists.name_filter(names(spark, []))
    split = long_lists.split_by_filter(people, flt)
    assert not split.where("possible").count()
    assert long_lists.exclude_split(split, names(spark, [])).count() == people.count()
