from pyspark.sql import functions as F

from clickguard.operators import blacklist, rates
from tests.helpers import names, table, visits


def small_visits(spark):
    return visits(spark, [(1, "alice", 0), (2, "bob", 1), (3, None, 2), (4, "Bob", 3), (2, "bob", 4)])


def test_exclusion_is_exact_and_keeps_repeats(spark):
    listed = names(spark, ["bob", "bob", "", "alice "])
    kept = blacklist.exclude_blacklisted(small_visits(spark), listed)
    assert sorted((r.id, r.name) for r in kept.collect()) == [(1, "alice"), (3, None), (4, "Bob")]


def test_flag_gives_one_row_per_match(spark):
    listed = names(spark, ["bob", "bob", ""])
    flagged = blacklist.flag_blacklisted(small_visits(spark), listed)
    assert flagged.where(F.col("name") == "bob").count() == 4
    unmatched = flagged.where(F.col("blackName").isNull()).drop("blackName")
    excluded = blacklist.exclude_blacklisted(small_visits(spark), listed)
    assert sorted(unmatched.collect()) == sorted(excluded.collect())


def test_blocked_and_kept_partition_the_visits(spark):
    listed = names(spark, ["bob", "bob", "carol"])
    v = small_visits(spark)
    blocked = blacklist.blocked_visits(v, listed).collect()
    kept = blacklist.exclude_blacklisted(v, listed).collect()
    assert len(blocked) == 2 and len(blocked) + len(kept) == v.count()
    assert not {r.line_no for r in blocked} & {r.line_no for r in kept}


def test_hits_and_namesakes(spark):
    v = visits(spark, [(1, "ann", 0), (1, "ann", 1), (7, "ann", 2), (2, "bo", 3)])
    t = table(spark, [(1, "ann"), (1, "ann"), (5, "cy"), (None, None), (9, None)])
    hits = {r.black_name: (r.visits, r.ids) for r in blacklist.blacklist_hits(v, t).collect()}
    assert hits == {"ann": (3, 2), "cy": (0, 0)}
    namesakes = [(r.id, r.name, r.visits) for r in blacklist.namesake_blocks(v, t).collect()]
    assert namesakes == [(7, "ann", 1)]


def test_offenders_threshold_and_window_edges(spark):
    burst = [(1, "a", 30 + i) for i in range(10)]          # ten in [30, 60): offends
    split = [(2, "b", 25 + i) for i in range(10)]          # 5 + 5 across a boundary: does not
    v = visits(spark, burst + split + [(3, "a", 31)])      # a namesake counts apart
    found = rates.offenders(v).collect()
    assert [(r.id, r.name, r["count"]) for r in found] == [(1, "a", 10)]
    per_minute = rates.offenders(v, window="1 minute").collect()
    assert sorted((r.id, r["count"]) for r in per_minute) == [(1, 10), (2, 10)]


def test_new_bans_skip_existing_pairs(spark):
    offending = visits(spark, [(1, "a", 0), (1, "a", 1), (2, "b", 2), (3, None, 3)])
    t = table(spark, [(1, "a"), (3, None)])
    assert sorted((r.black_id, r.black_name) for r in rates.new_bans(offending, t).collect()) == [(2, "b")]


def test_salted_joins_equal_plain_joins(spark):
    rows = [(1, "hot", i) for i in range(200)] + [(2, "cold", 1), (3, None, 2), (4, "x", 3)]
    v = visits(spark, rows)
    listed = names(spark, ["hot", "hot", "x", ""])
    for fn in (blacklist.exclude_blacklisted, blacklist.blocked_visits, blacklist.flag_blacklisted):
        plain = sorted(fn(v, listed).collect())
        salted = fn(v, listed, salt_buckets=8)
        assert salted.columns == fn(v, listed).columns
        assert sorted(salted.collect()) == plain


def test_ban_then_filter_two_rounds(spark):
    from tests.helpers import at

    day = 86_400
    rows = [(1, "ann", i * 60) for i in range(6)]                 # round 1: ann offends (6 in a day)
    rows += [(2, "bo", i * 60) for i in range(5)]                 # bo stays under the threshold
    rows += [(3, "old", i * 60) for i in range(9)]                # already listed
    rows += [(1, "ann", 2 * day), (9, "ann", 2 * day + 1), (2, "bo", 2 * day + 2), (4, "cy", 2 * day + 3)]
    v = visits(spark, rows)
    kept = rates.ban_then_filter(v, names(spark, ["old"]), F.lit(at(day)), "1 day", 6)
    assert sorted((r.id, r.name) for r in kept.collect()) == [(2, "bo"), (4, "cy")]
