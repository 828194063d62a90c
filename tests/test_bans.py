from collections import Counter, defaultdict

from clickguard.plans.bans import append_new_bans, replay_daily_bans, seed_table
from tests.helpers import T0, visits

DAY = 86_400


def brute_force_daily(rows, listed, window=30, threshold=10):
    """Day by day: drop blocked names, count per (id, name, window), ban, block the name."""
    blocked, banned, out = set(listed), set(), []
    for day in sorted({sec // DAY for _, _, sec in rows}):
        counts = Counter((uid, name, sec // window) for uid, name, sec in rows
                         if sec // DAY == day and name not in blocked)
        found = {(uid, name) for (uid, name, _), n in counts.items() if n >= threshold}
        for pair in sorted(found - banned):
            out.append((pair[0], pair[1], day))
        banned |= found
        blocked |= {name for _, name in found}
    return sorted(out)


def test_daily_replay_matches_brute_force(spark, scratch):
    rows = [(1, "ann", 100 + i) for i in range(10)]                      # day 0: ann banned
    rows += [(9, "ann", DAY + 100 + i) for i in range(12)]               # day 1: namesake blocked
    rows += [(2, "bo", DAY + 200 + i) for i in range(10)]                # day 1: bo banned
    rows += [(3, "cy", 2 * DAY + i) for i in range(10)]                  # day 2: two cy at once
    rows += [(4, "cy", 2 * DAY + 60 + i) for i in range(11)]
    rows += [(5, "dee", 2 * DAY + 25 + i) for i in range(10)]            # split window: no ban
    rows += [(6, "old", 300 + i) for i in range(20)]                     # listed from the start
    table_path = seed_table(spark.createDataFrame([(6, "old"), (7, None)], "black_id int, black_name string"),
                            f"{scratch}/table")
    log = replay_daily_bans(spark, visits(spark, rows), table_path, f"{scratch}/work")
    first_day = T0.date().toordinal()
    got = sorted((r.id, r.name, r.ban_day.toordinal() - first_day) for r in log.collect())
    assert got == brute_force_daily(rows, {"old"})
    assert got == [(1, "ann", 0), (2, "bo", 1), (3, "cy", 2), (4, "cy", 2)]
    table = defaultdict(int)
    for r in spark.read.parquet(table_path).collect():
        table[(r.black_id, r.black_name)] += 1
    assert table[(1, "ann")] == 1 and table[(9, "ann")] == 0


def test_one_round_is_idempotent(spark, scratch):
    rows = [(1, "ann", i) for i in range(10)] + [(2, "bo", i) for i in range(3)]
    table_path = seed_table(spark.createDataFrame([], "black_id int, black_name string"), f"{scratch}/table")
    first = append_new_bans(spark, visits(spark, rows), table_path, f"{scratch}/r1")
    assert [(r.black_id, r.black_name) for r in first.collect()] == [(1, "ann")]
    again = append_new_bans(spark, visits(spark, rows), table_path, f"{scratch}/r2")
    assert again.count() == 0 and spark.read.parquet(table_path).count() == 1
