import random
import re
from datetime import datetime, timezone

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from clickguard.functions.text import exact_fields, split_fields
from clickguard.operators import parsing

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)


def java_split(text: str, sep: str) -> list[str]:
    """Brute-force model of the split rule: split at each separator, drop trailing empties."""
    if text == "":
        return [""]
    parts = re.split(re.escape(sep), text)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def random_texts(alphabet: str, count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(count)]


@pytest.mark.parametrize("sep, alphabet", [(" ", "ab \t"), (",", "a,b "), ("::", "a:b ")])
def test_split_fields_matches_brute_force(spark, sep, alphabet):
    texts = random_texts(alphabet, 400, seed=len(sep)) + ["", sep, sep * 3, "a" + sep, sep + "a"]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = df.select("v", split_fields("v", sep).alias("f")).collect()
    for row in got:
        assert row.f == java_split(row.v, sep), row.v


@pytest.mark.parametrize("sep, n", [(" ", 2), ("::", 6)])
def test_exact_fields_agrees_with_split_fields(spark, sep, n):
    texts = random_texts("ab:" if sep == "::" else "ab ", 600, seed=7)
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    ok, parts = exact_fields("v", sep, n)
    rows = df.select("v", ok.alias("ok"), F.slice(parts, 1, n).alias("p")).collect()
    for row in rows:
        expected = java_split(row.v, sep)
        assert row.ok == (len(expected) == n), row.v
        if row.ok:
            assert row.p == expected


def visit_lines(spark, values):
    rows = [(i, v, T0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "line_no long, value string, timestamp timestamp")


def test_parse_visits_cases(spark):
    # Made-up lines for the test; the second list is deliberately malformed.
    good = ["1 alice", "5 dave ", "\t9 ivy", "+10 jo", "007 kim"]
    # "1\xa0nbsp" has a no-break space and "\uff17" is a full-width digit: both malformed.
    bad = ["6  erin", " 7 fay", "8 ", "", "x gus", "1.5 hal", "2147483648 lee", "1\xa0nbsp", "3 a b",
           "7\u0085 ned", "\u20097 ann", "\uff17 wide"]
    got = parsing.parse_visits(visit_lines(spark, good + bad)).orderBy("line_no").collect()
    assert [(r.id, r.name) for r in got] == [(1, "alice"), (5, "dave"), (9, "ivy"), (10, "jo"), (7, "kim")]
    assert got[0].timestamp is not None


def test_visit_problems_are_the_rest(spark):
    # Made-up lines for the test, most of them deliberately malformed.
    values = ["1 alice", "6  erin", " 7 fay", "8 ", "", "x gus", "1.5 hal", "2147483648 lee", "-5 neg"]
    lines = visit_lines(spark, values)
    problems = {r.value: r.reason for r in parsing.visit_line_problems(lines).collect()}
    assert problems == {"6  erin": "field_count", " 7 fay": "field_count", "8 ": "field_count",
                        "": "field_count", "x gus": "bad_id", "1.5 hal": "bad_id",
                        "2147483648 lee": "bad_id"}
    assert parsing.parse_visits(lines).count() + len(problems) == len(values)


def test_parse_visits_can_stop_on_bad_line(spark):
    with pytest.raises(PySparkException):
        parsing.parse_visits(visit_lines(spark, ["1 a", "bad"]), on_error="fail").collect()


def test_tokenize_cases(spark):
    lines = spark.createDataFrame([(0, "a,b,,"), (1, "a,,b"), (2, ",a"), (3, ",,"), (4, ""), (5, " A ,é")],
                                  "line_no long, value string")
    got = [(r.line_no, r.position, r.word) for r in parsing.tokenize(lines).orderBy("line_no", "position").collect()]
    assert got == [(0, 1, "a"), (0, 2, "b"), (1, 1, "a"), (1, 2, ""), (1, 3, "b"), (2, 1, ""), (2, 2, "a"),
                   (4, 1, ""), (5, 1, " A "), (5, 2, "é")]


def product_records(spark, values):
    rows = [(0, i, None if v is None else v.encode()) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "partition int, offset long, value binary")


def test_parse_product_events_cases(spark):
    # Made-up payloads for the test; the second list is deliberately malformed.
    good = ["g1::3::10::1::2::1528376520000", "g2:: 5 ::0::0::1::1528376530000", "g1::1::2::0::1::5::",
            "\"q\"::1e1::-2.5::3.0::.5::\t7 ", " g::1.::0::0::0::0::::"]
    bad = ["g1::1::2::0::1", "g1::x::2::0::1::5", "g1::1::2::0::1::5.5", "g1::1::2::0::1::5::x", "",
           None, "g1::inf::2::0::1::5", "g1::1::2::0::1::99999999999999999999", "g::1::2::0::1:::",
           "g::1::2::0::1::5::\n", "g::1::2::0::1::5\u0085", "g::1\u2028::2::0::1::5", "g::0x1p3::2::0::1::5"]
    parsed = parsing.parse_product_events(product_records(spark, good + bad))
    events = parsed.withColumn("ms", F.unix_millis("times")).orderBy("offset").collect()
    assert [e.offset for e in events] == [0, 1, 2, 3, 4]
    first = events[0]
    assert (first.goodID, first.browNum, first.stayTime, first.isColl, first.buyNum) == ("g1", 3.0, 10.0, 1.0, 2.0)
    assert first.ms == 1528376520000
    assert events[3].ms == 7
    assert events[3].goodID == "\"q\"" and events[3].browNum == 10.0 and events[3].stayTime == -2.5
    assert events[4].goodID == " g"


def test_product_problems_reasons(spark):
    # Made-up payloads for the test, most of them deliberately malformed.
    values = ["g1::1::2::0::1::5", "g1::1::2::0::1", "g1::x::2::0::1::5", "g1::1::2::0::1::5.5", "", None,
              "g1::1::2::0::1::5::x"]
    problems = {r.offset: r.reason for r in parsing.product_record_problems(product_records(spark, values)).collect()}
    assert problems == {1: "field_count", 2: "bad_number", 3: "bad_number", 4: "field_count", 5: "null_value",
                        6: "field_count"}
    parsed = parsing.parse_product_events(product_records(spark, values)).count()
    assert parsed + len(problems) == len(values)
