"""SQL fragments (DuckDB dialect) shared by the reference SQL of the queries."""

# Strip characters up to U+0020 from both ends of a text.
def trim_sql(x: str) -> str:
    return f"regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


# Split at a one-character separator and drop trailing empty fields.
def split1_sql(x: str, sep: str) -> str:
    return (f"CASE WHEN {x} = '' THEN [''] WHEN rtrim({x}, '{sep}') = '' THEN []::VARCHAR[] "
            f"ELSE string_split(rtrim({x}, '{sep}'), '{sep}') END")


# Split at a longer separator and drop trailing empty fields.
def split_sql(x: str, sep: str) -> str:
    t = f"string_split({x}, '{sep}')"
    nonempty = f"list_transform({t}, lambda e: e <> '')"
    return (f"CASE WHEN {x} = '' THEN [''] WHEN list_bool_or({nonempty}) "
            f"THEN {t}[1 : len({t}) - list_position(list_reverse({nonempty}), true) + 1] "
            f"ELSE []::VARCHAR[] END")


# Start of the epoch-aligned bucket of `seconds` that holds instant `ts`.
def bucket_sql(ts: str, seconds: int) -> str:
    us = seconds * 1_000_000
    return f"to_timestamp(0) + to_microseconds((epoch_us({ts}) // {us}) * {us})"


def utc_text_sql(ts: str) -> str:
    return f"strftime(make_timestamp(epoch_us({ts})), '%Y-%m-%d %H:%M:%S')"


# Valid visits of visit_lines: line_no, id, name, timestamp.
VISITS_SQL = f"""
SELECT line_no, TRY_CAST(id_text AS INTEGER) AS id, name, "timestamp"
FROM (
  SELECT line_no, len(f) AS n, {trim_sql('f[1]')} AS id_text, f[2] AS name, "timestamp"
  FROM (SELECT line_no, "timestamp", {split1_sql('value', ' ')} AS f FROM visit_lines)
)
WHERE n = 2 AND regexp_full_match(id_text, '[+-]?[0-9]+') AND TRY_CAST(id_text AS INTEGER) IS NOT NULL
"""

# Names the blacklist table blocks.
TABLE_NAMES_SQL = "SELECT black_name FROM blacklist_rows WHERE black_name IS NOT NULL"

_NUM = "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?'"


def _number(x: str) -> str:
    return f"CASE WHEN regexp_full_match({trim_sql(x)}, {_NUM}) THEN TRY_CAST({trim_sql(x)} AS DOUBLE) END"


def _long(x: str) -> str:
    return f"CASE WHEN regexp_full_match({trim_sql(x)}, '[+-]?[0-9]+') THEN TRY_CAST({trim_sql(x)} AS BIGINT) END"


# Product records split into typed fields, valid or not.
PRODUCT_FIELDS_SQL = f"""
SELECT "partition", "offset", "timestamp", v, len(f) AS n, f[1] AS goodID,
       {_number('f[2]')} AS browNum, {_number('f[3]')} AS stayTime,
       {_number('f[4]')} AS isColl, {_number('f[5]')} AS buyNum, {_long('f[6]')} AS ms
FROM (SELECT "partition", "offset", "timestamp", v, {split_sql('v', '::')} AS f
      FROM (SELECT "partition", "offset", "timestamp", decode(value) AS v FROM product_messages))
"""

# Valid product events, scored.
SCORED_SQL = f"""
SELECT "partition", "offset", "timestamp", goodID, browNum, stayTime, isColl, buyNum,
       browNum * 0.8::DOUBLE + stayTime * 0.6::DOUBLE + isColl * 1.0::DOUBLE + buyNum * 1.0::DOUBLE AS rank,
       to_timestamp(0) + to_microseconds(ms * 1000) AS times
FROM ({PRODUCT_FIELDS_SQL})
WHERE v IS NOT NULL AND n = 6 AND browNum IS NOT NULL AND stayTime IS NOT NULL
  AND isColl IS NOT NULL AND buyNum IS NOT NULL AND ms IS NOT NULL
"""

# Words of word_lines: line_no, position, word, timestamp.
WORDS_SQL = f"""
SELECT line_no, unnest(generate_series(1, len(f)))::INTEGER AS position, unnest(f) AS word, "timestamp"
FROM (SELECT line_no, "timestamp", {split1_sql('value', ',')} AS f FROM word_lines)
"""
