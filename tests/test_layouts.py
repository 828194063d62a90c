"""Table layouts, long payloads and output that earlier results depend on; the rows are made up for the tests."""

from pathlib import Path

from pyspark.sql import functions as F

from clickguard.functions.time import utc_text
from clickguard.operators import parsing
from clickguard.plans import streams
from clickguard.sources import table_stream
from clickguard.streaming import jobs
from tests.conftest import data_folder


def split_copy(spark, scratch, *tables):
    for name in tables:
        spark.read.parquet(f"{data_folder('0.001')}/{name}.parquet").repartition(8).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_streams_do_not_depend_on_the_number_of_files(spark, scratch):
    many = split_copy(spark, scratch, "visit_lines", "blacklist_rows")
    one = {tuple(r) for r in streams.offenders_append_stream(spark, data_folder("0.001")).collect()}
    assert one and one == {tuple(r) for r in streams.offenders_append_stream(spark, many).collect()}
    kept = streams.visit_filter_table_stream(spark, many)
    assert kept.count() == streams.visit_filter_table_stream(spark, data_folder("0.001")).count() > 0


def test_long_payload_is_dropped_not_fatal(spark):
    rows = [(bytearray(b"x" * 1_000_000),), (bytearray(b"a::1::2.5::0::1::1528372800000"),)]
    parsed = parsing.parse_product_events(spark.createDataFrame(rows, "value binary"), keep=())
    assert [r.goodID for r in parsed.collect()] == ["a"]


def test_utc_text_in_a_daylight_saving_gap(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        at = spark.range(1).select(utc_text(F.timestamp_seconds(F.lit(1741487400))).alias("t")).first().t
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert at == "2025-03-09 02:30:00"


def test_relay_prints_every_payload(spark, scratch, console):
    rows = [(0, i, bytearray(b"payload-%d" % i)) for i in range(50)]
    spark.createDataFrame(rows, "partition int, offset long, value binary").write.parquet(f"{scratch}/topic.parquet")
    streams.finish(*jobs.relay_products(table_stream(spark, scratch, "topic"), f"{scratch}/ckpt", path=f"{scratch}/out",
                                        trigger=streams.TO_END))
    printed = console(lambda text: text.count("payload-") >= 50)
    assert all(f"payload-{i}\n" in printed for i in range(50))


def test_tracked_states_are_published(spark, scratch):
    split_copy(spark, scratch, "product_messages")
    query = jobs.publish_tracked_attention(table_stream(spark, scratch, "product_messages"), f"{scratch}/c", path=f"{scratch}/out",
                                           trigger={"processingTime": "250 milliseconds"})
    streams.drain(query)
    sent = spark.read.parquet(f"{scratch}/out")
    assert sent.count() > 0 and sent.where(~F.col("value").contains('"avg"')).count() == 0
