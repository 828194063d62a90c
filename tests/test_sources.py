import os

from clickguard.sources import line_stream, read_list_files
from clickguard.streaming import jobs
from tests.helpers import names


def write_text(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as f:
        f.write(text)


def test_list_files_keep_every_line_whole(spark, scratch):
    write_text(f"{scratch}/lists/a", "one.txt", "bob\r\nbob\n\nalice \n")
    write_text(f"{scratch}/lists", "two.txt", "Carol")
    got = sorted(r.blackName for r in read_list_files(spark, f"{scratch}/lists").collect())
    assert got == ["", "Carol", "alice ", "bob", "bob"]


def test_text_line_stream_feeds_the_file_filter(spark, scratch):
    # Made-up visit lines for the test; the third is deliberately malformed.
    write_text(f"{scratch}/in", "part-1.txt", "1 alice\n2 bob\nbad line here\n3 Bob\n")
    lines = line_stream(spark, "text", f"{scratch}/in")
    q = jobs.filter_visits_by_list(lines, names(spark, ["bob"]), f"{scratch}/out", f"{scratch}/ckpt",
                                   trigger={"availableNow": True})
    q.awaitTermination()
    assert q.exception() is None
    got = sorted((r.id, r.name) for r in spark.read.parquet(f"{scratch}/out").collect())
    assert got == [(1, "alice"), (3, "Bob")]
