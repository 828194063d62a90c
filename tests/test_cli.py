from clickguard.__main__ import available


def test_cli_lists_the_named_queries():
    names = available()
    for expected in ("offenders", "parse_visits", "attention_sliding", "ban_feedback_daily", "word_count_job",
                     "visit_line_health", "product_record_health"):
        assert expected in names
    assert all(callable(fn) for fn in names.values())
