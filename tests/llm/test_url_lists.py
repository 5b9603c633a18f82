from datetime import datetime

from quillspark.llm import url_lists


def day(n):
    return datetime(2024, 1, n)


def test_captures_meet_the_list_as_it_was(spark):
    # made-up list lines and page addresses
    log = spark.createDataFrame([
        ("Bad.example", day(5), True), ("bad.example", day(10), False), ("bad.example/", day(20), True), ("bad.example", day(22), True),
        ("fine.example/ads", day(1), True), ("odd.example", day(3), True), ("odd.example", day(3), False), ("gone.example", day(2), False),
        (None, day(1), True), ("null.example", None, True)], "entry string, logged_at timestamp, listed boolean")
    cases = [("http://bad.example/x", 4, None), ("http://bad.example/x", 5, 5), ("https://WWW.bad.example:80/", 9, 5), ("http://bad.example", 10, None),
             ("http://user@bad.example?q", 25, 20), ("http://notbad.example/", 7, None), ("http://fine.example/ads/1?x", 2, 1),
             ("http://fine.example/adsense", 2, None), ("http://odd.example", 4, None), ("http://gone.example", 4, None), ("no address", 4, None),
             (None, 4, None), ("http://bad.example/x", None, None)]
    pages = [(k, url, n and day(n), "x") for k, (url, n, _) in enumerate(cases)]
    table = spark.createDataFrame([*pages, pages[1]], "page_id long, url string, fetched_at timestamp, entry string")
    rows = url_lists.screened(table, log).collect()
    assert len(rows) == len(cases) + 1
    for r in rows:
        since = cases[r.page_id][2]
        assert (r.barred, r.valid_from) == (since is not None, since and day(since)), r
    assert url_lists.screened(table, log.limit(0)).where("barred").count() == 0
    assert url_lists.screened(table.limit(0), log).count() == 0
