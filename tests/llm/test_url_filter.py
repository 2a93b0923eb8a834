from supplyline.llm import url_filter
from supplyline.session import Workspace

PAGES = "page_id long, url string, html string"


def judged(spark, rows, **more):
    return {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(rows, PAGES), Workspace(spark, "urls"), **more).collect()}


def test_longest_rule_wins(spark):
    rows = [(1, "http://A.Example.NET/en/x?q#f", None), (2, "https://a.example.net/de/", ""), (3, "x://b.example.com/de/1", None),
            (4, "http://w.org/fr/", None), (5, None, None), (6, "no scheme", None), (7, "http://badexample.com/de/", None),
            (8, "http://y.net", None), (9, "http://y.net?a=/", None), (10, "a\n://h.org/fr/é\n#", None)]
    out = judged(spark, rows)
    assert [out[i].rule for i in range(1, 11)] == ["example.net/en/", "net/", "example.com/de/", "org/fr/", None, None, None, None, None, "org/fr/"]
    assert [out[i].verdict for i in (1, 2, 3, 4, 5, 6)] == ["allow", "block", "block", "allow", "allow", "allow"]
    assert (out[1].host, out[1].path, out[5].host, out[5].path, out[8].path) == ("a.example.net", "/en/x", "", "", "")


def test_trust_follows_links_and_distrust_runs_against_them(spark):
    link = '<a href="http://{}/p">x</a>'.format
    rows = [(1, "http://good.org/fr/", link("Friend.info")), (2, "http://friend.info/", None),
            (3, "http://spam.info/", link("bad.net") + link("bad.net")), (4, "http://bad.net/", link("victim.info")),
            (5, "http://victim.info/", None)]
    out = judged(spark, rows)
    assert [out[i].verdict for i in (2, 3, 5)] == ["allow", "block", "allow"]
    assert out[2].trust > 0 and out[3].distrust > 0 and out[5].distrust == 0


def test_a_rule_for_one_folder_or_host_does_not_block_its_domain(spark):
    rows = [(10 * h + i, f"http://h{h}.example.com/{'de' if i == 0 else 'en'}/{i}", None) for h in range(8) for i in range(8)]
    rows += [(100 + h, f"http://h{h}.shop.info/", None) for h in range(8)]
    # hosts that link only to a blocked one are blocked, however many they are
    rows += [(200 + h, f"http://spam{h}.info/", '<a href="http://bad.net/">x</a>') for h in range(8)] + [(300, "http://bad.net/", None)]
    rules = (("block", "example.com", "/de/"), ("block", "h0.shop.info", "/"), ("block", "net", "/"))
    out = judged(spark, rows, rules=rules)
    blocked = {i for i, r in out.items() if r.verdict == "block"}
    assert blocked == {10 * h for h in range(8)} | {100} | {200 + h for h in range(8)} | {300}


def test_repeated_rows_and_no_rows(spark):
    df = spark.createDataFrame([(1, "http://y.net/", None)] * 2, PAGES)
    assert url_filter.judge_urls(df, Workspace(spark, "urls")).count() == 2
    assert judged(spark, []) == {}
