from fleetpulse.llm.url_filter import RULES, judge_urls, mine_rules


def test_policy_and_parts(spark):
    cases = {
        "HTTP://A.Example.NET/en/x?q=1": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "https://example.net/de/": ("example.net", "/de/", "net/", "block"),
        "https://badexample.com/de/": ("badexample.com", "/de/", None, "allow"),
        "https://www.example.com/de/1#a": ("www.example.com", "/de/1", "example.com/de/", "block"),
        "https://x.org/fr/?a://b/": ("x.org", "/fr/", "org/fr/", "allow"),
        "http://x.net": ("x.net", "", None, "allow"),
        "http://x.net?/": ("x.net", "", None, "allow"),
        "no scheme/net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "ftp://ÄB.spam.io/win\n/big": ("Äb.spam.io", "/win\n/big", None, "block"),
        "ftp://spam.io/": ("spam.io", "/", None, "allow"),
    }
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate(cases)], "page_id long, url string, rule string")
    rules = spark.createDataFrame([(["spam", "win"], 0.9), (["other"], 0.9)], RULES)
    judged = sorted(judge_urls(pages, rules).collect())
    assert [(x.host, x.path, x.rule, x.verdict) for x in judged] == list(cases.values())


def test_rules_are_mined_from_labels(spark):
    # Invented sites: only "luck" together with "win" is unwanted.
    rows = [(f"http://{a}.{b}.example/{i}", a == "luck" and b == "win") for i in range(40) for a in ("luck", "news") for b in ("win", "info")]
    labelled = spark.createDataFrame([*rows, (None, True), ("http://a.b/", None)], "url string, unwanted boolean")
    assert [x.tokens for x in mine_rules(labelled).collect()] == [["luck", "win"]]
    assert mine_rules(labelled.limit(0)).collect() == []


def test_every_bad_site_gets_a_rule(spark):
    # Invented sites: 600 unwanted ones among many more wanted URLs.
    bad = [(f"http://bad{i}.example.com/en/{n}", True) for i in range(600) for n in range(20)]
    good = [(f"http://good{n % 900}.example.com/en/{n}", False) for n in range(30_000)]
    rules = mine_rules(spark.createDataFrame(bad + good, "url string, unwanted boolean"))
    assert sorted(x.tokens for x in rules.collect()) == sorted([f"bad{i}"] for i in range(600))
    pages = spark.createDataFrame([(i, url) for i, (url, _) in enumerate(bad + good)], "page_id long, url string")
    judged = judge_urls(pages, rules, policy=()).collect()
    assert len(judged) == len(bad + good) and all((x.verdict == "block") == (x.page_id < len(bad)) for x in judged)
