"""URL parts, rules and the learned verdicts."""

from __future__ import annotations

from chainsmith.llm.url_filter import deciding_rule, host_of, judge_urls, labelled_urls, path_of, train_url_model

URLS = {
    "HTTPS://WWW.Example.ORG/es/A?x=/en": ("www.example.org", "/es/A", "example.org/es/", "block"),
    "http://example.org/en/19#top": ("example.org", "/en/19", "example.org/en/1", "block"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://org": ("org", "", None, None),
    "http://a.com/fr/x": ("a.com", "/fr/x", "com/fr/", "allow"),
    "http://a.com/fr": ("a.com", "/fr", None, None),
    "http://a.com?u=http://b.org/": ("a.com", "", None, None),
    "x://a\nb.org/\n": ("a\nb.org", "/\n", "org/", "allow"),
    "://É.ORG/": ("É.org", "/", "org/", "allow"),
    "no scheme/org/": ("", "", None, None),
    "http://" + "a" * 50_000 + ".org/": ("a" * 50_000 + ".org", "/", "org/", "allow"),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def test_rules_decide_before_the_model(spark):
    model = train_url_model(labelled_urls(spark))
    rows = [(i, u, "clash") for i, u in enumerate(URLS)] + [(0, next(iter(URLS)), "clash")]
    judged = judge_urls(spark.createDataFrame(rows, "page_id long, url string, verdict string"), model).collect()
    assert len(judged) == len(rows)
    for r in judged:
        host, path, rule, verdict = URLS[r.url]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if rule else r.verdict in ("allow", "block")


def test_sites_left_out_of_training_are_told_apart(spark):
    # Invented sites that the built-in table doesn't have.
    unseen = {"http://casino-spins.example.net/en/7": "block", "https://cheap-viagra-pills.example.com/": "block",
              "https://www.public-library.example.net/en/7": "allow", "https://school-museum.example.com/en/5": "allow"}
    model = train_url_model(labelled_urls(spark))
    frame = spark.createDataFrame([(u,) for u in unseen], "url string")
    assert {r.url: r.verdict for r in judge_urls(frame, model, rules=[("allow", "none/")]).collect()} == unseen


def test_longest_rule_wins_and_empty_table(spark):
    frame = spark.createDataFrame([("http://x.a.b/c/d",)], "url string").select(host_of().alias("host"), path_of().alias("path"))
    rule = deciding_rule([("allow", "b/"), ("block", "a.b/c"), ("allow", "x.a.b/")])
    assert frame.select(rule.alias("r")).first().r.rule == "x.a.b/"
    assert judge_urls(spark.createDataFrame([], "url string"), train_url_model(labelled_urls(spark))).count() == 0
