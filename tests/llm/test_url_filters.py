"""Page verdicts against rules and PageRanks worked out in plain Python."""

from __future__ import annotations

import random
import re

from fleetshift.llm.url_filters import DAMPING, STEPS, judge_urls, page_links, url_rules

RULES = [("block", "bad.test/"), ("allow", "good.test/"), ("block", "good.test/ads/"), ("allow", "kind.bad.test/a")]


def parts(url: str | None) -> tuple[str, str]:
    if url is None or "://" not in url:
        return "", ""
    host, path = re.match("([^/?#]*)([^?#]*)", url.split("://", 1)[1], re.S).groups()
    return re.sub("[A-Z]", lambda m: m[0].lower(), host), path


def rule_for(host: str, path: str) -> tuple[str | None, str | None]:
    fits = [(len(r), v, r) for v, r in RULES
            if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith("/" + r.split("/", 1)[1])]
    return max(fits)[1:] if fits else (None, None)


def plain_ranks(edges: dict, seeds: dict) -> dict:
    total = sum(seeds.values())
    start = {h: w / total for h, w in seeds.items() if w}
    out = {}
    for (a, _), n in edges.items():
        out[a] = out.get(a, 0) + n
    ranks = start
    for _ in range(STEPS):
        new = {h: (1 - DAMPING) * w for h, w in start.items()}
        for (a, b), n in edges.items():
            new[b] = new.get(b, 0) + DAMPING * ranks.get(a, 0) * n / out[a]
        ranks = new
    return ranks


def test_verdicts_follow_rules_and_ranks(spark):
    """Pages and links are made up for the test."""
    rng = random.Random(4)
    hosts = ["bad.test", "x.bad.test", "kind.bad.test", "good.test", "WWW.Good.test", *(f"h{i}.test" for i in range(12)), "alone.test"]
    urls = [f"http://{h}{p}" for h in hosts for p in ("", "/", "/ads/1", "/a?x=/b", "/a#/ads/", "?q")]
    urls += [None, "", "no-scheme.test/a", "ftp://h1.test/a://b", "http:///path", "http://h2.test\n/x"]
    linked = [h for h in hosts if h != "alone.test"]
    pages, edges = [], {}
    for i, url in enumerate(urls * 2):
        to = rng.sample(linked, 3) if "alone" not in (url or "") else []
        html = "<p>" + " ".join(f'<A class=x HREF="https://{t}/z">t</a>' for t in to) + '<a href="/own">o</a>'
        pages.append((i, url, html if i % 9 else None, "x"))
        source = parts(url)[0]
        for t in map(str.lower, to if i % 9 else []):
            if source and t != source:
                edges[source, t] = edges.get((source, t), 0) + 1
    table = spark.createDataFrame(pages, "page_id long, url string, html string, host string")
    found = {r.page_id: r for r in judge_urls(table, url_rules(spark, RULES)).collect()}
    assert len(found) == len(pages)

    ruled = [(*parts(url), *rule_for(*parts(url))) for _, url, _, _ in pages]
    ranks = {}
    for kind, verdict, ways in (("trust", "allow", edges), ("distrust", "block", {(b, a): n for (a, b), n in edges.items()})):
        by_host = {}
        for host, _, v, _ in ruled:
            if host:
                by_host.setdefault(host, []).append(v == verdict)
        ranks[kind] = plain_ranks(ways, {h: sum(v) / len(v) for h, v in by_host.items()})
    verdicts = set()
    for (i, _, _, _), (host, path, verdict, rule) in zip(pages, ruled):
        trust, distrust = (ranks[k].get(host, 0) for k in ("trust", "distrust"))
        row = found[i]
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert abs(row.trust - trust) < 1e-9 and abs(row.distrust - distrust) < 1e-9
        assert row.verdict == (verdict or ("block" if distrust > trust + 1e-11 else "allow"))
        verdicts.add((rule is None, row.verdict))
    assert len(verdicts) == 4
    assert found[urls.index("http://alone.test/")].verdict == "allow"


def test_no_pages_and_no_links(spark):
    pages = spark.createDataFrame([(1, "http://a.test/x", None)], "page_id long, url string, html string")
    rules = url_rules(spark, RULES)
    assert [tuple(r)[:5] for r in judge_urls(pages, rules).collect()] == [(1, "a.test", "/x", None, "allow")]
    assert judge_urls(pages.limit(0), rules).collect() == []


def test_links_are_read_from_html(spark):
    html = "<a href='//cdn.test/a'>x</a><a  id=1 href=HTTP://B.test>y</a><a href=\"/local\">z</a><link href=\"http://no.test\">"
    pages = spark.createDataFrame([("http://a.test/", html), ("http://b.test/", None)], "url string, html string")
    assert sorted(r.link for r in page_links(pages).collect()) == ["HTTP://B.test", "http://cdn.test/a"]
