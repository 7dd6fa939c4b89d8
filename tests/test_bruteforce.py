"""Jobs without reference SQL, checked against plain-Python versions over
the same tables."""

import os
import re
from html.parser import HTMLParser

import pyarrow.parquet as pq
from reviewkit.plans import  reports
from reviewkit.plans.feeds import feed_reviews
from reviewkit.plans.history import brand_reviews


def test_approx_distinct_reviewers_within_bound(spark, sf001):
    got = {(r.source, r.business_id, r.year): (r.reviews, r.reviewers)
           for r in reports.approx_distinct_reviewers(spark, sf001).collect()}
    rows = brand_reviews(spark, sf001).unionByName(feed_reviews(spark, sf001)).filter("year IS NOT NULL").collect()
    exact = {}
    for r in rows:
        n, users = exact.get((r.source, r.business_id, r.year), (0, set()))
        if r.user_id is not None:
            users.add(r.user_id)
        exact[(r.source, r.business_id, r.year)] = (n + 1, users)
    assert set(got) == set(exact)
    close = sum(abs(got[k][1] - len(u)) <= 0.05 * len(u) for k, (_, u) in exact.items())
    assert all(got[k][0] == n for k, (n, _) in exact.items())
    assert close >= 0.95 * len(exact)


def test_length_quantiles_rank_bound(spark, sf001):
    ws = re.compile("[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0  -     　]+")
    rows = brand_reviews(spark, sf001).filter("text IS NOT NULL").collect()
    out = {r.source: r for r in reports.approx_text_length_quantiles(spark, sf001).collect()}
    for source in ("G", "Y"):
        ns = sorted(len([t for t in ws.split(r.text) if t]) for r in rows if r.source == source)
        r = out[source]
        assert (r.rows, r.max_tokens) == (len(ns), max(ns))
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(n < v for n in ns)
            hi = sum(n <= v for n in ns)
            target = q * len(ns)
            assert lo - 0.01 * len(ns) - 1 <= target <= hi + 0.01 * len(ns) + 1


class Blocks(HTMLParser):
    """Review blocks read with Python's HTML parser."""

    def __init__(self):
        super().__init__(convert_charrefs=False)
        self.business, self.blocks, self.cur, self.mode = None, [], None, None

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        cls = (a.get("class") or "").split()
        if tag == "meta" and a.get("name") == "business-id":
            self.business = a.get("content")
        if tag == "li" and "review" in cls:
            self.cur = {"user": None, "date": None, "stars": None, "text": None}
            self.blocks.append(self.cur)
            self.mode = None
            return
        if self.cur is None:
            return
        if tag == "a" and "userid=" in (a.get("href") or "") and self.cur["user"] is None:
            self.cur["user"] = a["href"].split("userid=", 1)[1]
        if tag == "span" and "review-date" in cls:
            self.mode, self.cur["date"] = "date", ""
        m = re.match(r"(\d+(?:\.\d+)?) star rating$", a.get("aria-label") or "")
        if m and self.cur["stars"] is None:
            self.cur["stars"] = float(m.group(1))
        if tag == "p" and "comment" in cls and self.cur["text"] is None:
            self.mode, self.cur["text"] = "text", ""

    def handle_endtag(self, tag):
        if (tag == "span" and self.mode == "date") or (tag == "p" and self.mode == "text"):
            self.mode = None
        if tag == "ul":
            self.cur, self.mode = None, None

    def _add(self, s):
        if self.cur is not None and self.mode:
            self.cur[self.mode] += s

    def handle_data(self, data):
        self._add(data)

    def handle_entityref(self, name):
        self._add({"amp": "&", "lt": "<", "gt": ">", "quot": '"'}.get(name, f"&{name};"))

    def handle_charref(self, name):
        self._add("'" if name == "39" else f"&#{name};")
