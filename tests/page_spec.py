"""A plain-Python statement of chart-page extraction, for tests."""

from __future__ import annotations

import json
import math
import re
from html.parser import HTMLParser

PATH = ("props", "pageProps", "pageData", "chartTitles", "edges")
PARENTS = (("node",), ("node", "titleText"), ("node", "primaryImage"), ("node", "releaseYear"),
           ("node", "ratingsSummary"), ("node", "plot"), ("node", "plot", "plotText"))


class _FirstDataScript(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=False)
        self.payload = None
        self._inside = False
        self._buf = []

    def handle_starttag(self, tag, attrs):
        if self.payload is None and tag == "script" and not self._inside:
            if any(k == "id" and v == "__NEXT_DATA__" for k, v in attrs):
                self._inside = True
                self._buf = []

    def handle_data(self, data):
        if self._inside:
            self._buf.append(data)

    def handle_endtag(self, tag):
        if self._inside and tag == "script":
            self.payload = "".join(self._buf)
            self._inside = False


def payload(html: str | None):
    if html is None:
        return None
    p = _FirstDataScript()
    p.feed(html)
    p.close()
    return p.payload


def _reject_constant(_):
    raise ValueError("not JSON")


def _get(obj, path):
    for k in path:
        if not isinstance(obj, dict) or obj.get(k) is None:
            return None
        obj = obj[k]
    return obj


def _text(obj, path):
    v = _get(obj, path[:-1])
    if not isinstance(v, dict):
        return None
    x = v.get(path[-1])
    if x is None:
        return None
    return x if isinstance(x, str) else json.dumps(x, separators=(",", ":"))


def _number(obj, path):
    v = _get(obj, path[:-1])
    x = v.get(path[-1]) if isinstance(v, dict) else None
    if isinstance(x, bool) or x is None:
        return None
    if isinstance(x, (int, float)):
        return float(x)
    if isinstance(x, str):
        # Python's float() also takes "nan" and "infinity".
        return float(x) if re.fullmatch(r"\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*", x) else None
    return None


def extract(html):
    """Return (error, records) for one page; records are rank-ordered tuples."""
    text = payload(html)
    if text is None:
        return "no_payload", []
    try:
        doc = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return "bad_json", []
    node = doc
    for k in PATH[:-1]:
        if not isinstance(node, dict) or not isinstance(node.get(k), dict):
            return "missing_path", []
        node = node[k]
    edges = node.get(PATH[-1]) if isinstance(node, dict) else None
    if not isinstance(edges, list):
        return "missing_path", []
    out = []
    for e in edges:
        if not all(isinstance(_get(e, p), dict) for p in PARENTS):
            return "bad_element", []
        year = _number(e, ("node", "releaseYear", "year"))
        votes = _number(e, ("node", "ratingsSummary", "voteCount"))
        rating = _number(e, ("node", "ratingsSummary", "aggregateRating"))
        if year is None or votes is None or rating is None or math.isnan(year) or math.isnan(votes):
            return "bad_element", []
        out.append((
            _text(e, ("node", "titleText", "text")),
            _text(e, ("node", "primaryImage", "url")),
            int(year),
            rating,
            int(votes),
            _text(e, ("node", "plot", "plotText", "plainText")),
        ))
    return None, out
