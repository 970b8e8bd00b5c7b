"""A plain-Python statement of how record messages are parsed, for tests."""

from __future__ import annotations

import json
import math

FIELDS = ("title", "image", "year", "rating", "vote_count", "plot")
_WS = " \t\r\n"


def parse(value: bytes | None):
    """Return (fields dict, corrupt, reason, keys) for one payload."""
    empty = dict.fromkeys(FIELDS)
    if value is None or len(value) == 0:
        return empty, True, "empty", None
    text = bytes(value).decode("utf-8", "replace")
    start = len(text) - len(text.lstrip(_WS))
    try:
        obj, _ = json.JSONDecoder().raw_decode(text, start)
    except ValueError:
        return empty, True, "bad_json", None
    if not isinstance(obj, dict):
        return empty, True, "not_object", None
    out, corrupt = {}, False
    for f in FIELDS:
        v = obj.get(f)
        if v is None:
            out[f] = None
        elif f in ("title", "image", "plot"):
            out[f] = v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))
        elif f in ("year", "vote_count"):
            ok = type(v) is int and -(2**31) <= v < 2**31
            out[f] = v if ok else None
            corrupt |= not ok
        else:
            ok = type(v) in (int, float)
            out[f] = float(v) if ok else None
            corrupt |= not ok
    # Object keys in payload order, duplicates kept (json keeps the last value).
    keys = [k for k, _ in json.JSONDecoder(object_pairs_hook=lambda p: p).raw_decode(text, start)[0]]
    return out, corrupt, ("bad_field" if corrupt else None), keys


def stream_valid(f: dict, last_year: int = 2025) -> bool:
    title = "Unknown" if f["title"] is None else f["title"]
    rating = 0.0 if f["rating"] is None or math.isnan(f["rating"]) else f["rating"]
    return (
        title != ""
        and f["year"] is not None and 1900 <= f["year"] <= last_year
        and 1.0 <= rating <= 10.0
        and f["vote_count"] is not None and f["vote_count"] >= 0
        and f["plot"] not in (None, "")
        and f["image"] not in (None, "")
    )
