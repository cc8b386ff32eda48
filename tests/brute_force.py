"""Plain-Python versions of the payload rules, used as independent checks.

They read rows with DuckDB and parse XML with the standard library, sharing
no code with the Spark operators.
"""

from __future__ import annotations

import math
import re
import unicodedata
import xml.etree.ElementTree as ET

import duckdb


def rows(folder: str, table: str, columns: str = "*") -> list[tuple]:
    con = duckdb.connect()
    return con.execute(f"select {columns} from '{folder}/{table}.parquet'").fetchall()


def repair(body: str) -> str:
    body = re.sub(r"^\.+", "", body)
    return "".join(ch for ch in body if not unicodedata.category(ch).startswith("C"))


def _int(text):
    if text is None or not re.fullmatch(r" *[+-]?[0-9]+ *", text):
        return None
    return int(text.strip())


def _num(text):
    if text is None:
        return None
    if not re.fullmatch(r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*", text):
        return None
    return float(text) if math.isfinite(float(text)) else None


def parse(body):
    if body is None:
        return None
    try:
        return ET.fromstring(repair(body))
    except ET.ParseError:
        return None


def successful_log(folder):
    return [r for r in rows(folder, "response_log", "raw_id, url, status, body")
            if r[2] == "200"]


def extract_ratings(log):
    out = []
    for raw_id, _url, _status, body in log:
        root = parse(body)
        if root is None:
            continue
        items = root.findall("item")
        rated = [it for it in items if it.get("type") == "boardgame"]
        if any(_int(it.get("id")) is None for it in rated):
            continue
        if any(_num(c.get("rating")) is None for it in rated for c in it.findall("comments/comment")):
            continue
        for ip, it in enumerate(items, 1):
            if it.get("type") != "boardgame":
                continue
            for cp, c in enumerate(it.findall("comments/comment"), 1):
                out.append((raw_id, ip, cp, c.get("username", ""), _int(it.get("id")),
                            _num(c.get("rating")), c.get("value", "")))
    return out


def extract_items(log):
    out = []
    for raw_id, _url, _status, body in log:
        root = parse(body)
        if root is None:
            continue
        items = root.findall("item")
        kept = [(ip, it) for ip, it in enumerate(items, 1)
                if it.get("type", "") not in ("thing", "videogamehardware")]
        if any(_int(it.get("id")) is None or it.find("name") is None for _, it in kept):
            continue
        for ip, it in kept:
            year = it.find("yearpublished")
            total = it.find("comments")
            total = None if total is None else total.get("totalitems")
            image, thumb = it.find("image"), it.find("thumbnail")
            out.append((raw_id, ip, _int(it.get("id")), it.get("type", ""),
                        it.find("name").get("value", ""),
                        "" if year is None else year.get("value", ""),
                        "" if image is None else (image.text or ""),
                        "" if thumb is None else (thumb.text or ""),
                        0 if not total else _int(total)))
    return out


def rejected_ids(log):
    bad = set()
    for raw_id, _url, _status, body in log:
        root = parse(body) if body else None
        if root is None:
            bad.add(raw_id)
            continue
        items = root.findall("item")
        rated = [it for it in items if it.get("type") == "boardgame"]
        kept = [it for it in items if it.get("type", "") not in ("thing", "videogamehardware")]
        if any(_int(it.get("id")) is None for it in rated) or any(
                _num(c.get("rating")) is None for it in rated for c in it.findall("comments/comment")):
            bad.add(raw_id)
        if any(_int(it.get("id")) is None or it.find("name") is None for it in kept):
            bad.add(raw_id)
    return bad


def dense_ids(rating_rows):
    """rating_id and user_id by first appearance over rows sorted by position."""
    ordered = sorted(rating_rows, key=lambda r: (r[0], r[1], r[2]))
    ids, out = {}, []
    for n, (raw_id, ip, cp, user, item, rating, comment) in enumerate(ordered, 1):
        if user not in ids:
            ids[user] = len(ids) + 1
        out.append((n, user, ids[user], item, rating, comment))
    return out, ids


def ratings_from_item_payloads(log):
    out = []
    for raw_id, url, _status, body in log:
        root = parse(body)
        if root is None:
            continue
        items = root.findall("item")
        if any(_num(c.get("rating")) is None for it in items for c in it.findall("comments/comment")):
            continue
        m = re.search(r"[?&]id=([0-9]+)", url)
        supplied = int(m.group(1)) if m else None
        for ip, it in enumerate(items, 1):
            for cp, c in enumerate(it.findall("comments/comment"), 1):
                out.append((raw_id, ip, cp, supplied, c.get("username", ""), _num(c.get("rating"))))
    return out


def crawl_completeness(log):
    elements = []
    for raw_id, _url, _status, body in log:
        root = parse(body)
        if root is None:
            continue
        items = root.findall("item")
        rated = [it for it in items if it.get("type") == "boardgame"]
        if any(_int(it.get("id")) is None for it in rated) or any(
                _num(c.get("rating")) is None for it in rated for c in it.findall("comments/comment")):
            continue
        for it in rated:
            cm = it.find("comments")
            page = None if cm is None else cm.get("page")
            total = None if cm is None else cm.get("totalitems")
            elements.append((raw_id, _int(it.get("id")), page, 0 if not total else _int(total),
                             len(it.findall("comments/comment"))))
    best, totals = {}, {}
    for e in elements:
        totals[e[1]] = max(totals.get(e[1], 0), e[3])
        key = (e[1], e[2])
        if key not in best or e[0] > best[key][0]:
            best[key] = e
    out = {}
    for (item, page), e in best.items():
        total, pages, comments = out.get(item, (0, 0, 0))
        out[item] = (totals[item], pages + (page is not None), comments + e[4])
    return sorted((i, t, p, c, t // 100 + 1) for i, (t, p, c) in out.items())


def outcome_payload_log(folder):
    """Successful outcomes, one per raw_id, in the log's row shape."""
    seen, out = set(), []
    for raw_id, url, code, body in rows(folder, "fetch_outcomes", "raw_id, url, code, body"):
        if code == 200 and body is not None and raw_id not in seen:
            seen.add(raw_id)
            out.append((raw_id, url, "200", body))
    return out


def append_outcome_ratings(folder):
    stored = rows(folder, "item_ratings", "rating_id, username, user_id")
    known = {}
    for _rid, name, uid in stored:
        known[name] = min(uid, known.get(name, uid))
    next_rating = max(r[0] for r in stored) + 1
    next_user = max(r[2] for r in stored) + 1
    out, fresh = [], {}
    for raw_id, ip, cp, name, item, rating, comment in sorted(
            extract_ratings(outcome_payload_log(folder))):
        if name in known:
            uid = known[name]
        else:
            if name not in fresh:
                fresh[name] = next_user
                next_user += 1
            uid = fresh[name]
        out.append((next_rating, name, uid, item, rating, comment))
        next_rating += 1
    return out, fresh


def upsert_catalogue(folder):
    current = {}
    for r in rows(folder, "catalogue"):
        key = (r[6], r[2] is not None, r[2] or "", r[3] is not None, r[3] or "",
               r[4] is not None, r[4] or "", r[5] is not None, r[5] or "", r[1])
        if r[0] not in current or key > current[r[0]][0]:
            current[r[0]] = (key, r)
    merged = {k: v[1] for k, v in current.items()}
    fetched = {raw_id: ts for raw_id, ts in rows(folder, "fetch_outcomes", "raw_id, fetched_at")}
    best = {}
    for item in extract_items(outcome_payload_log(folder)):
        raw_id, ip = item[0], item[1]
        key = (fetched[raw_id], raw_id, ip)
        if item[2] not in best or key > best[item[2]][0]:
            best[item[2]] = (key, item)
    for item_id, (_k, item) in best.items():
        merged[item_id] = (item_id, *item[3:])
    return sorted(tuple(v) for v in merged.values())


def rejected_by_rating_rules(log):
    bad = set()
    for raw_id, _url, _status, body in log:
        root = parse(body) if body else None
        if root is None:
            bad.add(raw_id)
            continue
        rated = [it for it in root.findall("item") if it.get("type") == "boardgame"]
        if any(_int(it.get("id")) is None for it in rated) or any(
                _num(c.get("rating")) is None for it in rated for c in it.findall("comments/comment")):
            bad.add(raw_id)
    return bad


def rejected_by_item_rules(log):
    bad = set()
    for raw_id, _url, _status, body in log:
        root = parse(body) if body else None
        if root is None:
            bad.add(raw_id)
            continue
        kept = [it for it in root.findall("item") if it.get("type", "") not in ("thing", "videogamehardware")]
        if any(_int(it.get("id")) is None or it.find("name") is None for it in kept):
            bad.add(raw_id)
    return bad
