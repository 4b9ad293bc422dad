"""Plain-Python models of the feed rules, used to check the Spark jobs on small input.

They walk each feed message by message, exactly as the rules are stated, with no
attempt at speed.
"""

from __future__ import annotations

import json
import re


def _is_json_object(text):
    if text is None or not re.match(r"^[ \t\n\r]*\{", text):
        return None
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def _string(x):
    return x if isinstance(x, str) else None


def _integer(x):
    return x if isinstance(x, int) and not isinstance(x, bool) and -(2**31) <= x < 2**31 else None


def _number(x):
    if isinstance(x, bool):
        return None
    return float(x) if isinstance(x, (int, float)) else None


def _get(obj, *path):
    for p in path:
        if not isinstance(obj, dict) or p not in obj:
            return None
        obj = obj[p]
    return obj


def distinct_positions(rows):
    """rows: iterable of (feed_id, seq, ts, value); one per (feed_id, seq)."""
    seen = {}
    for r in rows:
        seen.setdefault((r[0], r[1]), r)
    return [seen[k] for k in sorted(seen)]


def kind(obj):
    if obj is None:
        return None
    if "id" in obj:
        return "header"
    if "fen" in obj and "lm" in obj:
        return "move"
    return None


def enrich(rows, now=None):
    """raw_data rows as dicts, from envelope tuples (feed_id, seq, ts, value)."""
    out = []
    state = {}
    for feed_id, seq, ts, value in distinct_positions(rows):
        obj = _is_json_object(value)
        k = kind(obj)
        if k is None:
            continue
        ctx, next_color = state.get(feed_id, (None, None))
        stamp = ts if ts is not None else now
        if k == "header":
            players = obj.get("players")
            ctx = {
                "game_id": _string(obj.get("id")),
                "white": (_string(_get(players, "white", "user", "name")), _integer(_get(players, "white", "rating"))),
                "black": (_string(_get(players, "black", "user", "name")), _integer(_get(players, "black", "rating"))),
            }
            next_color = "white"
            status = obj.get("status")
            out.append(dict(
                feed_id=feed_id, seq=seq, timestamp=stamp, game_id=ctx["game_id"], player=None, rating=None,
                last_move=None, color=None, wc=_number(obj.get("wc")), bc=_number(obj.get("bc")),
                status=_string(status.get("name")) if isinstance(status, dict) else None,
                winner=_string(obj.get("winner")),
            ))
        else:
            color = next_color if next_color else "black"
            name, rating = (ctx[color] if ctx else (None, None))
            next_color = "black" if color == "white" else "white"
            out.append(dict(
                feed_id=feed_id, seq=seq, timestamp=stamp, game_id=ctx["game_id"] if ctx else None,
                player=name, rating=rating, last_move=_string(obj.get("lm")), color=color,
                wc=_number(obj.get("wc")), bc=_number(obj.get("bc")), status=None, winner=None,
            ))
        state[feed_id] = (ctx, next_color)
    return out
