"""Plain-Python statements of what the jobs compute, used to check the Spark results row by row.

They read one record at a time with the standard library and are meant for small inputs only."""

from __future__ import annotations

import json

DATABASE = "shopdb"
KEPT_TYPES = {"insert", "update", "delete", "bootstrap-insert"}
JSON_BLANKS = " \t\n\r"


class _RepeatedKey:
    """Object hook that notes a key repeated inside any object."""

    def __init__(self):
        self.repeated = False

    def __call__(self, pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            self.repeated = True
        return dict(pairs)


def _no_constant(name):
    raise ValueError(f"not JSON: {name}")


def read_json(text):
    """(kind, value): kind 'bad_json', 'not_object', 'duplicate_key' or 'ok' (an object)."""
    if text is None or text.strip(JSON_BLANKS) == "":
        return "bad_json", None
    hook = _RepeatedKey()
    try:
        parsed = json.loads(text, object_pairs_hook=hook, parse_constant=_no_constant)
    except (ValueError, RecursionError):
        return "bad_json", None
    if not isinstance(parsed, dict):
        return "not_object", None
    if hook.repeated:
        return "duplicate_key", None
    return "ok", parsed


def as_text(v):
    """A JSON value as the payload map holds it."""
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, int):
        return str(v)
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return repr(v)


def classify(text, database=DATABASE):
    """(status, reason, fields) of one change record, fields = (table, type, ts, payload)."""
    kind, doc = read_json(text)
    if kind != "ok":
        return "reject", kind, None
    db = doc.get("database")
    if not isinstance(db, str) or db != database:
        return "drop", "other_database", None
    ty = doc.get("type")
    if not isinstance(ty, str) or ty not in KEPT_TYPES:
        return "drop", "other_type", None
    data = doc.get("data")
    if data is not None and not isinstance(data, dict):
        return "reject", "not_object", None
    if not data:
        return "drop", "empty_payload", None
    table = doc.get("table") if isinstance(doc.get("table"), str) else None
    ts = doc.get("ts")
    ts = ts if isinstance(ts, int) and not isinstance(ts, bool) and -2**63 <= ts < 2**63 else None
    return "clean", None, (table, ty, ts, {k: as_text(v) for k, v in data.items()})


def split_words(line):
    """Java String.split(" ") pieces: trailing empty pieces dropped; '' gives ['']."""
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts
