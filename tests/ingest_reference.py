"""A plain-Python statement of the load rules, for checking the Spark load.

It reads every item into memory, so it is only for small test tables.
"""

from __future__ import annotations

import json
import math
import re
from decimal import ROUND_HALF_UP, Decimal

INTEGER_TEXT = re.compile(r"^\s*[+-]?[0-9]+\s*$")


def _is_number(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, default=float)


def _score(v):
    if v is None:
        return None, True
    if _is_number(v):
        return float(v), True
    if isinstance(v, str):
        try:
            if "_" in v:
                raise ValueError(v)
            return float(v), True
        except ValueError:
            return None, False
    return None, False


def _timestamp(v):
    if v is None:
        return None, True
    if isinstance(v, bool):
        return None, False
    if isinstance(v, int):
        return v, True
    if isinstance(v, float):
        d = Decimal(v) if not isinstance(v, Decimal) else v
        return int(d.quantize(Decimal(1), rounding=ROUND_HALF_UP)), True
    if isinstance(v, Decimal):
        return int(v.quantize(Decimal(1), rounding=ROUND_HALF_UP)), True
    if isinstance(v, str) and INTEGER_TEXT.match(v):
        return int(v.strip()), True
    return None, False


def check_record(text: str):
    """(reason or None, typed fields) for one record's JSON text."""
    try:
        obj = json.loads(text, parse_float=Decimal)
    except ValueError:
        return "malformed_file", None
    if not isinstance(obj, dict):
        return "not_object", None
    qid = obj.get("question_id")
    if _is_number(qid) or isinstance(qid, Decimal):
        qid = str(int(Decimal(qid).quantize(Decimal(1), rounding=ROUND_HALF_UP)))
    else:
        qid = _text(qid)
    question = _text(obj.get("question"))
    source = _text(obj.get("source"))
    raw_score = obj.get("score")
    score, score_ok = _score(float(raw_score) if isinstance(raw_score, Decimal) else raw_score)
    ts, ts_ok = _timestamp(obj.get("timestamp"))
    if qid is None:
        return "missing_question_id", None
    if question is None:
        return "missing_question", None
    if len(qid) > 50:
        return "question_id_too_long", None
    if source is not None and len(source) > 20:
        return "source_too_long", None
    if not score_ok:
        return "bad_score", None
    if not ts_ok:
        return "bad_timestamp", None
    fields = {
        "question_id": qid,
        "question": question,
        "human_answer": _text(obj.get("human_answer")),
        "llm_answer": _text(obj.get("llm_answer")),
        "source": source,
        "score": score,
        "timestamp": ts,
    }
    return None, fields


def load(items: list[tuple[int, int, str]]) -> dict[tuple[int, int], tuple[str | None, dict | None]]:
    """Reason and fields of every (batch_id, pos), with malformed deliveries refused whole."""
    out = {(b, p): check_record(r) for b, p, r in items}
    bad = {b for (b, _), (reason, _) in out.items() if reason == "malformed_file"}
    for (b, p), (reason, _) in list(out.items()):
        if b in bad:
            out[(b, p)] = ("malformed_file", None)
    return out


def same_text(expected, got) -> bool:
    """Texts are equal; a non-string JSON value may be rendered in any equivalent way."""
    if expected == got:
        return True
    try:
        return json.loads(expected) == json.loads(got)
    except (TypeError, ValueError):
        return False


def same_score(a, b) -> bool:
    if a is None or b is None:
        return a is b
    if math.isnan(a) and math.isnan(b):
        return True
    return abs(a - b) < 1e-12
