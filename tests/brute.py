"""Independent, sequential re-implementations used as expected results in tests."""

from __future__ import annotations

import json
import math
import re

import pandas as pd

FIELDS = ["status", "severity", "notes", "root_cause_id", "corrective_action_id"]
STATUSES = {"open", "in_progress", "resolved", "closed"}
SEVERITIES = {"low", "medium", "high", "critical"}


def _nn(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    return v


def replay_edits(defects: pd.DataFrame, edits: pd.DataFrame):
    """Apply edits one by one in (submitted_at, edit_id) order; returns (snapshot rows, history rows)."""
    rows = {}
    for rec in defects.drop_duplicates("id").to_dict("records"):
        rows[rec["id"]] = {k: _nn(v) for k, v in rec.items()}
    history = []
    for e in edits.sort_values(["submitted_at", "edit_id"]).to_dict("records"):
        d = rows.get(e["defect_id"])
        if d is None or _nn(d["factory_id"]) != _nn(e["factory_id"]):
            continue
        if e["action"] == "delete":
            if d["deleted_at"] is None:
                d["deleted_at"] = e["submitted_at"]
            continue
        if e["action"] != "update" or d["deleted_at"] is not None:
            continue
        try:
            changes = json.loads(e["changes"]) if _nn(e["changes"]) is not None else None
        except ValueError:
            continue
        if not isinstance(changes, dict):
            continue
        if "status" in changes and changes["status"] not in STATUSES:
            continue
        if "severity" in changes and changes["severity"] is not None and changes["severity"] not in SEVERITIES:
            continue
        named = [f for f in FIELDS if f in changes]
        if not named:
            continue
        old = {f: (None if d[f] is None else str(int(d[f])) if f.endswith("_id") else str(d[f])) for f in FIELDS}
        new = {}
        for f in named:
            v = changes[f]
            if f.endswith("_id") and v is not None:
                v = int(v)
            d[f] = v
            new[f] = None if v is None else str(v)
        d["updated_at"] = e["submitted_at"]
        history.append({"edit_id": e["edit_id"], "defect_id": e["defect_id"], "field_names": named,
                        "old_values": old, "new_values": new})
    return list(rows.values()), history


DECIMAL_TEXT = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$")


def _number(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and DECIMAL_TEXT.match(v):
        return float(v)
    return None


def form_fields(forms: pd.DataFrame) -> dict:
    """form_id -> ordered list of field dicts with defaults applied."""
    out = {}
    for f in forms.to_dict("records"):
        try:
            arr = json.loads(f["fields"])
        except (TypeError, ValueError):
            continue
        if not isinstance(arr, list):
            continue
        fields = []
        for pos, e in enumerate(arr):
            e = e if isinstance(e, dict) else {}
            label = e.get("label")
            key = e.get("field_key")
            if key is None and label is not None:
                key = label.lower().replace(" ", "_")
            rules = e.get("validation_rules") or {}
            order = e.get("order_index")
            fields.append({"pos": pos, "order": pos if order is None else order, "key": key,
                           "type": e.get("field_type") or "text", "required": bool(e.get("is_required") or False),
                           "min": rules.get("min"), "max": rules.get("max"),
                           "formula": e.get("calculation_formula")})
        out[f["id"]] = sorted(fields, key=lambda x: (x["order"], x["pos"]))
    return out


def validate_responses(responses: pd.DataFrame, forms: pd.DataFrame) -> dict:
    """response id -> list of errors."""
    live_forms = forms[forms["deleted_at"].isna()]
    fields = form_fields(live_forms)
    info = {(r["id"], _nn(r["factory_id"])): r for r in live_forms.to_dict("records")}
    out = {}
    for r in responses[responses["deleted_at"].isna()].to_dict("records"):
        form = info.get((r["form_id"], _nn(r["factory_id"])))
        if form is None:
            out[r["id"]] = ["form_not_found"]
            continue
        if form["is_active"] is not True:
            out[r["id"]] = ["form_inactive"]
            continue
        data = json.loads(r["data"])
        errs = []
        for f in fields.get(form["id"], []):
            present = f["key"] in data
            v = data.get(f["key"])
            if f["required"] and (not present or v is None or v == ""):
                errs.append(f"required:{f['key']}")
                continue
            if f["type"] == "number" and present and v is not None:
                n = _number(v)
                if n is None:
                    errs.append(f"not_a_number:{f['key']}")
                else:
                    if f["min"] is not None and n < f["min"]:
                        errs.append(f"min:{f['key']}")
                    if f["max"] is not None and n > f["max"]:
                        errs.append(f"max:{f['key']}")
        out[r["id"]] = errs
    return out
