import os

import pandas as pd

from shopfloor.plans import records as p
from tests.brute import replay_edits, validate_responses


def _read(root, name):
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"))


def _clean(v):
    if v is None or v is pd.NaT or (isinstance(v, float) and v != v):
        return None
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    return v


def _check_edits(spark, folder):
    defects, edits = _read(folder, "defect_records"), _read(folder, "defect_edits")
    want_rows, want_hist = replay_edits(defects, edits)
    got = {r["id"]: r.asDict() for r in p.apply_defect_edits_job(spark, folder).collect()}
    assert len(got) == len(want_rows)
    for w in want_rows:
        g = got[w["id"]]
        for col in ["status", "severity", "notes", "root_cause_id", "corrective_action_id", "updated_at", "deleted_at"]:
            assert _clean(g[col]) == _clean(w[col]), (w["id"], col, g[col], w[col])
    hist = {r["edit_id"]: r.asDict() for r in p.defect_edit_history_job(spark, folder).collect()}
    assert set(hist) == {h["edit_id"] for h in want_hist}
    for h in want_hist:
        g = hist[h["edit_id"]]
        assert list(g["field_names"]) == h["field_names"]
        assert dict(g["old_values"]) == h["old_values"]
        assert dict(g["new_values"]) == h["new_values"]


def test_edits_match_sequential_replay(spark, root):
    _check_edits(spark, root)


def test_edits_match_sequential_replay_odd(spark, odd_root):
    _check_edits(spark, odd_root)


def _check_forms(spark, folder):
    want = validate_responses(_read(folder, "form_responses"), _read(folder, "forms"))
    got = {r["response_id"]: list(r["errors"]) for r in p.validate_form_responses_job(spark, folder).collect()}
    assert got == want


def test_form_validation_matches_brute_force(spark, root):
    _check_forms(spark, root)


def test_form_validation_matches_brute_force_odd(spark, odd_root):
    _check_forms(spark, odd_root)
