import datetime as dt
import json

from shopfloor.operators.forms import calculate_fields, evaluate_formula, form_definitions
from shopfloor.sources.schemas import FORM_RESPONSES, FORMS

# Form definitions and responses below are made up for the test.
FIELDS = json.dumps([
    {"label": "Quantity Produced", "field_key": "qp", "field_type": "number"},
    {"label": "Quantity Defective", "field_key": "qd", "field_type": "number", "order_index": 1},
    {"label": "Rate", "field_key": "rate", "field_type": "calculated", "calculation_formula": "qd / qp * 100",
     "order_index": 2},
    {"label": "Double Rate", "field_key": "rate2", "field_type": "calculated", "calculation_formula": "rate * 2",
     "order_index": 3},
    {"label": "Bad", "field_key": "bad", "field_type": "calculated", "calculation_formula": "abs(qd)",
     "order_index": 4},
    {"label": "Empty", "field_key": "none", "field_type": "calculated", "calculation_formula": ""},
])
NOW = dt.datetime(2024, 3, 1)


def _frames(spark, active=True):
    forms = spark.createDataFrame([(1, 7, "Check", None, active, None, FIELDS, NOW, None)], FORMS)
    rows = [
        (10, 7, 1, 1, NOW, json.dumps({"qp": 1200, "qd": 8}), None),
        (11, 7, 1, 1, NOW, json.dumps({"qp": 0, "qd": 8}), None),
        (12, 7, 1, 1, NOW, json.dumps({"qp": "1200", "qd": 8}), None),
        (13, 7, 1, 1, NOW, json.dumps({"qp": 5, "qd": 0}), None),
        (14, 8, 1, 1, NOW, json.dumps({"qp": 5, "qd": 1}), None),
        (15, 7, 1, 1, NOW, json.dumps({"qp": 5, "qd": 1}), NOW),
    ]
    return forms, spark.createDataFrame(rows, FORM_RESPONSES)


def test_worked_example_and_failures(spark):
    forms, responses = _frames(spark)
    got = {(r.response_id, r.field_key): (r.computed, r.value) for r in calculate_fields(responses, forms).collect()}
    assert got[(10, "rate")] == (True, 0.6667)
    assert got[(10, "rate2")] == (True, 1.3334)
    assert got[(10, "bad")] == (False, None)
    assert got[(11, "rate")] == (False, None)
    assert got[(11, "rate2")] == (False, None)
    assert got[(12, "rate")] == (False, None)
    assert got[(13, "rate")] == (True, 0.0)
    assert not any(k[0] in (14, 15) for k in got)
    assert not any(k[1] == "none" for k in got)


def test_inactive_form_has_no_rows(spark):
    forms, responses = _frames(spark, active=False)
    assert calculate_fields(responses, forms).count() == 0


def test_evaluator_rejects_anything_but_arithmetic():
    assert evaluate_formula("(a + b) * 2 - -c / 4", {"a": 1, "b": 2, "c": 8}) == 8.0
    for bad in ["a ** 2", "a // 2", "__import__('os')", "abs(a)", "a if a else b", "[a]", "True + a", "a +"]:
        assert evaluate_formula(bad, {"a": 1, "b": 2}) is None
    assert evaluate_formula("a / b", {"a": 1, "b": 0}) is None
    assert evaluate_formula("a + 1", {"a": True}) is None


def test_definitions_sorted_with_defaults(spark):
    forms, _ = _frames(spark)
    row = form_definitions(forms).collect()[0]
    assert row.module == "inspection" and row.version == 1
    assert [f.field_key for f in row.fields] == ["qp", "qd", "rate", "rate2", "bad", "none"]
    assert row.fields[0].field_type == "number" and row.fields[0].is_required is False
