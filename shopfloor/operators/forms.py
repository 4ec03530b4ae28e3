"""Inspection forms: field definitions from submitted JSON, form listings,
response validation and calculated fields.

Forms are a small dimension: their parsed field lists are joined to the
responses (broadcast when small) and checked in the row with higher-order
functions, so validating responses needs no shuffle. Calculated fields run a
small arithmetic evaluator in a vectorised Python task over each partition.
"""

from __future__ import annotations

import ast
import json
from decimal import Context, Decimal, ROUND_HALF_UP

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructField, StructType

from shopfloor.sources.ingest import is_json_number, json_type, numeric_value
from shopfloor.sources.tables import live

FIELD = "struct<field_key:string,label:string,field_type:string,is_required:boolean,order_index:int>"


def _get(e: Column, path: str, kind: str) -> Column:
    return F.try_variant_get(e, f"$.{path}", kind)


def flatten_form_fields(forms: DataFrame) -> DataFrame:
    """One row per field definition of every form whose ``fields`` is a JSON array, defaults applied."""
    f = forms.withColumn("_arr", F.try_variant_get(F.try_parse_json("fields"), "$", "array<variant>"))
    f = f.filter(F.col("_arr").isNotNull())
    x = f.select("id", "factory_id", "module", "version", F.posexplode("_arr").alias("position", "e"))
    label = _get(F.col("e"), "label", "string")
    order = _get(F.col("e"), "order_index", "int")
    return x.select(
        F.col("id").alias("form_id"), "factory_id", F.col("position").cast("int"), label.alias("label"),
        F.coalesce(_get(F.col("e"), "field_key", "string"), F.replace(F.lower(label), F.lit(" "), F.lit("_")))
        .alias("field_key"),
        F.coalesce(_get(F.col("e"), "field_type", "string"), F.lit("text")).alias("field_type"),
        F.coalesce(_get(F.col("e"), "is_required", "boolean"), F.lit(False)).alias("is_required"),
        F.coalesce(order, F.col("position")).cast("int").alias("order_index"),
        _get(F.col("e"), "validation_rules.min", "double").alias("min_value"),
        _get(F.col("e"), "validation_rules.max", "double").alias("max_value"),
        F.coalesce(_get(F.col("e"), "options", "array<string>"), F.array().cast("array<string>")).alias("options"),
        _get(F.col("e"), "calculation_formula", "string").alias("calculation_formula"),
        F.coalesce("module", F.lit("inspection")).alias("module"),
        F.coalesce("version", F.lit(1)).cast("int").alias("version"),
    )


def _field_lists(fields: DataFrame) -> DataFrame:
    """Per form: its fields as an array in (order_index, position) order."""
    return fields.groupBy("form_id", "factory_id").agg(
        F.sort_array(F.collect_list(F.struct(
            "order_index", "position", "field_key", "label", "field_type", "is_required", "min_value", "max_value",
            "calculation_formula",
        ))).alias("fields")
    )


def form_definitions(forms: DataFrame) -> DataFrame:
    """Each live form with its fields nested in display order."""
    f = live(forms)
    lists = _field_lists(flatten_form_fields(f)).select(
        "form_id",
        F.transform("fields", lambda x: F.struct(
            x["field_key"].alias("field_key"), x["label"].alias("label"), x["field_type"].alias("field_type"),
            x["is_required"].alias("is_required"), x["order_index"].alias("order_index"),
        )).alias("fields"),
    )
    out = f.join(lists, f["id"] == lists["form_id"], "left")
    return out.select(
        F.col("id").alias("form_id"), "factory_id", "name", F.coalesce("module", F.lit("inspection")).alias("module"),
        F.coalesce("version", F.lit(1)).cast("int").alias("version"), "is_active",
        F.coalesce(lists["fields"], F.array().cast(f"array<{FIELD}>")).alias("fields"),
    )


def form_usage(forms: DataFrame, responses: DataFrame) -> DataFrame:
    """Field count and live response count of every live form (the counts do not multiply)."""
    f = live(forms)
    counts = live(responses).groupBy("form_id", "factory_id").agg(F.count(F.lit(1)).alias("response_count"))
    n_fields = F.size(F.try_variant_get(F.try_parse_json("fields"), "$", "array<variant>"))
    out = f.join(counts, (f["id"] == counts["form_id"]) & (f["factory_id"] == counts["factory_id"]), "left")
    return out.select(
        f["id"].alias("form_id"), f["factory_id"], "name", F.coalesce("module", F.lit("inspection")).alias("module"),
        "created_at", F.greatest(n_fields, F.lit(0)).cast("int").alias("field_count"),
        F.coalesce("response_count", F.lit(0)).cast("long").alias("response_count"),
    )


def form_response_page(responses: DataFrame, limit: int = 100, offset: int = 0) -> DataFrame:
    """One page of live responses per form, newest first, with the form's total."""
    r = live(responses)
    totals = r.groupBy("factory_id", "form_id").agg(F.count(F.lit(1)).alias("total"))
    w = Window.partitionBy("factory_id", "form_id").orderBy(F.desc_nulls_last("submitted_at"), F.desc_nulls_last("id"))
    page = r.withColumn("row_number", F.row_number().over(w).cast("int")).filter(
        (F.col("row_number") > offset) & (F.col("row_number") <= offset + limit)
    )
    totals = totals.withColumnRenamed("factory_id", "_tf").withColumnRenamed("form_id", "_tform")
    same = page["factory_id"].eqNullSafe(totals["_tf"]) & page["form_id"].eqNullSafe(totals["_tform"])
    page = page.join(totals, same, "inner")
    return page.select("factory_id", "form_id", F.col("id").alias("response_id"), "user_id", "submitted_at",
                       "row_number", F.col("total").cast("long"))


def _responses_with_forms(responses: DataFrame, forms: DataFrame) -> DataFrame:
    f = live(forms)
    lists = _field_lists(flatten_form_fields(f)).select(F.col("form_id").alias("_lists_form"), "fields")
    fd = f.select(F.col("id").alias("_form"), F.col("factory_id").alias("_form_factory"), "is_active").join(
        lists, F.col("_form") == F.col("_lists_form"), "left"
    ).drop("_lists_form")
    r = live(responses)
    return r.join(fd, (r["form_id"] == fd["_form"]) & (r["factory_id"] == fd["_form_factory"]), "left")


def validate_responses(responses: DataFrame, forms: DataFrame) -> DataFrame:
    """Every live response checked against its form's fields; all errors in field order."""
    j = _responses_with_forms(responses, forms)
    data = F.try_variant_get(F.try_parse_json("data"), "$", "map<string,variant>")
    j = j.withColumn("_data", data)

    def field_errors(f: Column) -> Column:
        v = F.element_at(F.col("_data"), f["field_key"])
        missing = v.isNull() | F.is_variant_null(v) | (
            (json_type(v) == "STRING") & (F.try_variant_get(v, "$", "string") == "")
        )
        required = F.coalesce(f["is_required"], F.lit(False)) & missing
        key = f["field_key"]
        present = v.isNotNull() & ~F.is_variant_null(v)
        number = numeric_value(v)
        is_num_field = f["field_type"] == "number"
        bad_number = is_num_field & present & number.isNull()
        checks = F.array(
            F.when(bad_number, F.concat(F.lit("not_a_number:"), key)),
            F.when(is_num_field & present & f["min_value"].isNotNull() & (number < f["min_value"]),
                   F.concat(F.lit("min:"), key)),
            F.when(is_num_field & present & f["max_value"].isNotNull() & (number > f["max_value"]),
                   F.concat(F.lit("max:"), key)),
        )
        return F.when(required, F.array(F.concat(F.lit("required:"), key))).otherwise(F.array_compact(checks))

    errors = (
        F.when(F.col("_form").isNull(), F.array(F.lit("form_not_found")))
        .when(~F.coalesce(F.col("is_active"), F.lit(False)), F.array(F.lit("form_inactive")))
        .otherwise(F.flatten(F.transform(F.coalesce("fields", F.array()), field_errors)))
    )
    return j.select(
        F.col("id").alias("response_id"), "form_id", "factory_id", (F.size(errors) == 0).alias("valid"),
        errors.alias("errors"),
    )


# Text that a number field takes as a number.
NUMBER_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"


def form_answers(responses: DataFrame, forms: DataFrame) -> DataFrame:
    """One typed row per live response and field of its form, answered or not.

    Deleted and inactive forms still say what their responses mean. The data of a response is parsed once and
    read by key for each field.
    """
    lists = _field_lists(flatten_form_fields(forms))
    data = F.try_variant_get(F.try_parse_json("data"), "$", "map<string,variant>").alias("data")
    rows = live(responses).select(F.col("id").alias("response_id"), "form_id", "factory_id", data).join(lists, ["form_id", "factory_id"])
    rows = rows.select("*", F.explode("fields").alias("f")).select(
        "response_id", "f.position", "form_id", "factory_id", "f.field_key", "f.field_type", F.element_at("data", F.col("f.field_key")).alias("v"))
    v, kind = F.col("v"), json_type(F.col("v"))
    text = F.when(kind == "STRING", F.try_variant_get(v, "$", "string"))
    written = F.when((F.col("field_type") == "number") & text.rlike(NUMBER_TEXT), text.try_cast("double"))
    return rows.select(
        "response_id", "position", "form_id", "factory_id", "field_key",
        (v.isNotNull() & ~F.is_variant_null(v) & (F.coalesce(text, F.lit("-")) != "")).alias("answered"), text.alias("text_value"),
        F.when(is_json_number(v), F.try_variant_get(v, "$", "double")).otherwise(written).alias("number_value"),
        F.when(kind == "BOOLEAN", F.try_variant_get(v, "$", "boolean")).alias("boolean_value"))


# --------------------------------------------------------------------------- calculated fields

_ALLOWED = (ast.Expression, ast.BinOp, ast.UnaryOp, ast.Add, ast.Sub, ast.Mult, ast.Div, ast.USub, ast.UAdd,
            ast.Name, ast.Load, ast.Constant)


def parse_formula(formula: str) -> ast.Expression | None:
    """Arithmetic of field keys, numbers, ``+ - * /`` and parentheses; ``None`` for anything else."""
    try:
        tree = ast.parse(formula.strip(), mode="eval")
    except (SyntaxError, ValueError):
        return None
    for node in ast.walk(tree):
        if not isinstance(node, _ALLOWED):
            return None
        if isinstance(node, ast.Constant) and (isinstance(node.value, bool) or not isinstance(node.value, (int, float))):
            return None
    return tree


def evaluate_formula(formula: str | ast.Expression | None, values: dict) -> float | None:
    """Evaluate a formula, as text or parsed, in double precision; ``None`` when it fails.

    A key must hold a JSON number (booleans and text do not count); division by
    zero fails.
    """
    tree = parse_formula(formula) if isinstance(formula, str) else formula
    if tree is None:
        return None

    def ev(node):
        if isinstance(node, ast.Expression):
            return ev(node.body)
        if isinstance(node, ast.Constant):
            return float(node.value)
        if isinstance(node, ast.Name):
            v = values.get(node.id)
            if isinstance(v, bool) or not isinstance(v, (int, float)):
                raise KeyError(node.id)
            return float(v)
        if isinstance(node, ast.UnaryOp):
            x = ev(node.operand)
            return -x if isinstance(node.op, ast.USub) else x
        a, b = ev(node.left), ev(node.right)
        if isinstance(node.op, ast.Add):
            return a + b
        if isinstance(node.op, ast.Sub):
            return a - b
        if isinstance(node.op, ast.Mult):
            return a * b
        return a / b

    try:
        return ev(tree)
    except (KeyError, ZeroDivisionError, OverflowError, RecursionError):
        return None


def _round4(x: float) -> float:
    if x == 0:
        return 0.0
    return float(Decimal(repr(x)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP, context=Context(prec=400)))


CALC_SCHEMA = StructType([
    StructField("response_id", LongType()), StructField("field_key", StringType()),
    StructField("computed", BooleanType()), StructField("value", DoubleType()),
])


def _calculate_batches(batches):
    parsed = {}  # each distinct formula is parsed once per task
    for pdf in batches:
        out = {"response_id": [], "field_key": [], "computed": [], "value": []}
        for rid, data, keys, formulas in zip(pdf["response_id"], pdf["data"], pdf["keys"], pdf["formulas"]):
            try:
                values = json.loads(data)
            except (TypeError, ValueError):
                values = None
            if not isinstance(values, dict):
                values = {}
            for key, formula in zip(keys, formulas):
                if formula not in parsed:
                    parsed[formula] = parse_formula(formula)
                result = evaluate_formula(parsed[formula], values)
                if result is not None and result == result and abs(result) != float("inf"):
                    value = _round4(result)
                    values[key] = value
                    out["computed"].append(True)
                    out["value"].append(value)
                else:
                    out["computed"].append(False)
                    out["value"].append(None)
                out["response_id"].append(int(rid))
                out["field_key"].append(key)
        yield pd.DataFrame(out, columns=list(out))


def calculate_fields(responses: DataFrame, forms: DataFrame) -> DataFrame:
    """Calculated fields of every live response of a live, active form, in field order."""
    j = _responses_with_forms(responses, forms).filter(F.col("_form").isNotNull() & F.coalesce("is_active", F.lit(False)))
    calc = F.filter("fields", lambda f: (f["field_type"] == "calculated") & (F.length(f["calculation_formula"]) > 0))
    j = j.withColumn("_calc", calc).filter(F.size("_calc") > 0)
    j = j.select(
        F.col("id").alias("response_id"), "data",
        F.transform("_calc", lambda f: f["field_key"]).alias("keys"),
        F.transform("_calc", lambda f: f["calculation_formula"]).alias("formulas"),
    )
    parts = max(2 * responses.sparkSession.sparkContext.defaultParallelism, 2)
    return j.repartition(parts).mapInPandas(_calculate_batches, CALC_SCHEMA)

