"""Fragments for the result SQL kept beside each job.

The result SQL states, in DuckDB's dialect over views named like the
tables, what a job returns; the test suite compares the Spark job with it.
"""

from __future__ import annotations


def rhu(num: str, den: str, scale: int, factor: int = 1, default: str = "0", positive_only: bool = True) -> str:
    """Exact half-up ``round(num / den * factor, scale)`` in integer arithmetic."""
    test = ">" if positive_only else "<>"
    n, d = f"(({num})::HUGEINT)", f"(({den})::HUGEINT)"
    q = f"((2 * abs({n}) * {factor * 10 ** scale} + abs({d})) // (2 * abs({d})))"
    return (
        f"(CASE WHEN {d} {test} 0 THEN (sign({n}) * sign({d}) * {q})::DOUBLE / {10 ** scale} "
        f"ELSE {default} END)"
    )


# Live defect reports with a tenant, one row per id.
LIVE_DEFECTS = (
    "(SELECT DISTINCT * FROM defect_records WHERE deleted_at IS NULL AND factory_id IS NOT NULL)"
)
# Live defects, one row per id, any tenant.
LIVE_DEFECTS_ANY = "(SELECT DISTINCT * FROM defect_records WHERE deleted_at IS NULL)"
# Factories of the machine table.
MACHINE_FACTORIES = "(SELECT DISTINCT factory_id FROM machines WHERE factory_id IS NOT NULL)"
