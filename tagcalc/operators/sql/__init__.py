"""DuckDB SQL stating what some queries return, kept as independent
formulations to test the Spark plans against (wide aggregates instead of
ordered folds, joins instead of maps)."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# Queries whose result is a filter of the simple calculation values.
_SIMPLE_TYPES = {
    "calc_add": "+",
    "calc_sum": "Sum",
    "calc_subtract": "-",
    "calc_difference": "Difference",
    "calc_multiply": "*",
    "calc_product": "Product",
    "calc_divide": "/",
}


def read_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL over views named like the tables."""
    out = {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
    values = out.pop("simple_calc_values")
    out.pop("simple_calcs", None)
    out.pop("coincident_peak_values")  # leaves out when the peak was, of which there can be several
    out["simple_calcs"] = f"SELECT calc_tag, day, value FROM ({values})"
    for name, t in _SIMPLE_TYPES.items():
        out[name] = f"SELECT calc_tag, day, value FROM ({values}) WHERE calc_type = '{t}'"
    sink = f"SELECT calc_tag AS tag, CAST(day AS TIMESTAMP) AS ts, value FROM ({values})"
    out["results_as_sink_rows"] = sink
    out["run_simple_calculations"] = sink
    return out
