import math

import pytest

from tagcalc.operators import align, catalog as cat, simple
from tagcalc.operators.daily import daily_values
from tests.fixtures import catalog, day, golden_readings

TYPES = ["+", "Sum", "-", "Difference", "*", "Product", "/"]
N = None
# Expected values over params 'A,B,C' per day and type.
EXPECTED = {
    1: [16, 16, 4, 4, 80, 80, 1.25],
    2: [N, 9, N, 3, N, 18, N],
    3: [N, 7, N, -7, N, 10, N],
    4: [2, 2, -2, -2, 0, 0, 0],
    5: [10, 10, 8, 8, 0, 0, N],
    7: [N, 0, N, 0, N, 1, N],
    8: [5, 5, -5, -5, 0, 0, N],
}


def _rows(df):
    return {(r["calc_tag"], r["day"]): r["value"] for r in df.collect()}


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)


def test_daily_values_take_the_peak_and_keep_null_days(spark):
    got = {(r.tag, r.day): r.value for r in daily_values(golden_readings(spark)).collect()}
    assert got[("A", day(1))] == 10.0
    assert got[("B", day(4))] == -2.0
    assert got[("A", day(5))] == 9.0
    assert got[("A", day(7))] is None
    assert ("A", day(6)) not in got


def test_seven_types_against_hand_values(spark):
    tags = catalog(spark, [(f"K{i}", t, "A,B,C") for i, t in enumerate(TYPES)])
    got = _rows(simple.simple_calcs(tags, golden_readings(spark)))
    assert len(got) == 49
    for d, values in EXPECTED.items():
        for i, v in enumerate(values):
            assert _same(got[(f"K{i}", day(d))], v), (TYPES[i], d, got[(f"K{i}", day(d))], v)
    # A tag that reports on a day no operand reports adds no day.
    assert all(k[1] != day(6) for k in got)


def test_no_negative_zero(spark):
    tags = catalog(spark, [("R", "/", "A,B,C")])
    got = _rows(simple.simple_calcs(tags, golden_readings(spark)))
    assert math.copysign(1.0, got[("R", day(4))]) == 1.0


@pytest.mark.parametrize(
    "calc_type,params,value,rows",
    [
        ("-", "C,B,A", -12, 7),
        ("/", "A", 10, 6),
        ("+", " A , ,B,", 14, 7),
        ("+", "A,GHOST", 10, 6),
        ("-", "GHOST,A,B", -4, 7),
        ("/", "GHOST,A,B", 0.25, 7),
        ("-", ",A,B", -4, 7),
        ("-", "GHOST,A", 0, 6),
        ("/", "GHOST,A", 1, 6),
        ("Difference", "GHOST,A,B", 6, 7),
        ("+", "A,A", 10, 6),
        ("-", "A,A", 10, 6),
        ("Avg", "A,B", None, 0),
        ("+", "GHOST", None, 0),
        ("+", None, None, 0),
    ],
)
def test_catalog_edge_cases(spark, calc_type, params, value, rows):
    tags = catalog(spark, [("E", calc_type, params)])
    got = _rows(simple.simple_calcs(tags, golden_readings(spark)))
    assert len(got) == rows
    if rows:
        assert _same(got[("E", day(1))], value)


def test_null_fill_keeps_silent_operands(spark):
    tags = catalog(spark, [("G1", "+", "A,GHOST"), ("G2", "-", "GHOST,A,B"), ("G3", "Sum", "A,GHOST")])
    got = _rows(simple.simple_calcs_in_range(tags, golden_readings(spark), "2024-01-01", "2024-01-31"))
    assert got[("G1", day(1))] is None
    assert got[("G2", day(1))] is None
    assert got[("G3", day(1))] == 10.0


def test_window_excludes_outside_readings(spark):
    tags = catalog(spark, [("W", "Sum", "A,B")])
    got = _rows(simple.simple_calcs_in_range(tags, golden_readings(spark), "2024-01-02", "2024-01-04"))
    assert set(k[1] for k in got) == {day(2), day(3), day(4)}


def test_non_calc_rows_and_formula_rows_give_nothing(spark):
    tags = catalog(
        spark,
        [("X1", "+", "A,B", None, "Raw"), ("X2", "+", "A,B", ""), ("X3", "+", "A,B", None, "calc")],
    )
    assert simple.simple_calcs(tags, golden_readings(spark)).count() == 0


def test_duplicates_collapse_and_conflicts_drop(spark):
    tags = catalog(spark, [("D", "+", "A,B"), ("D", "+", "A,B"), ("F", "+", "A,B"), ("F", "-", "A,B")])
    got = _rows(simple.simple_calcs(tags, golden_readings(spark)))
    assert got[("D", day(1))] == 14.0
    assert all(k[0] != "F" for k in got)
    conflicts = cat.catalog_conflicts(tags).collect()
    assert {(r.tag, r.calc_type, r.copies) for r in conflicts} == {("F", "+", 1), ("F", "-", 1)}
    routes = {r.tag: r.route for r in cat.load_tag_catalog(tags).collect()}
    assert routes == {"D": "simple", "F": "conflict"}


def test_grid_is_unique_and_null_filled(spark):
    tags = catalog(spark, [("K", "+", "A,B,C")])
    grid = align.align_operands(tags, golden_readings(spark))
    rows = grid.collect()
    assert len(rows) == 3 * 7
    assert len({(r.calc_tag, r.tag, r.day) for r in rows}) == len(rows)
    cell = {(r.tag, r.day): r.value for r in rows}
    assert cell[("B", day(2))] is None and cell[("A", day(3))] is None


def test_strict_and_lenient_agree_on_complete_days(spark):
    tags = catalog(spark, [("S", "+", "A,B,C"), ("L", "Sum", "A,B,C")])
    got = _rows(simple.simple_calcs(tags, golden_readings(spark)))
    for d in [1, 4, 5, 8]:
        assert got[("S", day(d))] == got[("L", day(d))]
    gaps = simple.strict_lenient_gaps(tags, golden_readings(spark)).collect()
    assert {r.day for r in gaps} == {day(2), day(3), day(7)}


def test_smaller_extra_reading_changes_nothing(spark):
    tags = catalog(spark, [("K", "*", "A,B,C")])
    base = golden_readings(spark)
    extra = spark.createDataFrame(
        [("A", __import__("datetime").datetime(2024, 1, 1, 9), 1.0, __import__("datetime").datetime(2024, 1, 1, 9))],
        base.schema,
    )
    a = _rows(simple.simple_calcs(tags, base))
    b = _rows(simple.simple_calcs(tags, base.unionByName(extra)))
    assert a == b


def test_plan_has_no_python_or_cartesian_product(spark):
    tags = catalog(spark, [(f"K{i}", t, "A,B,C") for i, t in enumerate(TYPES)])
    plan = simple.simple_calcs(tags, golden_readings(spark))._jdf.queryExecution().executedPlan().toString()
    for node in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert node not in plan
