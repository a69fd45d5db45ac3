import datetime as dt
import os

import pytest

from tagcalc.operators import catalog as cat
from tagcalc.operators import graph
from tests.fixtures import catalog

EDITS_SCHEMA = (
    "edit_id bigint, tag string, op string, tag_class string, calc_type string, params string, "
    "formula string, edited_at timestamp_ntz, editor string"
)


def test_operands_are_numbered_in_written_order(spark):
    tags = catalog(spark, [("K", "+", " A ,,B,A,\tC, ")])
    got = sorted((r.tag, r.pos) for r in cat.calc_operands_of_catalog(tags).collect())
    assert got == sorted([("A", 1), ("B", 3), ("\tC", 5)])


def test_formula_definitions_compact_spaces_only(spark):
    tags = catalog(spark, [("F", "Custom", "A", "A *\t2"), ("G", "Custom", "A", ""), ("H", "+", "A", "A")])
    got = {r.tag: r.formula_compact for r in cat.formula_definitions(tags).collect()}
    assert got == {"F": "A*\t2", "G": ""}


def _graph_catalog(spark):
    return catalog(
        spark,
        [
            ("C1", "+", "A,B"),
            ("C2", "-", "C1,A"),
            ("C3", "Custom", "C2", "C2*2+X"),
            ("L1", "+", "L2"),
            ("L2", "+", "L1"),
            ("D1", "+", "L1,A"),
            ("A", None, None, None, "Raw"),
        ],
    )


def test_dependency_edges(spark):
    got = {(r.calc_tag, r.target, r.via, r.target_kind) for r in graph.dependency_edges(_graph_catalog(spark)).collect()}
    assert ("C3", "C2", "formula", "calc") in got
    assert ("C3", "X", "formula", "unknown") in got
    assert ("C1", "A", "params", "input") in got
    assert ("C1", "B", "params", "unknown") in got
    assert not any(t == "2" for _, t, _, _ in got)


def test_levels_and_cycles(spark):
    got = {r.calc_tag: (r.level, r.on_cycle) for r in graph.dependency_levels(_graph_catalog(spark)).collect()}
    assert got["C1"] == (1, False)
    assert got["C2"] == (2, False)
    assert got["C3"] == (3, False)
    assert got["L1"] == (None, True) and got["L2"] == (None, True)
    assert got["D1"] == (None, False)


def test_downstream(spark):
    got = {(r.tag, r.calc_tag): r.depth for r in graph.downstream_calculations(_graph_catalog(spark)).collect()}
    assert got[("A", "C1")] == 1 and got[("A", "C2")] == 1 and got[("A", "C3")] == 2
    assert got[("B", "C3")] == 3
    assert got[("L1", "L1")] == 2


def _edits(spark):
    t = dt.datetime(2024, 2, 1)
    rows = [
        (1, "C1", "update", "Calc", "Sum", "A,B", None, t, "u1"),
        (2, "C1", "DELETE", None, None, None, None, t, "u2"),
        (3, "C2", "delete", None, None, None, None, t, "u1"),
        (4, "C2", "insert", "Calc", "*", "A,B", None, t + dt.timedelta(seconds=1), "u3"),
        (5, "NEW", "insert", "Calc", "/", "A,B", None, t, "u1"),
        (6, "C3", "update", "Calc", "+", "A", None, dt.datetime(2024, 4, 1), "u2"),
    ]
    return spark.createDataFrame(rows, EDITS_SCHEMA)


def _on_cycle_by_full_closure(tags):
    reach = graph.downstream_calculations(tags)
    return {r.calc_tag for r in reach.where("tag = calc_tag").select("calc_tag").distinct().collect()}


def test_self_loop_is_on_a_cycle(spark):
    tags = catalog(spark, [("S", "Sum", "S,A"), ("T", "+", "S"), ("U", "+", "A")])
    got = {r.calc_tag: (r.level, r.on_cycle) for r in graph.dependency_levels(tags).collect()}
    assert got == {"S": (None, True), "T": (None, False), "U": (1, False)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cycles_match_full_closure(spark, data_root, folder):
    tags = spark.read.parquet(os.path.join(data_root, folder, "tag_catalog.parquet"))
    got = {r.calc_tag for r in graph.dependency_levels(tags).where("on_cycle").collect()}
    assert got == _on_cycle_by_full_closure(tags)
