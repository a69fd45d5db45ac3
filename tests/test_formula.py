import math

from tagcalc.operators import formula
from tagcalc.operators.catalog import formula_definitions
from tests.fixtures import catalog, day, golden_readings

N = None
DAYS = [1, 2, 3, 4, 5, 7, 8]
VALUES = {
    "(A + B) * C": [28, N, N, -8, 9, N, 0],
    "A+B*C": [18, N, N, -8, 9, N, 0],
    "A-B": [6, N, N, 2, 9, N, 0],
    "A/(B-C*2)": [N, N, N, 0, -4.5, N, 0],
    "-A/B+5e-1": [-2, N, N, 0.5, N, N, N],
    "A/-(B/(C-2))": [N, N, N, 0, N, N, N],
    "A/B/C": [1.25, N, N, 0, N, N, N],
}
RENDERED = {
    "(A + B) * C": ["(10+4)*2", "(6+)*3", "(+5)*2", "(0+-2)*4", "(9+0)*1", "(+)*", "(0+0)*5"],
    "A-B": ["10-4", "6-", "-5", "0--2", "9-0", "-", "0-0"],
}


def _catalog(spark, formulas):
    return catalog(spark, [(f"F{i}", "Custom", "A,B,C", f) for i, f in enumerate(formulas)])


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)


def test_formula_values(spark):
    formulas = list(VALUES)
    got = {(r.calc_tag, r.day): r.value for r in formula.formula_calcs(_catalog(spark, formulas), golden_readings(spark)).collect()}
    for i, f in enumerate(formulas):
        for d, v in zip(DAYS, VALUES[f]):
            assert _same(got[(f"F{i}", day(d))], v), (f, d, got[(f"F{i}", day(d))], v)


def test_rendered_text(spark):
    formulas = list(RENDERED)
    got = {(r.calc_tag, r.day): r.expression for r in formula.render_formulas(_catalog(spark, formulas), golden_readings(spark)).collect()}
    for i, f in enumerate(formulas):
        for d, text in zip(DAYS, RENDERED[f]):
            assert got[(f"F{i}", day(d))] == text


def test_tokens_and_leading_half(spark):
    tags = _catalog(spark, ["(A + B) * C", "5e-1+A", "A", ""])
    toks = {}
    for r in formula.formula_tokens(tags).collect():
        toks.setdefault(r.calc_tag, []).append((r.pos, r.token))
    assert [t for _, t in sorted(toks["F0"])] == ["(", "A", "+", "B", ")", "*", "C"]
    assert [t for _, t in sorted(toks["F1"])] == ["5e", "-", "1", "+", "A"]
    assert "F3" not in toks
    half = sorted((r.calc_tag, r.pos, r.token) for r in formula.formula_leading_half(tags).collect())
    assert [h for h in half if h[0] == "F0"] == [("F0", 1, "("), ("F0", 2, "A"), ("F0", 3, "+")]
    assert not [h for h in half if h[0] == "F2"]
    counts = {r.calc_tag: (r.tokens, r.operators, r.others) for r in formula.token_counts(tags).collect()}
    assert counts["F0"] == (7, 4, 3) and counts["F3"] == (0, 0, 0)


def test_invalid_formulas_are_null_without_failing_others(spark):
    bad = ["(A+B", "A*/B", "A+GHOST", "abs(A)", "", "A+B)", "--A", "A B"]
    tags = catalog(spark, [(f"B{i}", "Custom", "A,B,C", f) for i, f in enumerate(bad)] + [("OK", "Custom", "A,B", "A+B")])
    res = formula.formula_calcs(tags, golden_readings(spark)).collect()
    assert all(r.value is None for r in res if r.calc_tag != "OK")
    ok = {r.day: r.value for r in res if r.calc_tag == "OK"}
    assert ok[day(1)] == 14.0
    valid = {r.calc_tag: (r.valid, r.reason) for r in formula.validate_formulas(tags).collect()}
    assert valid["B0"] == (False, "unbalanced")
    assert valid["B1"] == (False, "sequence")
    assert valid["B2"] == (False, "unknown_name")
    assert valid["B3"][0] is False
    assert valid["B4"] == (False, "empty")
    assert valid["OK"] == (True, None)
    # "A B" loses its space and becomes the unknown name "AB".
    assert valid["B7"] == (False, "unknown_name")


def test_dotted_names_and_shapes(spark):
    tags = catalog(
        spark,
        [
            ("S1", "Custom", "X.Y.Z,P.Q", "(X.Y.Z+P.Q)*2"),
            ("S2", "Custom", "A,B", "(A + 1e3)*B"),
        ],
    )
    shapes = {r.shape: (r.definitions, r.example_tag) for r in formula.formula_shapes(tags).collect()}
    assert shapes == {"( v + v ) * v": (2, "S1")}


def test_null_causes(spark):
    tags = catalog(
        spark,
        [
            ("N1", "Custom", "A,B", "A/B"),
            ("N2", "Custom", "A,GHOST", "A+GHOST"),
            ("N3", "Custom", "A,B", "A+"),
        ],
    )
    causes = {(r.calc_tag, r.day): r.cause for r in formula.formula_null_causes(tags, golden_readings(spark)).collect()}
    assert causes[("N1", day(5))] == "zero_divisor"
    assert causes[("N1", day(2))] == "missing_value"
    assert causes[("N2", day(1))] == "no_data"
    assert causes[("N3", day(1))] == "invalid"


def test_operand_mismatch(spark):
    tags = catalog(spark, [("M", "Custom", "A, B ,C", "A+D*2")])
    got = {(r.tag, r.kind) for r in formula.formula_operand_mismatch(tags).collect()}
    assert got == {("D", "unlisted"), ("B", "unused"), ("C", "unused")}


def test_long_and_oddly_ended_formulas_do_not_stop_a_run(spark):
    formulas = ["+".join(["A"] * 10_000), "+".join(["A"] * 10_000) + "+", "A*5\n", "A*5\u2028", "A*5"]
    got = {r.calc_tag: r.valid for r in formula.validate_formulas(_catalog(spark, formulas)).collect()}
    assert got == {"F0": True, "F1": False, "F2": False, "F3": False, "F4": True}
    got = {(r.calc_tag, r.day): r.value for r in formula.formula_calcs(_catalog(spark, formulas[2:]), golden_readings(spark)).collect()}
    assert got[("F2", day(1))] == 50.0 and got[("F0", day(1))] is None and got[("F1", day(1))] is None


def test_several_shapes_in_one_plan(spark):
    formulas = ["A+B", "A-B", "A*B", "A/B", "(A+B)*C"]
    tags = _catalog(spark, formulas)
    got = {(r.calc_tag, r.day): r.value for r in formula.formula_calcs(tags, golden_readings(spark)).collect()}
    assert got[("F0", day(1))] == 14.0 and got[("F3", day(1))] == 2.5 and got[("F4", day(1))] == 28.0
    assert len(got) == 5 * 7


def test_programs_and_their_operands(spark):
    programs = {"(A+B)*C": "vv+v*", "A-B-C*2/A+B": "vv-vv*v/-v+", "-A*-(B+-C)": "vnvvn+n*", "A/-B/C": "vvn/v/", "((A))": "v", "+A-+B": "vv-", "5e-1*A": "vv*"}
    got = {r.calc_tag: r for r in formula.compile_formulas(formula_definitions(_catalog(spark, list(programs)))).collect()}
    assert {f: "".join("v" + "".join(x.then) for x in got[f"F{i}"].program) for i, f in enumerate(programs)} == programs
    assert [tuple(x) for x in got["F6"].program] == [(None, 0.5, []), ("A", None, ["*"])]


def test_very_long_formulas_give_their_value(spark):
    """Sums, products in parentheses and deep nesting of thousands of terms,
    beside a short formula."""
    formulas = ["+".join(["A"] * 10_000), "-".join(["(A+B*2)/2"] * 3_000), "(" * 3_000 + "A" + "-B)" * 3_000, "*".join(["A"] * 2_000), "A*5", "A+" * 5_000 + "A/0"]
    values = [100_000, 9 * -2_998, 10 - 4 * 3_000, N, 50, N]  # the product exceeds the largest double
    got = {r.calc_tag: r.value for r in formula.formula_calcs(_catalog(spark, formulas), golden_readings(spark)).collect() if r.day == day(1)}
    for i, want in enumerate(values):
        assert _same(got[f"F{i}"], want), (formulas[i][:20], got[f"F{i}"])

