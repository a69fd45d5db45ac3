"""Free-form arithmetic formulas stored as catalog data.

Spark cannot evaluate an expression held in a column.  Each formula is
therefore turned once into a *program*: its operands and operators in the
order in which they apply, `(A+B)*C` giving `vv+v*`.  A fold over the program
then computes each day's value with a small stack.  Both are folds over arrays
made of Spark's own functions, so a formula may have any length, catalog text
never reaches Spark's parser, and the plan is the same whatever the catalog
holds.  Tokenizing, validation and binding are DataFrame operations partitioned
by calc tag.

Two tokenizers are used, because the displayed token list splits numbers
with an exponent sign ('5e-1' gives '5e', '-', '1'):

- display tokens (formula_tokens, rendering): each of ( ) + - * / is a
  token, every maximal run of other characters is one token;
- evaluation tokens: as above, except that a number, exponent sign
  included, is one token.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagcalc.functions.exprs import clean_result, render_number, split_items, trim_spaces
from tagcalc.operators.align import CalcDays, calc_days
from tagcalc.operators.catalog import formula_definitions
from tagcalc.operators.daily import daily_values

# Operator characters of the formula language.
OPERATORS = ["(", ")", "+", "-", "*", "/"]
# A number: digits with optional point and fraction, or point and digits,
# optionally followed by e/E, an optional sign and digits.
NUMBER = r"(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"
DISPLAY_TOKEN = r"[()+*/-]|[^()+*/-]+"
# A number counts only when it ends where its run of characters ends.
EVAL_TOKEN = NUMBER + r"(?![^()+*/-])|" + DISPLAY_TOKEN
IS_NUMBER = "^" + NUMBER + r"\z"
IS_OPERATOR = r"^[()+*/-]\z"
# Token classes: v operand, s sign or additive operator, m * or /, ( and ).
# Unary signs may stand only before an operand or '('.  These are the
# neighbours that no well-formed formula has; a search for them takes no more
# stack however long the formula is.
FORBIDDEN_NEIGHBOURS = r"^[m)]|^ss|[sm(]\z|v[v(]|\)[v(]|\([m)]|\(ss|[sm][m)]|mss|sss"


def display_tokens(compact: Column) -> Column:
    return F.regexp_extract_all(compact, F.lit(DISPLAY_TOKEN), 0)


def eval_tokens(compact: Column) -> Column:
    return F.regexp_extract_all(compact, F.lit(EVAL_TOKEN), 0)


def _is_op(t: Column) -> Column:
    return t.rlike(IS_OPERATOR)


def _is_number(t: Column) -> Column:
    return t.rlike(IS_NUMBER)


def _names(tokens: Column) -> Column:
    """Distinct names: tokens that are neither operators nor numbers."""
    return F.array_distinct(F.filter(tokens, lambda t: ~_is_op(t) & ~_is_number(t)))


def listed_operands(params: Column) -> Column:
    """Non-empty trimmed items of an operand list (empty array for NULL)."""
    items = F.transform(split_items(params), lambda x: trim_spaces(x))
    return F.coalesce(
        F.array_distinct(F.filter(items, lambda x: x != "")), F.array().cast("array<string>")
    )


# ----------------------------------------------------------------- tokens


def formula_tokens(tags: DataFrame) -> DataFrame:
    """Ordered display tokens of every formula definition.

    Columns: calc_tag, pos, token.
    """
    defs = formula_definitions(tags)
    return defs.select(
        F.col("tag").alias("calc_tag"),
        F.posexplode(display_tokens(F.col("formula_compact"))).alias("_i", "token"),
    ).select("calc_tag", (F.col("_i") + 1).cast("int").alias("pos"), "token")


def token_counts(tags: DataFrame) -> DataFrame:
    """Tokens, operator tokens and other tokens per formula definition.

    Columns: calc_tag, tokens, operators, others.
    """
    toks = display_tokens(F.col("formula_compact"))
    ops = F.size(F.filter(toks, _is_op))
    return formula_definitions(tags).select(
        F.col("tag").alias("calc_tag"),
        F.size(toks).cast("int").alias("tokens"),
        ops.cast("int").alias("operators"),
        (F.size(toks) - ops).cast("int").alias("others"),
    )


def formula_leading_half(tags: DataFrame) -> DataFrame:
    """The leading-half filter: tokens whose pos is at most floor(n / 2).

    Columns: calc_tag, pos, token.
    """
    defs = formula_definitions(tags).select(
        F.col("tag").alias("calc_tag"), display_tokens(F.col("formula_compact")).alias("toks")
    )
    half = F.floor(F.size("toks") / 2).cast("int")
    return defs.select(
        "calc_tag", F.posexplode(F.slice("toks", 1, F.greatest(half, F.lit(0)))).alias("_i", "token")
    ).select("calc_tag", (F.col("_i") + 1).cast("int").alias("pos"), "token")


# ------------------------------------------------------------- validation


def _with_validation(defs: DataFrame) -> DataFrame:
    """Adds tokens, names, listed, valid and reason to formula definitions."""
    toks = eval_tokens(F.col("formula_compact"))
    df = defs.select(
        F.col("tag").alias("calc_tag"),
        "params",
        "formula_compact",
        toks.alias("tokens"),
        _names(toks).alias("names"),
        listed_operands(F.col("params")).alias("listed"),
    )
    classes = F.concat_ws(
        "",
        F.transform(
            "tokens",
            lambda t: F.when(t.isin("+", "-"), "s")
            .when(t.isin("*", "/"), "m")
            .when(t.isin("(", ")"), t)
            .otherwise("v"),
        ),
    )
    depth = F.aggregate(
        "tokens",
        F.struct(F.lit(0).alias("d"), F.lit(False).alias("neg")),
        lambda acc, t: F.struct(
            (acc["d"] + F.when(t == "(", 1).when(t == ")", -1).otherwise(0)).alias("d"),
            (acc["neg"] | ((acc["d"] + F.when(t == ")", -1).otherwise(0)) < 0)).alias("neg"),
        ),
    )
    unlisted = F.array_except("names", "listed")
    reason = (
        F.when(F.size("tokens") == 0, "empty")
        .when((depth["d"] != 0) | depth["neg"], "unbalanced")
        .when(classes.rlike(FORBIDDEN_NEIGHBOURS), "sequence")
        .when(F.exists(unlisted, lambda n: n.rlike(r"^[0-9.]")), "bad_token")
        .when(F.size(unlisted) > 0, "unknown_name")
    )
    return df.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def validate_formulas(tags: DataFrame) -> DataFrame:
    """Grammar, balance and name checks of every formula definition.

    Columns: calc_tag, valid, reason, names.
    """
    v = _with_validation(formula_definitions(tags))
    return v.select("calc_tag", "valid", "reason", F.size("names").cast("int").alias("names"))


def formula_operand_mismatch(tags: DataFrame) -> DataFrame:
    """Names not listed ('unlisted') and listed operands never named ('unused').

    Columns: calc_tag, tag, kind.
    """
    v = _with_validation(formula_definitions(tags))
    unlisted = v.select(
        "calc_tag", F.explode(F.array_except("names", "listed")).alias("tag"), F.lit("unlisted").alias("kind")
    )
    unused = v.select(
        "calc_tag", F.explode(F.array_except("listed", "names")).alias("tag"), F.lit("unused").alias("kind")
    )
    return unlisted.unionByName(unused)


def _shape(tokens: Column) -> Column:
    return F.concat_ws(
        " ", F.transform(tokens, lambda t: F.when(_is_op(t), t).otherwise(F.lit("v")))
    )


def formula_shapes(tags: DataFrame) -> DataFrame:
    """Distinct shapes of the valid formulas.

    Columns: shape, definitions, example_tag.
    """
    v = _with_validation(formula_definitions(tags)).where("valid")
    return (
        v.select("calc_tag", _shape(F.col("tokens")).alias("shape"))
        .groupBy("shape")
        .agg(F.count(F.lit(1)).alias("definitions"), F.min("calc_tag").alias("example_tag"))
    )


# --------------------------------------------------------------- programs


def program_of(tokens: Column) -> Column:
    """The program of a valid formula's evaluation tokens: v for an operand,
    n for a sign that negates what comes before it, and + - * /.

    Operators wait until those that bind as tightly have been written.  Since
    the last open parenthesis at most one sum, one product and one negation
    wait, in this order."""

    def state(out: Column, waiting: Column, ended: bool) -> Column:
        return F.struct(out.alias("out"), waiting.alias("waiting"), F.lit(ended).alias("ended"))

    def step(acc: Column, t: Column) -> Column:
        out, waiting = acc["out"], acc["waiting"]
        inner = F.substring_index(waiting, "(", -1)
        outer = F.left(waiting, F.length(waiting) - F.length(inner))
        stays = F.when(t.isin("*", "/") & F.left(inner, F.lit(1)).isin("+", "-"), F.left(inner, F.lit(1))).otherwise("")
        written = F.reverse(F.substr(inner, F.length(stays) + 1))
        return (
            F.when(~_is_op(t), state(F.concat(out, F.lit("v")), waiting, True))
            .when(t == "(", state(out, F.concat(waiting, t), False))
            .when(t == ")", state(F.concat(out, F.reverse(inner)), F.left(outer, F.length(outer) - 1), True))
            .when(~acc["ended"], state(out, F.concat(waiting, F.when(t == "-", "n").otherwise("")), False))
            .otherwise(state(F.concat(out, written), F.concat(outer, stays, t), False))
        )

    return F.aggregate(tokens, state(F.lit(""), F.lit(""), False), step, lambda acc: F.concat(acc["out"], F.reverse(acc["waiting"])))


def run_program(operands: Column, arithmetic: dict[str, Callable[[Column, Column], Column]], kind: str = "double") -> Column:
    """The value of a program, given its operands in order as an array of
    structs: `value`, a `kind`, and `then`, the operators that follow it.
    `arithmetic` has a function for each of + - * /; a negation is a difference
    from 0."""

    def apply(stack: Column, op: Column) -> Column:
        size = F.size(stack)
        top, below = F.get(stack, size - 1), F.get(stack, size - 2)
        value = F.when(op == "n", arithmetic["-"](F.lit(0).cast(kind), top))
        for sign, combine in arithmetic.items():
            value = value.when(op == sign, combine(below, top))
        return F.concat(F.slice(stack, 1, size - F.when(op == "n", 1).otherwise(2)), F.array(value))

    stack = F.aggregate(operands, F.array().cast(f"array<{kind}>"), lambda stack, x: F.aggregate(x["then"], F.concat(stack, F.array(x["value"])), apply))
    return F.get(stack, 0)


#: Division by zero gives NULL, also under ANSI mode.
DOUBLES = {"+": lambda a, b: a + b, "-": lambda a, b: a - b, "*": lambda a, b: a * b, "/": lambda a, b: a / F.nullif(b, F.lit(0.0))}


def formula_programs(defs: DataFrame, leaf: Callable[[Column, Column], dict[str, Column]]) -> DataFrame:
    """Every valid formula's program by operands: calc_tag, program.

    An element of the program has the columns that `leaf` makes of an operand's
    name and of the text of a number, one of which is NULL, and `then`, the
    operators that follow it.
    """

    def element(t: Column, after: Column) -> Column:
        columns = leaf(F.when(~_is_number(t), t), F.when(_is_number(t), t))
        return F.struct(*[c.alias(name) for name, c in columns.items()], F.regexp_extract_all(after, F.lit("."), F.lit(0)).alias("then"))

    valid = _with_validation(defs).where("valid")
    after = F.slice(F.split(program_of(F.col("tokens")), "v", -1), 2, F.size("tokens"))
    return valid.select("calc_tag", F.zip_with(F.filter("tokens", lambda t: ~_is_op(t)), after, element).alias("program"))


def compile_formulas(defs: DataFrame) -> DataFrame:
    """Programs to compute in double precision.

    Columns: calc_tag, program (array<struct<name, num, then>>).
    """
    return formula_programs(defs, lambda name, number: {"name": name, "num": number.try_cast("double")})


# ------------------------------------------------------------- evaluating


def _rendered(text_tokens: Column, kept_names: Column, vals: Column) -> Column:
    """The formula's display tokens joined back together, each kept operand
    replaced by its rendered value of the day (empty text where it is NULL).
    The tokens are split once per calculation, not once per day."""
    return F.array_join(
        F.transform(
            text_tokens,
            lambda t: F.when(
                F.array_contains(kept_names, t), render_number(F.try_element_at(vals, t))
            ).otherwise(t),
        ),
        "",
    )


def _formula_frame(
    tags: DataFrame,
    daily: DataFrame,
    calc_tags: list[str] | None = None,
    reporting: DataFrame | None = None,
    pairs: DataFrame | None = None,
) -> DataFrame:
    """Per (calc_tag, day) of the formula definitions: expression, raw value
    (before non-finite and -0 clean-up), and the inputs needed to explain a
    NULL result."""
    defs = formula_definitions(tags)
    if calc_tags is not None:
        defs = defs.where(F.col("tag").isin(list(calc_tags)))
    cd: CalcDays = calc_days(
        defs.select("tag", F.lit("Custom").alias("calc_type"), "params"),
        daily,
        reporting=reporting,
        pairs=pairs,
    )
    validated = _with_validation(defs).select(
        "calc_tag", "valid", "names", display_tokens(F.col("formula_compact")).alias("text_tokens")
    )
    compiled = compile_formulas(defs)
    per_calc = (
        cd.info.select("calc_tag", F.col("kept.tag").alias("kept_names"))
        .join(validated, "calc_tag")
        .join(compiled, "calc_tag", "left")
    )
    rows = cd.days.join(per_calc, "calc_tag")
    expression = _rendered(F.col("text_tokens"), F.col("kept_names"), F.col("vals"))
    value = lambda x: F.coalesce(x["num"], F.try_element_at(F.col("vals"), x["name"]))
    bound = F.transform("program", lambda x: F.struct(value(x).alias("value"), x["then"].alias("then")))
    return rows.select(
        "calc_tag",
        "day",
        F.nullif(expression, F.lit("")).alias("expression"),
        run_program(bound, DOUBLES).alias("raw"),
        "valid",
        "names",
        "kept_names",
        "vals",
    )


def formula_calcs(
    tags: DataFrame, readings: DataFrame, calc_tags: list[str] | None = None
) -> DataFrame:
    """Every formula (or those of `calc_tags`) evaluated on each of its days.

    value is NULL when the formula is invalid, names an operand without
    readings, meets a NULL value, divides by zero or overflows; -0 becomes 0.
    Columns: calc_tag, day, expression, value.
    """
    f = _formula_frame(tags, daily_values(readings), calc_tags)
    return f.select("calc_tag", "day", "expression", clean_result(F.col("raw")).alias("value"))


def formula_calcs_from_daily(
    tags: DataFrame,
    daily: DataFrame,
    reporting: DataFrame | None = None,
    pairs: DataFrame | None = None,
) -> DataFrame:
    """As `formula_calcs`, from daily values (tag, day, value); optionally
    only for (calc_tag, day) `pairs`, given the tags `reporting` anywhere."""
    f = _formula_frame(tags, daily, reporting=reporting, pairs=pairs)
    return f.select("calc_tag", "day", "expression", clean_result(F.col("raw")).alias("value"))


def render_formulas(tags: DataFrame, readings: DataFrame) -> DataFrame:
    """Each day's formula text with operand values in place of names.

    Columns: calc_tag, day, expression.
    """
    defs = formula_definitions(tags)
    cd = calc_days(defs.select("tag", F.lit("Custom").alias("calc_type"), "params"), daily_values(readings))
    per_calc = cd.info.select("calc_tag", F.col("kept.tag").alias("kept_names")).join(
        defs.select(F.col("tag").alias("calc_tag"), display_tokens(F.col("formula_compact")).alias("text_tokens")),
        "calc_tag",
    )
    expression = _rendered(F.col("text_tokens"), F.col("kept_names"), F.col("vals"))
    return cd.days.join(per_calc, "calc_tag").select(
        "calc_tag", "day", F.nullif(expression, F.lit("")).alias("expression")
    )


def formula_null_causes(tags: DataFrame, readings: DataFrame) -> DataFrame:
    """Why each NULL formula result is NULL: invalid, no_data,
    missing_value, zero_divisor or non_finite (first that applies).

    Columns: calc_tag, day, cause.
    """
    f = _formula_frame(tags, daily_values(readings))
    value = clean_result(F.col("raw"))
    names = F.col("names")
    cause = (
        F.when(~F.col("valid"), "invalid")
        .when(F.exists(names, lambda n: ~F.array_contains(F.col("kept_names"), n)), "no_data")
        .when(F.exists(names, lambda n: F.try_element_at(F.col("vals"), n).isNull()), "missing_value")
        .when(F.col("raw").isNull(), "zero_divisor")
        .otherwise("non_finite")
    )
    return f.where(value.isNull()).select("calc_tag", "day", cause.alias("cause"))
