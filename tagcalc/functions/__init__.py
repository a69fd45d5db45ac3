"""Column expressions shared by the operators."""

from tagcalc.functions.exprs import (
    clean_result,
    day_of,
    finite_or_null,
    midnight,
    render_number,
    split_items,
)
