"""Column-level helpers: string comparison policy and exact money aggregation."""

from tablewright.functions.money import sum_money
from tablewright.functions.text import CI_AI, ci, ci_equals, first_char_in, smallest_spelling

__all__ = ["CI_AI", "ci", "ci_equals", "first_char_in", "smallest_spelling", "sum_money"]
