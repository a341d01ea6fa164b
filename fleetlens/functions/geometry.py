"""Exact orientation predicate (side-of-line test) for double-precision coordinates.

Floating-point arithmetic handles nearly every case. Only when the result is within the rounding
error bound is the determinant expanded into twelve doubles whose sum is exact, following Shewchuk
(1997). The functions take and return SQL strings so they can be used inside lambda expressions.
"""

_ROUNDING_BOUND = f"{2.0**-51!r}D"
_UNDERFLOW_BOUND = "1e-300D"
_SPLITTER = f"{2.0**27 + 1!r}D"

# Scaling by a power of two is exact. Products of coordinates up to 1e11 do not overflow, and do
# not underflow unless two nonzero coordinates are both below 1e-260.
_SCALE = f"{2.0**470!r}D"

Point = tuple[str, str]


def is_left_of(point: Point, start: Point, end: Point) -> str:
    """Build SQL testing if `point` is left of the line from `start` to `end` (null if collinear)."""
    (x, y), (x1, y1), (x2, y2) = point, start, end
    det_left = f"(({x2} - {x1}) * ({y} - {y1}))"
    det_right = f"(({y2} - {y1}) * ({x} - {x1}))"
    error_bound = (
        f"{_ROUNDING_BOUND} * (abs({det_left}) + abs({det_right})) + {_UNDERFLOW_BOUND}"
    )
    xs, ys = f"{x1}, -{x1}, {x2}, -{x2}, {x}, -{x}", f"{y2}, {y}, {y}, {y1}, {y1}, {y2}"
    xs, ys = (
        f"transform(array({factors}), _f -> _f * {_SCALE})" for factors in (xs, ys)
    )
    terms = f"flatten(zip_with({xs}, {ys}, (_a, _b) -> {_two_product('_a', '_b')}))"
    return f"IF(abs({det_left} - {det_right}) > {error_bound}, {det_left} > {det_right}, {_most_significant_component(terms)} > 0)"


def _two_product(a: str, b: str) -> str:
    """Build SQL for [rounding error, product] from halves that multiply exactly (Dekker)."""
    a_high, b_high = (
        f"({_SPLITTER} * {v} - ({_SPLITTER} * {v} - {v}))" for v in (a, b)
    )
    a_low = f"({a} - {a_high})"
    b_low = f"({b} - {b_high})"
    residual = (
        f"{a} * {b} - {a_high} * {b_high} - {a_low} * {b_high} - {a_high} * {b_low}"
    )
    return f"array({a_low} * {b_low} - ({residual}), {a} * {b})"


def _two_sum(a: str, b: str) -> str:
    """Build SQL for [rounding error, sum] using Knuth's TwoSum."""
    total = f"({a} + {b})"
    b_virtual = f"({total} - {a})"
    return f"array(({a} - ({total} - {b_virtual})) + ({b} - {b_virtual}), {total})"


def _most_significant_component(terms: str) -> str:
    """Build SQL for a double with the sign of the exact sum of `terms`, or null if the sum is zero.

    The sum is stored as a nonoverlapping expansion of nonzero components in increasing magnitude.
    Each term is added to every component in turn, and the rounding errors become the new
    lower-order components.
    """
    error_and_sum = _two_sum("element_at(_grown, -1)", "_part")
    grow_step = f"concat(slice(_grown, 1, size(_grown) - 1), {error_and_sum})"
    grown_expansion = f"filter(aggregate(_parts, array(_term), (_grown, _part) -> {grow_step}), _p -> _p != 0)"
    expansion = f"aggregate({terms}, CAST(array() AS array<double>), (_parts, _term) -> {grown_expansion})"
    return f"try_element_at({expansion}, -1)"
