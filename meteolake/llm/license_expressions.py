"""Evaluate SPDX license expressions, such as ``MIT OR (GPL-2.0 WITH Bison-exception-2.2)``."""

from __future__ import annotations

import re
from enum import IntEnum
from typing import NamedTuple


class RestrictionLevel(IntEnum):
    """License restrictions on reuse, ordered from least to most restrictive."""

    PUBLIC_DOMAIN = 0
    PERMISSIVE = 1
    WEAK_COPYLEFT = 2
    COPYLEFT = 3
    UNKNOWN = 4
    RESTRICTED = 5


# A license family is an SPDX identifier without its version and variant.
_FAMILIES = {
    RestrictionLevel.PUBLIC_DOMAIN: "0bsd cc0 unlicense wtfpl",
    RestrictionLevel.PERMISSIVE: "apache artistic bsd bsl cc-by isc mit postgresql psf python zlib",
    RestrictionLevel.WEAK_COPYLEFT: "cddl epl lgpl mpl ofl",
    RestrictionLevel.COPYLEFT: "agpl cc-by-sa eupl gfdl gpl odbl",
    RestrictionLevel.RESTRICTED: "busl cc-by-nc cc-by-nc-nd cc-by-nc-sa cc-by-nd proprietary sspl",
}
FAMILY_RESTRICTIONS = {
    family: level for level, names in _FAMILIES.items() for family in names.split()
}
OTHER = "other"

_TOKEN = re.compile(r"[ \t]*([()]|[A-Za-z0-9](?:[A-Za-z0-9.:+-]*[A-Za-z0-9+])?)")
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}


class Grant(NamedTuple):
    """An evaluated expression: the lowest restriction level it allows and its license families."""

    terms: RestrictionLevel
    families: frozenset[str]


def _to_grant(operand: Grant | str) -> Grant:
    if isinstance(operand, Grant):
        return operand
    candidates = (
        name
        for name in FAMILY_RESTRICTIONS
        if f"{operand.rstrip('+')}-".startswith(f"{name}-")
    )
    family = max(candidates, key=len, default=OTHER)
    return Grant(
        FAMILY_RESTRICTIONS.get(family, RestrictionLevel.UNKNOWN), frozenset([family])
    )


def _apply_operator(operator: str, left: Grant | str, right: Grant | str) -> Grant:
    """Apply OR (least restrictive), AND (most restrictive) or WITH (copyleft becomes weak copyleft)."""
    if operator == "with":
        if not (isinstance(left, str) and isinstance(right, str)):
            raise ValueError("WITH joins one licence and one exception")
        level, families = _to_grant(left)
        return Grant(
            (
                RestrictionLevel.WEAK_COPYLEFT
                if level is RestrictionLevel.COPYLEFT
                else level
            ),
            families,
        )
    left, right = _to_grant(left), _to_grant(right)
    combine = min if operator == "or" else max
    return Grant(combine(left.terms, right.terms), left.families | right.families)


def evaluate(text: str, start: int = 0) -> tuple[Grant, str]:
    """Evaluate the expression at ``start`` and return its grant and source text.

    Uses the shunting-yard algorithm. Parsing is case-insensitive and stops at the end of the line
    or before the first unexpected token. Raises ``ValueError`` if the expression is incomplete.
    """
    operands: list[Grant | str] = []
    operators: list[str] = []

    def reduce_stack(min_precedence: int) -> None:
        while operators and _PRECEDENCE.get(operators[-1], 0) >= min_precedence:
            right = operands.pop()
            operands.append(_apply_operator(operators.pop(), operands.pop(), right))

    end, depth, expects_operand = start, 0, True
    while match := _TOKEN.match(text, end):
        token = match[1].lower()
        if expects_operand and token == "(":
            operators.append(token)
            depth += 1
        elif expects_operand and token != ")" and token not in _PRECEDENCE:
            operands.append(token)
            expects_operand = False
        elif not expects_operand and token in _PRECEDENCE:
            reduce_stack(_PRECEDENCE[token])
            operators.append(token)
            expects_operand = True
        elif not expects_operand and token == ")" and depth:
            reduce_stack(1)
            operators.pop()
            depth -= 1
        else:
            break
        end = match.end()
    if expects_operand or depth:
        raise ValueError("the licence expression is incomplete")
    reduce_stack(1)
    return _to_grant(operands.pop()), text[start:end].strip()
