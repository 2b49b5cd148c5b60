"""Parse and evaluate SPDX licence expressions such as ``(MIT OR GPL-2.0+ WITH Classpath-exception-2.0) AND ISC``."""

import re
from collections.abc import Iterable
from typing import NamedTuple

# Licence terms, ordered from most to least restrictive.
TERMS = (
    "reserved",
    "unknown",
    "non-commercial",
    "no-derivatives",
    "copyleft",
    "weak-copyleft",
    "permissive",
    "free",
)
(
    RESERVED,
    UNKNOWN,
    NON_COMMERCIAL,
    NO_DERIVATIVES,
    COPYLEFT,
    WEAK_COPYLEFT,
    PERMISSIVE,
    FREE,
) = range(len(TERMS))

# Licence families grouped by terms. Labels are assigned to a family by longest prefix match.
_FAMILIES_BY_TERMS = {
    RESERVED: "all-rights-reserved proprietary",
    NON_COMMERCIAL: "cc-by-nc",
    NO_DERIVATIVES: "cc-by-nd",
    COPYLEFT: "agpl cc-by-sa eupl gfdl gpl odbl",
    WEAK_COPYLEFT: "cddl epl lgpl mpl",
    PERMISSIVE: "apache artistic bsd bsl cc-by isc mit psf python zlib",
    FREE: "0bsd cc0 public-domain unlicense wtfpl",
}
_TERMS_BY_FAMILY = {
    family: terms
    for terms, families in _FAMILIES_BY_TERMS.items()
    for family in families.split()
}
_FAMILY_PATTERN = re.compile(
    f"(?:{'|'.join(sorted(_TERMS_BY_FAMILY, key=len, reverse=True))})(?![a-z])"
)

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN_PATTERN = re.compile(r"[a-z0-9]++(?:[.:-][a-z0-9]++)*+\+?|\S")
_VERSION_QUALIFIER_PATTERN = re.compile(r"(?:\+|-only|-or-later)$")
_VERSION_PATTERN = re.compile(r"-[0-9.]+$")


class Grant(NamedTuple):
    """The licence labels in an expression and the least restrictive terms it allows."""

    labels: list[str]
    terms: int


def normalise_license_id(identifier: str) -> str:
    """Strip suffixes that do not affect a lower-case identifier's terms: ``gpl-3.0-or-later`` becomes ``gpl-3``."""
    label = _VERSION_QUALIFIER_PATTERN.sub("", identifier)
    return (
        _VERSION_PATTERN.sub("", label)
        if label.startswith("cc")
        else label.removesuffix(".0")
    )


def get_terms_index(label: str) -> int:
    """Return the index into ``TERMS`` for a licence label."""
    family_match = _FAMILY_PATTERN.match(label)
    return _TERMS_BY_FAMILY[family_match[0]] if family_match else UNKNOWN


def evaluate(line: str) -> Grant | None:
    """Evaluate the expression at the start of a line, ignoring trailing text. Return None if it is malformed.

    ``OR`` takes the less restrictive operand, ``AND`` takes the more restrictive one, and a ``WITH`` exception
    downgrades copyleft to weak copyleft.
    """
    postfix = _to_postfix(match[0] for match in _TOKEN_PATTERN.finditer(line.lower()))
    if postfix is None:
        return None
    labels: list[str] = []
    stack: list[str | int] = []

    def resolve_terms(operand: str | int) -> int:
        if isinstance(operand, int):
            return operand
        labels.append(normalise_license_id(operand))
        return get_terms_index(labels[-1])

    for token in postfix:
        if token not in _PRECEDENCE:
            stack.append(token)
            continue
        right, left = stack.pop(), stack.pop()
        if token != "with":
            stack.append(
                (max if token == "or" else min)(
                    resolve_terms(left), resolve_terms(right)
                )
            )
        elif isinstance(left, str) and isinstance(right, str):
            terms = resolve_terms(left)
            stack.append(WEAK_COPYLEFT if terms == COPYLEFT else terms)
        else:
            return None
    terms = resolve_terms(stack.pop())
    return Grant(sorted(set(labels)), terms)


def _to_postfix(tokens: Iterable[str]) -> list[str] | None:
    """Convert to postfix (shunting-yard), stopping at the first token that cannot extend a complete expression."""
    output = []
    operator_stack = []
    depth = 0
    expects_operand = True
    for token in tokens:
        if expects_operand:
            if token == "(":
                operator_stack.append(token)
                depth += 1
            elif token[0].isascii() and token[0].isalnum() and token not in _PRECEDENCE:
                output.append(token)
                expects_operand = False
            else:
                return None
        elif token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            expects_operand = True
        elif token == ")" and depth:
            while (operator := operator_stack.pop()) != "(":
                output.append(operator)
            depth -= 1
        else:
            break
    return None if expects_operand or depth else output + operator_stack[::-1]
