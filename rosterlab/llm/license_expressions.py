"""Licence permissiveness scores and evaluation of and/or/with licence expressions.

A score measures how freely a text may be reused, from 0 (no reuse) to 1 (unconditional reuse).
Scores are a policy for ranking a corpus, not legal advice.
"""

import re
from collections.abc import Iterable, Iterator

UNKNOWN_SCORE = 0.5

# Scores by licence family, keyed by SPDX identifier without the version.
SCORES = {
    "0bsd": 1.0,
    "cc0": 1.0,
    "public-domain": 1.0,
    "unlicense": 1.0,
    "wtfpl": 1.0,
    "afl": 0.9,
    "apache": 0.9,
    "bsd": 0.9,
    "bsl": 0.9,
    "isc": 0.9,
    "mit": 0.9,
    "ncsa": 0.9,
    "psf": 0.9,
    "upl": 0.9,
    "zlib": 0.9,
    "artistic": 0.8,
    "cc-by": 0.8,
    "odc-by": 0.8,
    "cddl": 0.7,
    "epl": 0.7,
    "lgpl": 0.7,
    "mpl": 0.7,
    "ms-pl": 0.7,
    "ofl": 0.7,
    "cc-by-sa": 0.6,
    "eupl": 0.6,
    "gfdl": 0.6,
    "gpl": 0.6,
    "odbl": 0.6,
    "agpl": 0.55,
    "osl": 0.55,
    "cc-by-nd": 0.3,
    "sspl": 0.3,
    "busl": 0.2,
    "cc-by-nc": 0.2,
    "cc-by-nc-sa": 0.2,
    "cc-by-nc-nd": 0.1,
    "proprietary": 0.0,
    "reserved": 0.0,
}

# SPDX exceptions, without the version.
EXCEPTIONS = set(
    "autoconf-exception bison-exception bootloader-exception classpath-exception ecos-exception "
    "font-exception freertos-exception gcc-exception libtool-exception linux-syscall-note "
    "llvm-exception ocaml-lgpl-linking-exception openjdk-assembly-exception "
    "openvpn-openssl-exception qt-gpl-exception qt-lgpl-exception swift-exception "
    "u-boot-exception universal-foss-exception wxwindows-exception".split()
)

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
# An exception raises a licence's score by this fraction of its distance from 1.
_EXCEPTION_SHARE = 0.25


def license_family(identifier: str) -> str:
    """Return the family of a lowercase identifier, e.g. `gpl` for `gpl-2.0-or-later`."""
    name = re.split(r"-\d|\+", identifier)[0]
    unprefixed = name.removeprefix("licenseref-")
    return unprefixed if unprefixed in SCORES else name


def take_known_tokens(tokens: Iterable[str]) -> Iterator[str]:
    """Yield tokens until the first unrecognized one.

    Accepts operators, parentheses and licences. After `with`, only a known exception is accepted.
    """
    previous = None
    for token in tokens:
        is_licence = license_family(token) in SCORES or token.startswith("licenseref-")
        is_known = is_licence or token in ("(", ")", *_PRECEDENCE)
        if not (
            license_family(token) in EXCEPTIONS if previous == "with" else is_known
        ):
            return
        yield token
        previous = token


def to_postfix(tokens: Iterable[str]) -> list[str]:
    """Convert infix tokens to postfix using Dijkstra's shunting-yard algorithm.

    `with` has the highest precedence, then `and`, then `or`. Tags are often followed by prose, so
    parsing stops at the first token that cannot continue the expression. Open parentheses are then
    closed, and a trailing operator with no operand is dropped.
    """
    output = []
    operator_stack = []
    depth = 0
    expects_operand = True
    for token in tokens:
        if expects_operand and token == "(":
            operator_stack.append(token)
            depth += 1
        elif expects_operand and token != ")" and token not in _PRECEDENCE:
            output.append(token)
            expects_operand = False
        elif not expects_operand and token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            expects_operand = True
        elif not expects_operand and token == ")" and depth:
            while (operator := operator_stack.pop()) != "(":
                output.append(operator)
            depth -= 1
        else:
            break
    while expects_operand and operator_stack:
        expects_operand = operator_stack.pop() == "("
    return output + [
        operator for operator in reversed(operator_stack) if operator != "("
    ]


def evaluate(tokens: Iterable[str]) -> tuple[float, set[str]] | None:
    """Return an expression's score and licence labels, or None if there is no expression.

    `or` takes the more permissive score, `and` takes the stricter one, and `with` raises its left
    operand's score unless that is 0. Only tokens accepted by `take_known_tokens` are evaluated.
    """
    stack: list[tuple[float, set[str]]] = []
    for token in to_postfix(take_known_tokens(tokens)):
        if token not in _PRECEDENCE:
            stack.append(
                (
                    SCORES.get(license_family(token), UNKNOWN_SCORE),
                    {license_family(token)},
                )
            )
            continue
        (right, right_labels), (left, labels) = stack.pop(), stack.pop()
        if token == "with":
            stack.append((left and left + (1 - left) * _EXCEPTION_SHARE, labels))
        else:
            # Merge the smaller set into the larger to keep deeply nested expressions cheap.
            smaller_set, labels = sorted([labels, right_labels], key=len)
            labels |= smaller_set
            stack.append(
                (max(left, right) if token == "or" else min(left, right), labels)
            )
    return stack[0] if stack else None
