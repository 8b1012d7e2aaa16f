"""Pure-Python reference implementation of conversation repair, used as a test oracle."""

import hashlib
import re
from collections.abc import Iterator, Sequence

VALID_ROLE_SEQUENCE = re.compile("(s?(ua)+)?")
_VALID_ROLE_PREFIX = re.compile("s?(ua)*u?")

Turn = tuple[int | None, str | None, str | None]


def find_faults(rows: Sequence[Turn]) -> list[str]:
    """Return the first matching fault for each row, or an empty string if it has none."""
    faults, seen = [], set()
    for _, role, text in rows:
        last_char = (text or "").rstrip(" \t\n\v\f\r")[-1:]
        checks = {"blank": not last_char, "duplicate": (role, text) in seen}
        checks["truncated"] = last_char not in ".!?"
        faults.append(
            next((name for name, has_fault in checks.items() if has_fault), "")
        )
        seen.add((role, text))
    return faults


def enumerate_repairs(
    role_initials: str, faults: Sequence[str]
) -> Iterator[tuple[int, str]]:
    """Yield the cost and audit string of each candidate repair, limiting consecutive insertions."""
    stack = [(0, "", 0, "")]
    while stack:
        n_read, output_roles, cost, audit = stack.pop()
        if n_read == len(faults) and VALID_ROLE_SEQUENCE.fullmatch(output_roles):
            yield cost, audit
        if _VALID_ROLE_PREFIX.fullmatch(output_roles) and not audit.endswith("III"):
            stack += [
                (
                    n_read + (op != "I"),
                    output_roles + role[:1],
                    cost + edit_cost,
                    audit + op,
                )
                for op, edit_cost, role in _candidate_edits(
                    role_initials[n_read:], faults[n_read:]
                )
            ]


def find_best_repair(
    roles: Sequence[str], faults: Sequence[str]
) -> tuple[int, str, tuple[str, ...]]:
    """Return the optimal (cost, audit, output roles) by dynamic programming over the last role."""
    dp = {"": (0, "", ())}
    for i in range(len(roles) + 1):
        edits = list(_candidate_edits(roles[i : i + 1], faults[i : i + 1]))
        for is_insert_pass in [True, True] + [False] * (i < len(roles)):
            prev_dp, dp = dp, dict(dp) if is_insert_pass else {}
            for last_role, (cost, audit, output_roles) in prev_dp.items():
                for op, edit_cost, role in edits:
                    is_valid = not role or last_role + role[0] in (
                        "s",
                        "u",
                        "su",
                        "ua",
                        "au",
                    )
                    if is_valid and (op == "I") == is_insert_pass:
                        state = role[:1] or last_role
                        candidate = cost + edit_cost, audit + op, (*output_roles, role)
                        dp[state] = min(candidate, dp.get(state, candidate))
    return min(
        candidate for last_role, candidate in dp.items() if last_role in ("", "a")
    )


def repair(rows: Sequence[Turn]) -> tuple[tuple, list[tuple[str, str]]]:
    """Return a conversation's report fields (`gaps` to `audit`) and repaired (role, text) pairs."""
    rows = sorted(rows, key=lambda row: [(value is not None, value) for value in row])
    roles = [role or "?" for _, role, _ in rows]
    faults = find_faults(rows)
    turns = {turn for turn, *_ in rows if turn is not None}
    n_gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    n_illegal = sum(
        a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])
    )
    cost, audit, output_roles = find_best_repair(roles, faults)
    texts = iter(text for *_, text in rows)
    messages = [
        (role, "" if op == "I" else next(texts))
        for op, role in zip(audit, output_roles)
    ]
    fault_counts = map(faults.count, ("blank", "duplicate", "truncated"))
    return (n_gaps, *fault_counts, n_illegal, cost, audit), [
        msg for msg in messages if msg[0]
    ]


def digest(messages: Sequence[tuple[str, str]]) -> str:
    """Return the SHA-256 hex digest of a transcript."""
    return hashlib.sha256("\n".join(map(":".join, messages)).encode()).hexdigest()


def _candidate_edits(
    roles: Sequence[str], faults: Sequence[str]
) -> Iterator[tuple[str, int, str]]:
    """Yield (edit code, cost, output role) for each possible next edit of the remaining rows."""
    yield from (("I", 3, role) for role in ("user", "assistant"))
    if faults:
        yield "D", 4, ""
        if faults[0] in ("", "truncated"):
            truncation_penalty = 3 * bool(faults[0])
            yield "K", truncation_penalty, roles[0]
            yield from (
                ("R", 3 + truncation_penalty, role) for role in ("user", "assistant")
            )
