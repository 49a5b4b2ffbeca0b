"""Pure-Python reference implementation of repairing one conversation, without the parser."""

import heapq
import re
from collections import Counter
from itertools import pairwise

WHITE_SPACE = " \t\n\v\f\r"


def sort_by_turn(rows: list[tuple]) -> list[tuple]:
    """Sort ``(turn, role, text)`` rows by turn, nulls first. Null roles and texts become empty."""
    filled_rows = [(turn, role or "", text or "") for turn, role, text in rows]
    return sorted(
        filled_rows, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:])
    )


def find_violations(rows: list[tuple]) -> list[str | None]:
    violations = []
    for i, (_, role, text) in enumerate(rows):
        if not text.strip(WHITE_SPACE):
            violations.append("blank")
        elif (role, text) in [row[1:] for row in rows[:i]]:
            violations.append("duplicate")
        else:
            violations.append(
                None if text.rstrip(WHITE_SPACE)[-1] in ".!?" else "truncated"
            )
    return violations


def min_cost_repair(rows: list[tuple]) -> tuple[int, str, list[tuple[str, str]]]:
    """Search edit scripts in ``(cost, audit)`` order until one yields a valid conversation."""
    violations = find_violations(rows)
    queue = [(0, "", 0, [])]
    visited = set()
    while True:
        cost, audit, pos, turns = heapq.heappop(queue)
        role_codes = "".join(role[:1] or "?" for role, _ in turns)
        if pos == len(rows) and re.fullmatch("(s?(ua)+)?", role_codes):
            return cost, audit, turns
        if not re.fullmatch("s?(ua)*u?", role_codes) or (pos, role_codes) in visited:
            continue
        visited.add((pos, role_codes))
        edits = [(2, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if pos < len(rows):
            edits.append((3, "D", 1, []))
        if pos < len(rows) and violations[pos] not in ("blank", "duplicate"):
            penalty, (_, original_role, text) = (
                int(violations[pos] == "truncated"),
                rows[pos],
            )
            edits.append((penalty, "K", 1, [(original_role, text)]))
            edits += [
                (2 + penalty, "R", 1, [(role, text)]) for role in ("user", "assistant")
            ]
        for edit_cost, opcode, n_read, new_turns in edits:
            heapq.heappush(
                queue,
                (cost + edit_cost, audit + opcode, pos + n_read, turns + new_turns),
            )


def expected_repair(rows: list[tuple]) -> tuple[tuple, list[tuple[str, str]]]:
    """Return ``(gaps, blank, duplicate, truncated, illegal, cost, audit)`` and the repaired turns."""
    rows = sort_by_turn(rows)
    turns = {row[0] for row in rows} - {None}
    violation_counts = Counter(find_violations(rows))
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(
        a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)
    )
    cost, audit, repaired = min_cost_repair(rows)
    counts = (violation_counts[name] for name in ("blank", "duplicate", "truncated"))
    return (gaps, *counts, illegal, cost, audit), repaired
