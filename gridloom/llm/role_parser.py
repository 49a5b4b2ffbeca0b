"""Find the minimum-cost edits that turn a role sequence into a valid conversation by GLR parsing.

The parser (based on Tomita, 1985) explores all actions at once: every reduction, and keeping,
relabelling, deleting or inserting a turn. It uses a graph-structured stack in which branches share
their common prefix. Stacks with the same top state are merged, keeping the lowest
``(cost, audit)``. This is lossless because, in this grammar, the top state alone determines the
valid continuations.
"""

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

END = "$"
# A conversation C is empty, or exchanges X after an optional system turn. Roles use their initials.
GRAMMAR = (
    ("S", "C" + END),
    ("C", ""),
    ("C", "X"),
    ("C", "sX"),
    ("X", "E"),
    ("X", "XE"),
    ("E", "ua"),
)
ROLE_CODES = frozenset("sua")
# Roles that an edit can assign.
ROLES = {"u": "user", "a": "assistant"}
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
BLANK = "blank"
DUPLICATE = "duplicate"
TRUNCATED = "truncated"
START_STATE = 0

# A turn's role code and its defect, or None if it has no defect.
Token = tuple[str, str | None]


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, and the penalty for retaining a truncated turn."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.truncated) < 0 or self.insert < 1:
            raise ValueError(
                "no cost may be negative, and inserting must cost at least 1"
            )


class Node(NamedTuple):
    """A node in the graph-structured stack."""

    state: int
    below: "Node | tuple[()]"


class StackHead(NamedTuple):
    """The top of a stack, with its accumulated cost, edit codes and resulting roles."""

    cost: int
    audit: str
    roles: str
    node: Node


StackHeads = dict[int, StackHead]


class RoleParser:
    """Builds the LR(0) automaton for ``GRAMMAR`` and searches it for minimum-cost repairs.

    ``resting_states`` lists the states that can be on top of the stack between two turns.
    """

    def __init__(self, costs: EditCosts = EditCosts()):
        self._costs = costs
        self._moves: list[dict[str, int]] = []
        self._reductions: list[list[tuple[str, int]]] = []
        # One representative stack per state, with that state on top.
        self._stacks = [Node(START_STATE, ())]
        states = [_closure({(*GRAMMAR[0], 0)})]
        for state, items in enumerate(states):
            transitions = {}
            for symbol in sorted({rhs[dot : dot + 1] for _, rhs, dot in items} - {""}):
                next_items = _closure(
                    {
                        (lhs, rhs, dot + 1)
                        for lhs, rhs, dot in items
                        if rhs[dot : dot + 1] == symbol
                    }
                )
                if next_items not in states:
                    self._stacks.append(Node(len(states), self._stacks[state]))
                    states.append(next_items)
                transitions[symbol] = states.index(next_items)
            self._moves.append(transitions)
            self._reductions.append(
                [(lhs, dot) for lhs, rhs, dot in items if dot == len(rhs)]
            )
        shift_targets = {
            transitions[role]
            for transitions in self._moves
            for role in ROLE_CODES & transitions.keys()
        }
        self.resting_states = [START_STATE, *sorted(shift_targets)]

    def parse(
        self,
        tokens: Iterable[Token],
        entry_state: int = START_STATE,
        is_final: bool = True,
    ) -> StackHeads:
        """Parse ``tokens`` from ``entry_state`` and return the best head per reachable state.

        If ``is_final``, the conversation ends here and only the accepting state is returned.
        """
        heads = {entry_state: StackHead(0, "", "", self._stacks[entry_state])}
        for token in tokens:
            heads = _merge_heads(
                successor
                for head in self._settled(heads)
                for successor in self._edits(head, *token)
            )
            heads = {
                state: heads[state] for state in self.resting_states if state in heads
            }
        if is_final:
            settled = self._settled(heads)
            heads = _merge_heads(
                successor
                for head in settled
                for successor in self._shift(head, END, "", 0)
            )
        return heads

    def _settled(self, heads: StackHeads) -> Iterable[StackHead]:
        """Expand heads by reductions and insertions. The first head popped per state is optimal."""
        queue, settled = sorted(heads.values()), {}
        while queue:
            head = heapq.heappop(queue)
            if settled.setdefault(head.node.state, head) is not head:
                continue
            for lhs, length in self._reductions[head.node.state]:
                node = head.node
                for _ in range(length):
                    node = node.below
                heapq.heappush(
                    queue, head._replace(node=Node(self._moves[node.state][lhs], node))
                )
            for inserted in self._shift(head, ROLES, INSERT, self._costs.insert):
                heapq.heappush(queue, inserted)
        return settled.values()

    def _edits(
        self, head: StackHead, role_code: str, defect: str | None
    ) -> Iterator[StackHead]:
        yield head._replace(
            cost=head.cost + self._costs.delete, audit=head.audit + DELETE
        )
        if defect not in (BLANK, DUPLICATE):
            penalty = self._costs.truncated if defect == TRUNCATED else 0
            yield from self._shift(head, ROLE_CODES & {role_code}, KEEP, penalty)
            yield from self._shift(head, ROLES, REROLE, penalty + self._costs.rerole)

    def _shift(
        self, head: StackHead, roles: Iterable[str], edit: str, cost: int
    ) -> Iterator[StackHead]:
        transitions = self._moves[head.node.state]
        for role in transitions.keys() & roles:
            node = Node(transitions[role], head.node)
            yield StackHead(
                head.cost + cost, head.audit + edit, head.roles + role, node
            )


def _merge_heads(heads: Iterable[StackHead]) -> StackHeads:
    return {head.node.state: head for head in sorted(heads, reverse=True)}


def _closure(items: set[tuple[str, str, int]]) -> frozenset[tuple[str, str, int]]:
    """Compute the LR(0) closure of a set of ``(lhs, rhs, dot)`` items."""
    next_symbols = {rhs[dot : dot + 1] for _, rhs, dot in items}
    expanded = items | {(lhs, rhs, 0) for lhs, rhs in GRAMMAR if lhs in next_symbols}
    return frozenset(items) if expanded == items else _closure(expanded)
