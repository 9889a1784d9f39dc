"""A weighted grammar of conversation repairs in Chomsky normal form, with a CYK chart parser.

The role initials of a well-formed conversation match ``(s?(ua)+)?``. The nonterminal ``(p, q)`` derives the
turns that can be edited to move such a conversation from state p to state q. The binary rules are
``(p, r) -> (p, q) (q, r)``, and the terminal rules keep, relabel or delete one turn. An insertion derives
no turn, so the closure of all insertions is folded into the terminal rules.

A cell stores the minimum ``(cost, edit script)`` of each nonterminal. Every script of a span ends with the edit
of its last turn, so none is a prefix of another, and the minimal scripts of subspans concatenate to the minimal one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass
from string import ascii_lowercase

START, INSTRUCTED, ASKED, ANSWERED, FINISHED = range(5)
TRANSITIONS = [
    (START, "s", INSTRUCTED),
    (START, "u", ASKED),
    (INSTRUCTED, "u", ASKED),
    (ASKED, "a", ANSWERED),
    (ANSWERED, "u", ASKED),
]
# A turn's symbol is its role's initial, or OTHER. Upper case marks a truncated turn.
INITIALS = "sua"
OTHER = "o"
UNUSABLE = "x"
END = "$"
# Every bracketing of a span has the same best derivation, so longer spans can avoid cubic-time parsing:
# they are parsed in chunks of this width, whose root cells become the leaves of another chart.
CHART_WIDTH = 12
MAX_CACHED_SPANS = 20_000

Nonterminal = tuple[int, int]
Derivation = tuple[int, str]
Cell = dict[Nonterminal, Derivation]


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, and the penalty for a truncated turn that is not deleted. Keeping a turn costs 0."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0:
            raise ValueError("No edit may have a negative cost.")


class ChartParser:
    """CYK parser for symbol strings. The chart is memoized by a span's symbols, so identical spans are parsed once."""

    def __init__(self, costs: EditCosts):
        insertions = _insertion_closure(costs)
        symbols = [*INITIALS, *INITIALS.upper(), OTHER, OTHER.upper(), UNUSABLE, END]
        self.leaves = {
            symbol: _min_cost_cell(
                _apply_binary_rules(insertions, _terminal_cell(symbol, costs))
            )
            for symbol in symbols
        }
        self.chart = dict(self.leaves)

    def parse(self, symbols: str) -> Cell:
        """Parse the symbols and return the root cell."""
        if len(self.chart) > MAX_CACHED_SPANS:
            self.chart = dict(self.leaves)
        chunks = (
            symbols[start : start + CHART_WIDTH]
            for start in range(0, len(symbols), CHART_WIDTH)
        )
        return combine_cells([_fill_chart(self.chart, chunk) for chunk in chunks])


def combine_cells(cells: Sequence[Cell]) -> Cell:
    """Combine adjacent cells into one cell that spans them all."""
    while len(cells) > 1:
        chunks = (
            cells[start : start + CHART_WIDTH]
            for start in range(0, len(cells), CHART_WIDTH)
        )
        cells = [
            _fill_chart(
                dict(zip(ascii_lowercase, chunk)), ascii_lowercase[: len(chunk)]
            )
            for chunk in chunks
        ]
    return cells[0]


def _fill_chart(chart: dict[str, Cell], leaves: str) -> Cell:
    """Fill the chart bottom-up, trying every split point of each span, and return the root cell."""
    for length in range(2, len(leaves) + 1):
        for start in range(len(leaves) - length + 1):
            if (span := leaves[start : start + length]) not in chart:
                splits = (
                    _apply_binary_rules(chart[span[:split]], chart[span[split:]])
                    for split in range(1, length)
                )
                chart[span] = _min_cost_cell(
                    entry for entries in splits for entry in entries
                )
    return chart[leaves]


def _apply_binary_rules(
    left: Cell, right: Cell
) -> Iterator[tuple[Nonterminal, Derivation]]:
    """Yield every derivation obtained by applying a binary rule to two adjacent cells."""
    for (source, middle), (cost, edits) in left.items():
        for target in range(FINISHED + 1):
            if right_derivation := right.get((middle, target)):
                yield (source, target), (
                    cost + right_derivation[0],
                    edits + right_derivation[1],
                )


def _min_cost_cell(entries: Iterable[tuple[Nonterminal, Derivation]]) -> Cell:
    cell = {}
    for nonterminal, derivation in entries:
        if nonterminal not in cell or derivation < cell[nonterminal]:
            cell[nonterminal] = derivation
    return cell


def _insertion_closure(costs: EditCosts) -> Cell:
    """Return the cell for an empty span: the minimum-cost insertions that lead from one state to another."""
    cell = {(state, state): (0, "") for state in range(FINISHED)}
    cell |= {
        (source, target): (costs.insert, "I")
        for source, initial, target in TRANSITIONS
        if initial != "s"
    }
    while (next_cell := _min_cost_cell(_apply_binary_rules(cell, cell))) != cell:
        cell = next_cell
    return cell


def _terminal_cell(symbol: str, costs: EditCosts) -> Cell:
    if symbol == END:
        return {(START, FINISHED): (0, ""), (ANSWERED, FINISHED): (0, "")}
    entries = [((state, state), (costs.delete, "D")) for state in range(FINISHED)]
    truncation_penalty = costs.truncated if symbol.isupper() else 0
    for source, initial, target in TRANSITIONS if symbol != UNUSABLE else []:
        if initial == symbol.lower():
            entries.append(((source, target), (truncation_penalty, "K")))
        elif initial != "s":
            entries.append(((source, target), (truncation_penalty + costs.rerole, "R")))
    return _min_cost_cell(entries)
