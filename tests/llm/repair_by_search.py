"""Reference minimum-cost conversation repair that searches all valid role sequences instead of using a grammar."""

import hashlib
import re
from collections import defaultdict
from itertools import pairwise

ROLES = {"u": "user", "a": "assistant"}


def detect_faults(turns):
    faults, seen = [], set()
    for _, role, text in turns:
        stripped = text.strip(" \t\n\v\f\r")
        checks = {
            "blank": not stripped,
            "duplicate": (role, text) in seen,
            "truncated": stripped[-1:] not in ".!?",
        }
        faults.append(next((name for name, applies in checks.items() if applies), None))
        seen.add((role, text))
    return faults


def find_min_cost_repair(turns, faults):
    """Return (cost, edit script, repaired turns) for the minimum-cost repair.

    ``best[n]`` is the cheapest alignment of the turns processed so far with the first n roles of the pattern.
    """
    repairs = []
    for prefix in ("", "s"):
        pattern = prefix + "ua" * (len(turns) + 1)
        best = _apply_insertions({0: (0, "", ())}, pattern)
        for (turn, role, text), fault in zip(turns, faults):
            candidates = defaultdict(list)
            for pos, (cost, edits, repaired) in best.items():
                candidates[pos].append((cost + 3, edits + "D", repaired))
                if fault in ("blank", "duplicate") or pos == len(pattern):
                    continue
                cost += fault == "truncated"
                if role[:1] == pattern[pos]:
                    candidates[pos + 1].append(
                        (cost, edits + "K", (*repaired, (turn, role, text)))
                    )
                if pattern[pos] in ROLES:
                    candidates[pos + 1].append(
                        (
                            cost + 2,
                            edits + "R",
                            (*repaired, (turn, ROLES[pattern[pos]], text)),
                        )
                    )
            best = _apply_insertions(
                {
                    pos: min(options, key=lambda x: x[:2])
                    for pos, options in candidates.items()
                },
                pattern,
            )
        repairs += [
            repair
            for pos, repair in best.items()
            if re.fullmatch("(s?(ua)+)?", pattern[:pos])
        ]
    return min(repairs, key=lambda x: x[:2])


def _apply_insertions(best, pattern):
    for pos, role_code in enumerate(pattern):
        if pos in best and role_code in ROLES:
            cost, edits, repaired = best[pos]
            inserted = (
                cost + 2,
                edits + "I",
                (*repaired, (None, ROLES[role_code], "")),
            )
            best[pos + 1] = min(
                best.get(pos + 1, inserted), inserted, key=lambda x: x[:2]
            )
    return best


def group_and_sort_turns(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn, role or "", text or ""))
    return {
        conv_id: sorted(
            turns, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:])
        )
        for conv_id, turns in conversations.items()
    }


def expected_report_row(conv_id, turns):
    faults = detect_faults(turns)
    turn_numbers = {turn for turn, *_ in turns} - {None}
    cost, edits, repaired = find_min_cost_repair(turns, faults)
    return (
        conv_id,
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(
            first[1][:1] + second[1][:1] not in ("su", "ua", "au")
            for first, second in pairwise(turns)
        ),
        cost,
        edits,
        hashlib.sha256(
            "\n".join(f"{role}:{text}" for _, role, text in repaired).encode()
        ).hexdigest(),
    )
