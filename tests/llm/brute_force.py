"""Brute-force reference implementations of the operators. Rows are (doc_id, text, ...) tuples."""

import math
import re
from collections import Counter, defaultdict

import xxhash

ASCII_WHITESPACE = " \t\n\v\f\r"


def rank(doc_id):
    return math.inf if doc_id is None else doc_id


def words(text):
    return re.findall(f"[^{ASCII_WHITESPACE}]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def compute_base_metrics(text):
    tokens = words(text)
    lines = (text or "").split("\n")
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    num_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    non_blank = [line for line in lines if words(line)]
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(tokens) < 10 or 100 * num_repeated > 20 * len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        num_symbols,
        len(non_blank) - len(set(non_blank)),
        num_repeated,
        failed,
    )


def remove_repeated_spans(rows, window=50):
    """Yield (doc_id, size in bytes, removed spans, remaining bytes) for each row."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    first_seen = {}
    for doc_id, text in sorted(texts, key=lambda row: rank(row[0])):
        for start in range(len(text) - window + 1):
            first_seen.setdefault(text[start : start + window], rank(doc_id))
    for doc_id, text in texts:
        mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if first_seen[text[start : start + window]] < rank(doc_id):
                mask[start : start + window] = b"\1" * window
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_removed in zip(text, mask) if not is_removed
        )


def remove_shared_lines(rows):
    """Yield (doc_id, number of lines, dropped line numbers, remaining text) for each row."""
    docs_by_line = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in ascii_lower(text).split("\n"):
            docs_by_line[line.strip(ASCII_WHITESPACE)].add(rank(doc_id))
    for doc_id, text, *_ in rows:
        keys = [line.strip(ASCII_WHITESPACE) for line in ascii_lower(text).split("\n")]
        dropped = [
            i
            for i, key in enumerate(keys)
            if len(key) >= 10 and min(docs_by_line[key]) != rank(doc_id)
        ]
        remaining_lines = [
            line for i, line in enumerate((text or "").split("\n")) if i not in dropped
        ]
        yield doc_id, len(keys), dropped, "\n".join(remaining_lines)


def simhash(text):
    tokens = words(ascii_lower(text))
    shingles = (
        [
            " ".join(tokens[start : start + 4])
            for start in range(max(len(tokens) - 3, 1))
        ]
        if tokens
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    fingerprint = sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return fingerprint - (fingerprint >> 63 << 64)


def connected_components(nodes, has_edge):
    """Map each node to the smallest node in its connected component, given an edge predicate."""
    roots = {}
    for root in sorted(nodes):
        stack = [] if root in roots else [root]
        roots.setdefault(root, root)
        while stack:
            node = stack.pop()
            neighbours = [
                other for other in nodes if other not in roots and has_edge(node, other)
            ]
            roots |= dict.fromkeys(neighbours, root)
            stack += neighbours
    return roots


def within_hamming_distance(max_distance):
    return lambda a, b: ((a ^ b) % 2**64).bit_count() <= max_distance


def find_contamination_offsets(text, items, window=13, substitutions=2, short_window=7):
    tokens = re.findall(r"[^\W_]+", (text or "").lower())
    offsets = set()
    for item in (re.findall(r"[^\W_]+", (item or "").lower()) for item in items):
        width, max_diffs = min(len(item), window), (
            substitutions if len(item) >= window else len(item) >= short_window
        )
        for start in range(len(tokens) - width + 1 if width else 0):
            for item_start in range(len(item) - width + 1):
                if (
                    sum(tokens[start + i] != item[item_start + i] for i in range(width))
                    <= max_diffs
                ):
                    offsets.add(start)
    return sorted(offsets)


def find_high_confidence_spans(text):
    def get_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def passes_luhn(value):
        terms = (digit * (1 + i % 2) for i, digit in enumerate(get_digits(value)[::-1]))
        return sum(sum(divmod(term, 10)) for term in terms) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 12 <= len(get_digits(value)) <= 19 and passes_luhn(value),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(get_digits(value)) <= 15,
        ),
    }
    spans = [
        (*match.span(), pii_type)
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[0])


def apportion_by_highest_quotient(weights, total):
    allocations = [0] * len(weights)
    for _ in range(total if any(weights) else 0):
        allocations[
            max(
                range(len(weights)), key=lambda i: weights[i] / (2 * allocations[i] + 1)
            )
        ] += 1
    return allocations


def compute_capped_targets(sizes, weights, max_epochs=3):
    capped = set()
    while True:
        budget = sum(sizes.values()) - sum(
            max_epochs * sizes[source] for source in capped
        )
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        targets = {
            s: (
                max_epochs * sizes[s]
                if s in capped
                else budget * weights[s] / uncapped_weight
            )
            for s in sizes
        }
        if not (
            over_cap := {
                source
                for source in sizes
                if targets[source] > max_epochs * sizes[source]
            }
        ):
            return targets
        capped |= over_cap
