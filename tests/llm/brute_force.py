"""Brute-force reference implementations of some operators, not intended to scale."""

import re
from itertools import combinations

from xxhash import xxh64_intdigest


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its component, using label propagation."""
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for src, dst in edges:
            if labels[src] != labels[dst]:
                labels[src] = labels[dst] = min(labels[src], labels[dst])
                changed = True
    return labels


def reference_simhash(text, shingle_size=4):
    words = (text or "").encode().lower().split()
    starts = range(max(1, len(words) - shingle_size + 1)) if words else []
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + shingle_size]), 42)
        for start in starts
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_simhash_groups(rows, max_distance=4):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in rows}
    similar_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if (fingerprints[pair[0]] ^ fingerprints[pair[1]]).bit_count() <= max_distance
    ]
    roots = reference_connected_components(fingerprints, similar_pairs)
    return [(doc_id, fingerprints[doc_id], roots[doc_id]) for doc_id in fingerprints]


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(value):
    weighted_digits = (
        digit * (1 + index % 2)
        for index, digit in enumerate(reversed(extract_digits(value)))
    )
    return sum(sum(divmod(term, 10)) for term in weighted_digits) % 10 == 0


BASE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 14 <= len(extract_digits(v)) <= 19 and passes_luhn(v),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_base_spans(text):
    spans = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, is_valid)) in enumerate(BASE_PII_RULES.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]
