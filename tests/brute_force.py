"""Brute-force reference implementations of the matching algorithms."""

import string

_NORMALIZATION_TABLE = str.maketrans(
    string.ascii_uppercase, string.ascii_lowercase, " \N{NO-BREAK SPACE}"
)


def normalize_text(text: str) -> str:
    return text.translate(_NORMALIZATION_TABLE)


def levenshtein(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component, including itself."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node
