"""Pure Python reference implementations of the corpus operators, and synthetic data helpers."""

import random
import re
import string
from collections import Counter

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, (text or "").translate(_ASCII_LOWERCASE_TABLE))


def generate_text(seed, n_words, vocabulary=400):
    """Generate synthetic text with a skewed word frequency distribution."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(n_words))


def apply_random_edits(text, seed, n_edits):
    """Return the text with random words replaced, deleted or duplicated."""
    rng, tokens = random.Random(seed), text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(tokens))
        tokens[index : index + 1] = rng.choice(
            [[], [f"x{rng.randrange(5)}"], [tokens[index]] * 2]
        )
    return " ".join(tokens)


def reference_connected_components(ids, has_edge):
    """Return each row's degree and the minimum ID in its component, by comparing all pairs."""
    neighbours = [[] for _ in ids]
    for i in range(len(ids)):
        for j in range(i):
            if has_edge(i, j):
                neighbours[i].append(j)
                neighbours[j].append(i)
    component_ids = {}
    for node in range(len(ids)):
        if node not in component_ids:
            visited, stack = {node}, [node]
            while stack:
                unvisited = set(neighbours[stack.pop()]) - visited
                visited |= unvisited
                stack += unvisited
            min_id = min(
                (ids[member] for member in visited if ids[member] is not None),
                default=None,
            )
            component_ids |= dict.fromkeys(visited, min_id)
    return [(len(neighbours[node]), component_ids[node]) for node in range(len(ids))]


def bag(rows):
    """Convert a DataFrame or iterable of rows to a multiset for order-insensitive comparison."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))
