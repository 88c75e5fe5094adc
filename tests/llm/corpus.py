"""Synthetic text generators and pure Python reference implementations of the operators."""

import random
import re
import string

from tests.support import make_dataframe

DOCS_SCHEMA = "doc_id long, text string"

_LETTERS = "abcdefghiklmnoprstué"
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_documents(spark, texts):
    """Build a multi-partition DataFrame of documents with IDs starting at 0."""
    return make_dataframe(spark, DOCS_SCHEMA, enumerate(texts)).repartition(3)


def generate_words(seed, num_words):
    """Generate a list of random words, nearly all distinct."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_LETTERS, k=rng.randint(2, 11))) for _ in range(num_words)
    ]


def replace_random_words(words, seed, num_replacements):
    """Return a copy of ``words`` with randomly chosen entries replaced."""
    rng, words = random.Random(seed), list(words)
    for pos in rng.sample(range(len(words)), num_replacements):
        words[pos] = f"x{rng.randrange(10**6)}"
    return words


def tokenize(text):
    return re.findall(r"[^\x20\x09-\x0d]+", (text or "").translate(_LOWER))


def build_shingles(words, width=5):
    if len(words) < width:
        return {tuple(words)} if words else set()
    return set(zip(*(words[offset:] for offset in range(width))))


def meets_jaccard_threshold(a, b, threshold_pct=75):
    return bool(a) and 100 * len(a & b) >= threshold_pct * len(a | b)


def reference_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def levenshtein(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]
