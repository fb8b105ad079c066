"""Synthetic text generators and naive reference implementations for testing the operators."""

import os
import random
from itertools import combinations

DOCS_SCHEMA = "doc_id long, text string"
DOCS_WITH_SOURCE_SCHEMA = "doc_id long, text string, source string"


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def random_words(seed, count):
    rng = random.Random(seed)
    return [
        "".join(rng.choices("aeioutnsrl", k=rng.randint(3, 7))) for _ in range(count)
    ]


def random_text(seed, count):
    return " ".join(random_words(seed, count))


def apply_random_edits(text, seed, num_edits):
    """Return ``text`` with random word substitutions, deletions and insertions."""
    rng, words = random.Random(seed), text.split()
    for new_word in random_words(f"edit {seed}", num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = rng.choice(
            [[new_word], [new_word], []]
        )
    return " ".join(words)


def longest_common_subsequence(left, right):
    row = [0] * (len(right) + 1)
    for left_item in left:
        prev_row, row = row, [0]
        for j, right_item in enumerate(right):
            row.append(
                prev_row[j] + 1
                if left_item == right_item
                else max(prev_row[j + 1], row[j])
            )
    return row[-1]


def brute_force_components(nodes, has_edge):
    """Map each node to the smallest node in its connected component by checking all pairs."""
    labels = {node: node for node in nodes}
    for left, right in combinations(nodes, 2):
        if labels[left] != labels[right] and has_edge(left, right):
            min_label, max_label = sorted((labels[left], labels[right]))
            labels = {
                node: min_label if label == max_label else label
                for node, label in labels.items()
            }
    return labels
