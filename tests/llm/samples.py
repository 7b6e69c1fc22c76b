"""Small synthetic corpora for the text operator tests."""

import random

DOCUMENT_SCHEMA = "doc_id long, text string"
# Column names the operators use internally, added to test inputs to check for name collisions.
CONFLICTING_COLUMN_NAMES = "key score size count words lines found spans gaps tail fold features label set_id row place host".split()

_SYLLABLES = "ka lo mi nu pe ra si to vu zy gho thu".split()


def words(seed, count: int, syllables=_SYLLABLES) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def make_prose(seed, count: int, syllables=_SYLLABLES) -> str:
    return " ".join(words(seed, count, syllables)) + "."


def apply_random_edits(original: list[str], seed, num_edits: int) -> list[str]:
    """Return a copy of the words with `num_edits` random insertions, deletions or substitutions."""
    rng, result = random.Random(seed), list(original)
    for _ in range(num_edits):
        position, (num_removed, num_added) = rng.randrange(
            len(result) or 1
        ), rng.choice([(0, 1), (1, 0), (1, 1)])
        result[position : position + num_removed] = words(rng.random(), num_added)
    return result


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ONE",
    "É é x \U0001f600 \x00 straße ǅ",
    "x" * 5000,
    "again " * 3000,
    make_prose("long", 30_000),
]
