"""Synthetic text generators and edge-case documents for the tests."""

import random
import string

from clustally.sources.tables import SCHEMAS

DOCUMENTS_SCHEMA = SCHEMAS["documents"]
CLASHING_COLUMNS = """
    found _found matches score row content position kept shard size node id text_hash words raked
    cell value lang.x spans term toxic verdict
""".split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower_ascii(text):
    return (text or "").translate(_ASCII_LOWER)


def prose(seed, n_words, vocabulary=5000):
    """Generate seeded random text in which about 10% of the words end with a period."""
    rng = random.Random(seed)
    words = (
        f"w{rng.randrange(vocabulary)}x{'.' * (rng.random() < 0.1)}"
        for _ in range(n_words)
    )
    return " ".join(words)


def replace_random_words(text, seed, n_edits):
    """Replace up to ``n_edits`` random words, each with one of three placeholder tokens."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


LONG_TEXT = prose("long", 150_000)
REPEATED_TEXT = prose("repeated", 30)
EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "en", "web", 0),
    (3, " \t\n", "en", None, 3),
    (4, LONG_TEXT, None, "web", len(LONG_TEXT)),
    (5, REPEATED_TEXT, "en", "web", -1),
    (5, REPEATED_TEXT, "en", "web", -1),
    (None, prose("no id", 30), "de", "books", None),
    (-6, "İ ß 𝒳 é \x00   漢字", "de", "books", 14),
]
EDGE_CASE_IDS = [(row[0],) for row in EDGE_CASE_ROWS]
