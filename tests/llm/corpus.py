"""Synthetic test texts and simple reference implementations for checking results."""

import random
import re
from functools import cache

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Two\tWORDS\n",
    "no break em \x1cfile \x85next \x00nul",
    "ÉCOLE école İi 😀 😀 😀 漢字 漢字",
    "<a> | $5 & 10% #x *",
    "same\nsame\nsame\r\n\n\n \n \nsame",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@cache
def _build_vocabulary() -> list[str]:
    syllables = [
        "ka",
        "lo",
        "mir",
        "ten",
        "su",
        "ba",
        "rel",
        "no",
        "vi",
        "dan",
        "po",
        "ske",
    ]
    return [a + b + c for a in syllables for b in syllables for c in ["", *syllables]]


def generate_prose(rng: random.Random, n_words: int) -> str:
    """Generate text that mixes synthetic words with English stop words."""
    stop_words = ["the", "of", "and", "to", "in", "is", "that", "with"]
    pools = [
        stop_words if index % 4 == 1 else _build_vocabulary()
        for index in range(n_words)
    ]
    return " ".join(rng.choice(pool) for pool in pools)


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply up to ``n_edits`` random word substitutions, insertions or deletions."""
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words) + 1)
        inserted = rng.sample(_build_vocabulary(), rng.randrange(2))
        words[index : index + rng.randrange(2)] = inserted
    return " ".join(words)
