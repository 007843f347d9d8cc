"""Small documents for the tests.  All texts, names and numbers are made up."""

from __future__ import annotations

import random

WORDS = {
    "en": "the of and to in is that for with as was on are by this from thing other".split(),
    "de": "der die und das nicht ist mit ein auch sich wird von dem über schön für".split(),
}


def prose(seed: int, words: int, lang: str = "en") -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS[lang]) + draw.choice(["", "ing", "er", "tion", "ly"])
                    for _ in range(words))


def odd_documents() -> list[tuple]:
    """(doc_id, text, lang, source, n_chars, score, digest): nulls, empty, blank and very
    long texts, repeated texts, and columns whose names operators use themselves."""
    long = prose(1, 40_000)
    passage = prose(2, 80)
    texts = [None, "", " \t\n", "a", "!!! ... 12", long, long, "x" * 300_000, prose(3, 60),
             prose(3, 60).upper(), prose(4, 50) + " " + passage, passage + "\n" + prose(5, 50),
             passage, "ab" * 300, "Ünï¢ødé 😀 " * 40, prose(6, 4), prose(6, 4), "\0 nul \0",
             *[prose(100 + i, 120, "de" if i % 2 else "en") for i in range(20)]]
    return [(i, t, None if i % 7 == 3 else "de" if i >= 18 and i % 2 else "en",
             None if i % 5 == 4 else "web", None, "own", "own") for i, t in enumerate(texts)]


SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, score string, "
          "digest string")
