"""Made-up texts for the tests of corpus operators."""

import random

SYLLABLES = {"en": ["th", "er", "ing", "and", "wh", "on"], "fr": ["eau", "oi", "que", "é", "tre", "ai"]}


def prose(seed: int, words: int, lang: str = "en") -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice(SYLLABLES[lang]) for _ in range(pick.randint(1, 5))) for _ in range(words))


def changed(text: str, seed: int, share: float) -> str:
    """``text`` with about ``share`` of its words replaced."""
    pick = random.Random(seed)
    return " ".join(f"new{pick.randint(0, 10**6)}" if pick.random() < share else word for word in text.split(" "))


#: Id, text and two columns whose names the operators use themselves.
SCHEMA = "doc_id long, text string, doc string, kept int"
