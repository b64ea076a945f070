"""Small made-up texts for tests of the text operators."""

from __future__ import annotations

import random
import re

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")


def prose(seed: int, n: int) -> str:
    """n invented words."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefghiklmnoprstu") for _ in range(pick.randint(2, 8))) for _ in range(n))


def edited(text: str, seed: int, share: float) -> str:
    """The text with a share of its words replaced."""
    pick = random.Random(seed)
    return " ".join(f"new{pick.randrange(10**6)}" if pick.random() < share else word for word in text.split())


def odd_texts() -> list[str | None]:
    return [None, "", " \n\t ", "one", "one two", "One TWO", "été 日本", "word " * 3000, "..."]
