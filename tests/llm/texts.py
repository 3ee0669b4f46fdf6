"""Small corpora that the tests build; all texts are made up."""

from __future__ import annotations

import random

#: doc_key and anchor clash with names that operators use inside.
SCHEMA = "doc_id long, text string, doc_key string"

WORDS = ["the", "of", "Rain", "river", "été", "naïve", "Straße", "a", "I", "stone", "and,", "fell.",
         "cloud", "it's", "日本", "x1", "42", "***"]


def prose(rng: random.Random, n: int) -> list[tuple[int, str]]:
    """Documents with shared passages, exact copies and near copies."""
    def words(k: int) -> list[str]:
        return [rng.choice(WORDS) + rng.choice(["", "", "s", "er", str(rng.randrange(9))]) for _ in range(k)]

    passages = [words(rng.randrange(30, 70)) for _ in range(4)]
    texts: list[str] = []
    for i in range(n):
        kind = rng.random()
        if texts and kind < 0.15:
            texts.append(rng.choice(texts))
            continue
        if texts and kind < 0.3:
            changed = rng.choice(texts).split(" ")
            changed[rng.randrange(len(changed))] = "changed"
            texts.append(" ".join(changed))
            continue
        own = words(rng.randrange(1, 120))
        if kind < 0.6:
            at = rng.randrange(len(own))
            own[at:at] = rng.choice(passages)
        texts.append("".join(w + rng.choice([" ", " ", " ", " ", "\n"]) for w in own))
    return list(enumerate(texts))


def odd_rows() -> list[tuple[int | None, str | None]]:
    """Nulls, empty texts, white space only, repeated rows and ids, one unit
    over and over, and a text much longer than the others."""
    long = " ".join(f"w{i % 997}" for i in range(30_000))
    return [(None, None), (None, "alone without an id"), (900, None), (901, ""), (902, " \t\n\x0b "),
            (903, "again and again " * 40), (904, "row twice " * 3), (904, "row twice " * 3),
            (905, "one id, first text"), (905, "one id, second text"), (906, long), (907, "a" * 3000),
            (908, " no-break space and \x1c control")]
