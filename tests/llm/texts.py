"""Small made-up texts for the operator tests, odd ones included."""

import random

SPACES = [" ", "  ", "\n", "\t", "\r\n", "\x0b", " \x0c"]


def prose(rng: random.Random, n: int, vocabulary: int = 400) -> str:
    """n invented words in sentences and lines, separated by any ASCII white space."""
    out = []
    for k in range(n):
        word = "w" + format(rng.randrange(vocabulary), "x") + rng.choice(["", "", "é", "ß"])
        out.append(word + (". " if k % 9 == 8 else rng.choice(SPACES) if rng.random() < 0.1 else " "))
    return "".join(out)


def odd_documents(seed: int = 5) -> list[tuple]:
    """(doc_id, source, text): NULL, empty and blank texts, copies, ties and junk."""
    rng = random.Random(seed)
    base = prose(rng, 120)
    texts = [None, "", " \n\t ", "one", "a b c", base, base, base.upper(), base + " tail", "Tre " * 90,
             "x y z q", "a | b | c | d\n" * 12, prose(rng, 3000), "end " * 3 + base]
    texts += [prose(rng, rng.randrange(1, 200)) for _ in range(40)]
    return [(n, rng.choice(["web", "code", "books", None, "élan"]), t) for n, t in enumerate(texts)]
