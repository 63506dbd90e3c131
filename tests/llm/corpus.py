"""A small made-up corpus with copies, near copies, shared passages and odd rows."""

import random

SCHEMA = "doc_id long, text string, lang string, id string, text_crc32 string, row string"


def made_up_texts() -> dict[int, str | None]:
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeorstn") for _ in range(rng.randint(2, 9))) for _ in range(900)]

    def prose(n: int) -> str:
        return "".join(rng.choice(words).capitalize() + rng.choice([" ", " ", " ", ", ", "\n"]) for _ in range(n))

    base, passage, line = prose(260), prose(70), "   A line that Many documents share. "
    texts: dict[int, str | None] = {1: None, 2: "", 3: " \n\t ", 4: "one", 5: "ONE", 6: "two words"}
    for i in range(10, 40):
        texts[i] = prose(rng.randint(5, 300))
    for i in range(40, 52):     # near copies: one copy differs from the base in a few words
        parts = base.split(" ")
        for _ in range(i - 40):
            parts[rng.randrange(len(parts))] = rng.choice(words)
        texts[i] = " ".join(parts)
    for i in range(60, 80):
        texts[i] = prose(rng.randint(1, 80)) + passage + prose(30) + "\n" + line + "\n" + line.upper() + "x" * (i % 3)
    for i in range(80, 88):
        texts[i] = texts[i - 20]
    texts[90] = prose(12_000)   # a very long text that also repeats itself
    texts[91] = "aaaa " * 400 + texts[90][:3_000] + "é–ß " * 60
    texts[92] = "abcdefgh" * 300
    return texts


def rows(texts: dict[int, str | None]) -> list[tuple]:
    return [(i, t, None, "clash", None, "clash") for i, t in texts.items()]
