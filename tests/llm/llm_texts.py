"""Texts that the tests of the corpus operators share."""

from __future__ import annotations

WORDS = "the of and to in that is was for it with as his on be at by had not are but from or have an".split()


def words(n: int, seed: int = 1) -> str:
    """``n`` words that look random but are the same at every run."""
    out, x = [], seed
    for _ in range(n):
        x = (x * 1103515245 + 12345) % 2**31
        out.append(WORDS[x // 65536 % len(WORDS)] + WORDS[x // 3000 % len(WORDS)])
    return " ".join(out)


ODD_TEXTS = [
    None, "", " \n\t ", "one", "One two", "one two three", "one two three", "ÄÖÜ ß 漢字 \U0001f600 e\u0301", "a" * 5000,
    words(300), words(300), words(300) + " changed end", words(300, 2), words(60, 3) + "\n" + words(300)[:900],
    "same line\nsame line\n\nsame line\r\n", "### $$$ ||| " * 30, "a b c a b c a b", words(6000, 4), "x\x00y \x0b z\u00a0w",
]
