"""Small documents made up for the tests, with odd rows, and plain-Python versions of words and shingles."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text or ""))


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def shingles(text: str | None) -> set[tuple[str, ...]]:
    w = words(text)
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())


def prose(seed: int, n: int, per_line: int = 12) -> str:
    """``n`` random words in sentences, a few to a line."""
    rng = random.Random(seed)
    made = ["".join(rng.choice(["ba", "do", "ki", "lu", "me", "ra", "sé", "to", "vi", "zu"]) for _ in range(rng.randint(1, 4)))
            for _ in range(n)]
    out = []
    for i in range(0, n, per_line):
        out.append(" ".join(made[i:i + per_line]).capitalize() + ".")
    return "\n".join(" ".join(out[i:i + 2]) for i in range(0, len(out), 2))


def documents(spark, texts: list, ids: list | None = None, sources: list | None = None):
    """A documents table; ids count from 0 and the source is 's' unless given."""
    ids = list(range(len(texts))) if ids is None else ids
    sources = ["s"] * len(texts) if sources is None else sources
    return spark.createDataFrame(
        [(i, t, "en", s, len(t) if t is not None else None) for i, t, s in zip(ids, texts, sources)], SCHEMA)


#: Null, empty and blank texts, single words, non-ASCII text, no line end and many line ends.
ODD_TEXTS = [None, "", " \n\t ", "word", "é ü ß", "one\n\n\n\ntwo", "x" * 5000, "a b c d e", "!!! ??? ###"]


def with_clashes(frame, names: list[str]):
    """The same rows with extra columns that have the names an operator gives to its own."""
    from pyspark.sql import functions as F

    return frame.withColumns({n: F.lit("extra") for n in names})
