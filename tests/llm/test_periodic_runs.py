"""Periodic runs against a scan of every period."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from kestrel.llm.periodic_runs import collapse_periodic_runs, find_runs, longest_lyndon_words, run_digests
from tests.llm.samples import ODD_TEXTS, documents, prose, with_clashes


def all_runs(words, least):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at + period - start >= max(least, 3 * period):
                found.setdefault((start, at + period - start), period)
            at += 1
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive(rng, n):
    """Words from a small alphabet, with some stretches repeated several times over."""
    words = []
    while len(words) < n:
        block = [rng.randrange(4) for _ in range(rng.randint(1, 9))]
        words += block * rng.choice([1, 1, 2, 3, 5]) + block[:rng.randint(0, len(block))]
    return words[:n]


def test_lyndon_words_and_runs_match_brute_force():
    rng = random.Random(7)
    for _ in range(400):
        words = repetitive(rng, rng.randint(1, 60))
        kinds = sorted(set(words))
        symbols = [kinds.index(w) for w in words]
        smaller = lambda i: next((j for j in range(i + 1, len(words)) if symbols[j:] < symbols[i:]), len(words))
        assert longest_lyndon_words(symbols, len(kinds)) == [smaller(i) - i for i in range(len(words))]
        assert find_runs(np.array(words, dtype=np.uint64), 6) == all_runs(words, 6)


@pytest.mark.parametrize("least", [24, 7])
def test_documents_with_runs(spark, least):
    rng = random.Random(3)
    names = ["ab", "Ab", "é", "x,y"]
    texts = [" \n".join(names[w] for w in repetitive(rng, 150)) for _ in range(40)]
    texts += [prose(1, 90), prose(2, 30) + "\n" + (prose(3, 20) + " ") * 4 + prose(4, 30), "la " * 5000, "la " * 23, "la " * 24,
              prose(5, 9) * 2, *ODD_TEXTS, texts[0], texts[0]]
    rows = with_clashes(documents(spark, texts), ["runs", "collapsed", "start"])
    got = {r.doc_id: r for r in collapse_periodic_runs(rows, least).collect()}
    digests = {r.doc_id: r for r in run_digests(rows, least).collect()}
    assert len(got) == len(digests) == len(texts)
    for i, text in enumerate(texts):
        words = [w for w in (text or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
        runs = all_runs(words, least)
        repeats = {at for start, length, period in runs for at in range(start + period, start + length)}
        left = " ".join(w for at, w in enumerate(words) if at not in repeats)
        assert [tuple(r) for r in got[i].runs] == runs and got[i].collapsed == left
        d = digests[i]
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        assert (d.n_runs, d.start, d.length, d.period) == (len(runs), *best)
        assert d.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert d.runs_sha256 == hashlib.sha256("".join(f"{a},{b},{c}\n" for a, b, c in runs).encode()).hexdigest()
        assert d.collapsed_sha256 == hashlib.sha256(left.encode()).hexdigest()
    assert collapse_periodic_runs(rows.limit(0), least).count() == 0


def test_a_text_of_several_megabytes(spark):
    text = prose(1, 200_000) + "\n" + (prose(2, 100_000) + "\n") * 3
    row = collapse_periodic_runs(documents(spark, [text, "a b c"])).where("doc_id = 0").first()
    assert len(text) > 3_000_000 and [tuple(r) for r in row.runs] == [(200_000, 300_000, 100_000)]
    assert row.collapsed.split(" ") == text.split()[:300_000]
