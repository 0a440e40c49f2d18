"""Line rules, licences, mixing, URL lists, token files and the two models on small made-up tables."""

from __future__ import annotations

import collections
import datetime as dt
import math
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.llm import licenses as L
from kestrel.llm import recurrent
from kestrel.llm.language_model import score_documents
from kestrel.llm.line_quality import clean_documents, judge_lines
from kestrel.llm.mixing import mix_sources
from kestrel.llm.token_counts import token_counts
from kestrel.llm.toxicity import ToxicityModel, score_toxicity
from kestrel.llm.url_filter import filter_urls, validity_intervals
from tests.llm.samples import ODD_TEXTS, documents, lower, prose, with_clashes, words


def test_quality_counts_match_plain_python(spark):
    texts = [prose(1, 200), prose(2, 30) * 3, "a b c " * 40, "# * x | y\n# * x | y\n\n \n" + prose(3, 60), *ODD_TEXTS]
    rows = with_clashes(documents(spark, texts), ["n_words", "kept", "extra"])
    for r in judge_lines(rows).collect():
        text = texts[r.doc_id] or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
        often = collections.Counter(windows)
        repeated = len({i + k for i, x in enumerate(windows) if often[x] > 1 for k in range(3)})
        full = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(full) - len(set(full)), repeated)
        assert r.base_failed == (len(w) < 50 or 100 * repeated > 50 * len(w))
        assert not (r.base_failed and r.kept)


def test_failed_lines_go_and_documents_that_lose_too_much(spark):
    good = prose(5, 120)
    menu = "Home | News | Sport | Mail | Help"
    texts = [good, good + "\n" + menu + "\nPlease enable JavaScript to read on.", "\n".join([menu] * 3 + [f"{i} | a | b | c" for i in range(40)]),
             " ".join(w + "!!" for w in prose(6, 100).split())]
    kept = {r.doc_id: r for r in clean_documents(documents(spark, texts)).collect()}
    assert set(kept) == {0, 1} and kept[0].text == kept[1].text == good and kept[1].n_chars == len(good)
    assert clean_documents(documents(spark, [])).count() == 0


def test_menus_go_in_any_language_and_headings_stay(spark):
    text = "Наши новости\n" + prose(7, 90) + "\nKapitel 2\n\n" + prose(8, 60)
    menu = "\nInicio\nQuiénes somos\nКонтакты\n"
    kept = {r.doc_id: r.text for r in clean_documents(documents(spark, [text, text + menu + prose(9, 50)])).collect()}
    assert kept == {0: text, 1: text + "\n" + prose(9, 50)}


def test_language_model_learns_from_small_batches():
    """Eight short documents at a time, all alike."""
    document = np.array([5, 6, 7, 8, 9, 10, 11, 0] * 3 + [1])
    counts = np.ones(recurrent.UNITS)
    start = recurrent.initial(counts)
    trainer = recurrent.Trainer(start)
    for _ in range(150):
        trainer.train(np.tile(document, 8), 1)
    score = lambda flat: recurrent.log_likelihoods(flat, document, np.array([0, len(document)]), 1)[0] / len(document)
    assert score(trainer.flat) > -1.5 > score(start)


def test_licences_base_counts_and_labels(spark):
    texts = ["Released under the MIT License. Under\nthe-mit   license!", "cc-by-nc cc by nc", "This work is licensed under the GNU General Public License, version 3.",
             "Apache License, Version 2.0", "The commit license mitten", *ODD_TEXTS]
    rows = {r.doc_id: r for r in L.find_licenses(with_clashes(documents(spark, texts), ["labels", "score"])).collect()}
    assert (rows[0].n_words, rows[0].n_base, rows[0].first_word, rows[0].last_word, rows[0].base_labels) == (9, 2, 1, 5, "mit")
    assert (rows[1].n_base, rows[1].first_word, rows[1].last_word) == (2, 0, 3)
    assert rows[2].labels == "gpl-3" and rows[2].n_base == 0 and rows[2].first_word is None
    assert rows[3].labels == "apache-2" and rows[4].labels == "" and rows[4].score == 0
    for i, t in enumerate(texts):
        assert rows[i].n_words == len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t or "")))


def test_short_notices_with_by_are_found():
    assert L.scan_text(b"This file is covered by the GPL version 3")[5] == "gpl-3"
    assert L.scan_text(b"This file is covered under the GPL version 3")[5] == "gpl-3"


@pytest.mark.parametrize("text,labels", [
    ("licensed under GPLv3", "gpl-3"), ("Licensed under the LGPLv2.1 or later", "lgpl-2.1"), ("licensed under AGPLv3", "agpl-3"),
    ("released under MPLv2", "mpl-2"), ("published by MIT in 1998", ""), ("published by the MIT Press", ""),
    ("covered by the MIT license", "mit"), ("Licensed under the BSL 1.1", "busl-1.1"), ("Licensed under BSL-1.0", "boost-1"),
    ("SPDX-License-Identifier: MIT OR Apache-2.0", "apache-2,mit"), ("The committee met under the bridge", ""),
    ("SPDX-License-Identifier: (GPL-2.0 WITH Classpath-exception-2.0) AND BSD-3-Clause\nimport os", "bsd-3-clause,gpl-2")])
def test_common_notices(text, labels):
    assert L.scan_text(text.encode())[5] == labels


def test_base_phrases_match_plain_python():
    """Random texts of the phrases' own words, so that phrases are often whole, cut off or overlapping."""
    rng = random.Random(11)
    phrases = {tuple(p.split()): label for p, label in L.BASE_PHRASES.items()}
    pieces = [*L.BASE_PHRASES, *{w for p in phrases for w in p}, "é", "MIT", "20", "_"]
    for _ in range(500):
        text = "".join(rng.choice(pieces) + rng.choice([" ", "\n", "-", ". ", ""]) for _ in range(rng.randint(0, 25)))
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        places = [(i, label) for i in range(len(w)) for p, label in phrases.items() if tuple(w[i:i + len(p)]) == p]
        got = L.scan_text(text.encode())
        at = [i for i, _ in places]
        assert got[:5] == (len(w), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in places})))
        assert set(filter(None, got[4].split(","))) <= set(got[5].split(",")) and (got[6] > 0) == bool(got[5])


def test_licences_of_an_empty_table(spark):
    assert L.find_licenses(documents(spark, [])).count() == 0


def test_contained_detections_are_suppressed():
    first, later = L.RULES[0], L.RULES[-1]
    assert L.suppress_contained([(5, 9, later), (0, 20, first), (15, 30, later), (15, 30, later)]) == [(0, 20, first), (15, 30, later)]
    assert L.suppress_contained([(5, 9, first), (0, 20, later)]) == [(0, 20, later), (5, 9, first)]
    assert len(L.RULES) > 200


def targets(sizes: dict) -> dict:
    order = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight, total, full = {s: 1 + i % 3 for i, s in enumerate(order)}, sum(sizes.values()), set()
    while True:
        open_ = [s for s in order if s not in full]
        level = (total - sum(3 * sizes[s] for s in full)) / max(1, sum(weight[s] for s in open_))
        over = {s for s in open_ if weight[s] * level > 3 * sizes[s]}
        if not over:
            return {s: 3 * sizes[s] if s in full else weight[s] * level for s in order}
        full |= over


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(1)
    sources = rng.choices(["a", "b", "B", "é", None, "tiny"], [40, 20, 20, 10, 9, 1], k=900)
    texts = [" ".join(["w"] * rng.randint(0, 60)) + f" {i}" for i in range(900)] + [None, ""]
    rows = documents(spark, texts, sources=sources + ["a", "empty"])
    found = mix_sources(with_clashes(rows, ["target", "size", "rank"])).collect()
    assert len(found) == 902
    sizes, taken = collections.Counter(), collections.Counter()
    for r in found:
        assert r.size == len(words(texts[r.doc_id])) and r.taken <= 3 * r.size and r.taken == r.copies * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
    expected = targets(sizes)
    for r in found:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(expected[r.source])
    assert all(abs(taken[s] - expected[s]) <= 61 for s in sizes)
    again = {r.doc_id: r.taken for r in mix_sources(rows.repartition(7)).collect()}
    assert again == {r.doc_id: r.taken for r in found}
    assert mix_sources(documents(spark, [])).count() == 0


def test_urls_are_judged_by_the_entries_of_their_time(spark):
    rng, day = random.Random(2), lambda d: dt.datetime(2030, 1, 1) + dt.timedelta(days=d)
    domains = ["a.com", "b.a.com", "c.org", "org", "x.c.org"]
    entries = [(rng.choice(["l1", "l2"]), rng.choice(domains), day(rng.randint(0, 300)), rng.random() < 0.6) for _ in range(60)]
    urls = ["https://B.a.com/x", "http://a.com.", "ftp://u:p@x.c.org:21/#", "https://q.com?x=a.com", "no url", None, "http://ba.com"]
    captures = [(i, rng.choice(urls), day(rng.randint(0, 310)) if rng.random() < 0.95 else None, "extra") for i in range(300)]
    changes = spark.createDataFrame(entries + [(None, "a.com", day(1), True)], "list_name string, domain string, changed_at timestamp, listed boolean")
    rows = spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp, lists string")
    found = {r.page_id: r for r in filter_urls(rows, changes).collect()}
    assert len(found) == 300
    for i, url, at, _ in captures:
        name = re.match(r"[a-z]+://(?:[^/?#@]*@)?([^/?#:]+)", lower(url or ""))
        name = name[1].rstrip(".") if name else ""
        active = set()
        for which in ("l1", "l2"):
            for domain in domains:
                past = [(t, on) for n, d, t, on in entries if n == which and d == domain and at and t <= at]
                if past and max(past)[1] and (name == domain or name.endswith("." + domain)):
                    active.add((which, domain))
        assert found[i].lists == sorted({w for w, _ in active}) and found[i].blocked == bool(active)
        assert found[i].domain == max((d for _, d in active), key=len, default=None)
    assert filter_urls(rows.limit(0), changes).count() == 0
    assert not filter_urls(rows, changes.limit(0)).where("blocked").count()
    assert validity_intervals(changes).where("until <= since").count() == 0


def test_urls_over_ten_years_of_changes(spark):
    """A made-up list that adds a domain on even days and removes it on odd ones, and an address in brackets."""
    start = dt.datetime(2020, 1, 1)
    changes = spark.createDataFrame([("ads", d, start + dt.timedelta(days=i), i % 2 == 0) for i in range(3650) for d in ["a.com", "[2001:db8::1]"]],
                                    "list_name string, domain string, changed_at timestamp, listed boolean")
    rows = spark.createDataFrame([(i, "http://[2001:db8::1]:80/" if i % 3 else "http://x.a.com/", start + dt.timedelta(hours=12 * i))
                                  for i in range(7000)], "page_id long, url string, fetched_at timestamp")
    found = filter_urls(rows, changes).collect()
    assert len(found) == 7000 and all(r.blocked == (r.page_id // 2 % 2 == 0) for r in found)


def test_one_large_token_file(spark, tmp_path):
    """Hundreds of blocks, many of them inside one document."""
    rng = np.random.default_rng(1)
    sizes = np.concatenate([rng.integers(0, 30, 20_000), [150_000], rng.integers(0, 30, 1000)])
    ends = np.cumsum(sizes + 1) - 1
    tokens = np.ones(ends[-1] + 1, dtype="<u2")
    tokens[ends] = 0
    tokens.tofile(tmp_path / "all.bin")
    found = token_counts(spark, f"file://{tmp_path}", 0, block_tokens=2000).orderBy("ordinal").toPandas()
    assert found["ordinal"].tolist() == list(range(len(sizes)))
    assert (found["n_tokens"] == sizes).all() and (found["start"] == ends - sizes).all() and found["closed"].all()


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_token_files_round_trip(spark, tmp_path, block):
    lengths = {"a": [3, 0, 0, 11, 1], "b": [0], "c": [25]}
    for name, sizes in lengths.items():
        tokens = [t for n in sizes for t in [7] * n + [9]]
        np.array(tokens if name != "c" else tokens[:-1], dtype="<u2").tofile(tmp_path / f"{name}.bin")
    (tmp_path / "empty.bin").touch()
    found = collections.defaultdict(dict)
    for r in token_counts(spark, f"file://{tmp_path}", 9, block_tokens=block).collect():
        found[r.file.split("/")[-1][0]][r.ordinal] = (r.start, r.n_tokens, r.closed)
    for name, sizes in lengths.items():
        starts = np.cumsum([0] + [n + 1 for n in sizes])
        assert found[name] == {i: (starts[i], n, name != "c") for i, n in enumerate(sizes)}
    assert "e" not in found


def test_language_model_beats_word_counts_on_held_out_text(spark):
    rng = random.Random(4)
    tongues = [["un", "deux", "trois", "le", "la", "et"], ["ein", "zwei", "drei", "der", "die", "und"]]
    texts = []
    for i in range(2500):
        common = tongues[i % 2]
        texts.append(" ".join(rng.choice(common) if rng.random() < 0.9 else f"w{rng.randint(0, 3000)}" for _ in range(rng.randint(5, 120))))
    texts += ODD_TEXTS
    rows = score_documents(with_clashes(documents(spark, texts), ["score", "rest"])).collect()
    held = lambda i: zlib.crc32(str(i).encode()) % 7 == 2
    tokens = [words(t) + [None] for t in texts]
    counts = collections.Counter(w for i, t in enumerate(tokens) if not held(i) for w in t)
    total, distinct = sum(counts.values()), len(counts)
    for r in rows:
        t = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held(r.doc_id), len(t), sum(w in counts for w in t), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in t))
        assert r.score < 0
    assert sum(r.score for r in rows if r.held_out) > 0.9 * sum(r.base_score for r in rows if r.held_out)
    assert score_documents(documents(spark, [])).count() == 0


def test_toxic_documents_are_told_apart(spark):
    # Made-up insults in made-up prose.
    rng, texts, labels = random.Random(5), [], []
    for i in range(700):
        text = prose(2000 + i, 80).split(" ")
        toxic = int(i % 5 == 0)
        for _ in range(6 * toxic):
            text.insert(rng.randrange(len(text)), rng.choice(["grumblewort", "stinkfish", "nitwitted"]))
        texts.append(" ".join(text))
        labels.append((i, toxic))
    texts += ODD_TEXTS
    marks = spark.createDataFrame(labels + [(None, 1), (3, None)], "doc_id long, toxic int")
    rows = score_toxicity(with_clashes(documents(spark, texts), ["score", "toxic"]), marks).collect()
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and r.predicted == (r.score >= 0.7) for r in rows)
    judged = [(r.predicted, labels[r.doc_id][1]) for r in rows if r.held_out and r.doc_id < 700]
    assert np.mean([p == t for p, t in judged]) > 0.95
    assert all(r.predicted == 0 for r in rows if r.doc_id >= 700)
    unlabelled = score_toxicity(documents(spark, texts[:3]), marks.limit(0))
    assert {r.score for r in unlabelled.select(F.col("score")).collect()} == {0.5}


@pytest.mark.parametrize("n_terms, letters", [(300, 7), (40, 3)])
def test_rare_and_short_toxic_terms_are_learned(n_terms, letters):
    # Made-up insults of random letters in made-up prose; each is rare, or too short to have parts.
    rng = random.Random(6)
    terms = ["".join(rng.choices("bcdfghjklmnpqrstvwxyz", k=letters)) for _ in range(n_terms)]
    texts, toxic = [], np.array([int(i % 5 == 0) for i in range(3000)])
    for i, label in enumerate(toxic):
        text = prose(4000 + i, 60).split()
        for _ in range(5 * label):
            text.insert(rng.randrange(len(text)), rng.choice(terms))
        texts.append(" ".join(text).encode())
    found = ToxicityModel(texts[:2000], toxic[:2000]).score(texts[2000:]) >= 0.7
    assert found[toxic[2000:] == 1].mean() > 0.9 and found[toxic[2000:] == 0].mean() < 0.02
