"""Near-duplicate groups, repeated passages and benchmark items against plain-Python versions."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.llm import near_duplicates as N
from kestrel.llm.components import connected_components
from kestrel.llm.decontamination import find_contamination, without_contamination
from kestrel.llm.line_dedup import remove_repeated_passages
from tests.llm.samples import ODD_TEXTS, documents, prose, shingles, with_clashes, words


def edited(text: str, seed: int, changes: int) -> str:
    rng, parts = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(parts)), changes):
        parts[i] = f"edit{seed}x{i}"
    return " ".join(parts)


def components(texts: list, percent: int) -> list[int]:
    """Smallest reachable position for each text, comparing every pair."""
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    return [find(i) for i in range(len(texts))]


@pytest.fixture(scope="module")
def copies():
    base = prose(1, 300)
    near = [edited(base, s, 2 + s % 4) for s in range(25)]
    chain = [edited(prose(2, 200), 1, 3)]
    for s in range(2, 9):
        chain.append(edited(chain[-1], s, 3))
    far = [prose(s, 60 + s) for s in range(10, 30)]
    return [base, *near, *chain, *far, base, far[0], "a b c", "A  b\nc", *ODD_TEXTS]


@pytest.mark.parametrize("percent", [80, 85])
def test_linked_sets_are_possible_partners(percent):
    rng = np.random.default_rng(percent)
    base = [rng.integers(0, 400, 60) for _ in range(12)]
    sets = [np.unique(np.where(rng.random(60) < share, rng.integers(0, 400, 60), base[i % 12])).astype(np.uint64)
            for i, share in enumerate(rng.choice([0, 0.05, 0.1, 0.2], 150))]
    group, linked = N.possible_partners(sets, percent), 0
    for i, a in enumerate(sets):
        for j in range(i):
            common = len(np.intersect1d(a, sets[j]))
            if 100 * common >= percent * (len(a) + len(sets[j]) - common):
                assert group[i] == group[j]
                linked += 1
    assert linked > 100


def test_texts_from_one_template_are_not_compared():
    rng = np.random.default_rng(1)
    template = np.arange(44)
    sets = [np.sort(np.concatenate([template, rng.integers(10**6, 10**15, 12)])).astype(np.uint64) for _ in range(1000)]
    assert len(set(N.possible_partners(sets, 85).tolist())) == 1000


def test_components_match_all_pairs(spark, copies):
    found = N.near_duplicates(documents(spark, copies)).orderBy("doc_id").collect()
    expected = components(copies, 85)
    assert [r.component_id for r in found] == expected
    assert [r.n_shingles for r in found] == [len(shingles(t)) for t in copies]
    assert [r.kept for r in found] == [i == c for i, c in enumerate(expected)]


def test_components_over_many_blocks_match_all_pairs(spark, copies, monkeypatch):
    monkeypatch.setattr(N, "BLOCK_TEXTS", 4)
    found = N.near_duplicates(documents(spark, copies)).orderBy("doc_id").collect()
    assert [r.component_id for r in found] == components(copies, 85)


def test_one_document_of_each_group_stays(spark):
    base = prose(3, 200)
    texts = [base, edited(base, 1, 2), prose(4, 80), prose(4, 80), None, "", ""]
    rows = documents(spark, texts, ids=[5, 3, 7, 7, None, 1, 1])
    kept = N.without_near_duplicates(with_clashes(rows, ["row_id", "text_hash"])).collect()
    assert sorted(r.doc_id for r in kept if r.doc_id is not None) == [1, 3, 7]
    assert sum(r.doc_id is None for r in kept) == 1
    assert kept[0].row_id == "extra"


def test_connected_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (201, 200)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 140)}, 200: 200, 201: 200}


def test_empty_table_has_no_duplicates(spark):
    empty = documents(spark, [])
    assert N.near_duplicates(empty).count() == 0
    assert N.without_near_duplicates(empty).count() == 0
    assert remove_repeated_passages(empty).count() == 0


def test_linking_compares_every_set_that_is_left():
    sets = [np.arange(0, 100), np.arange(10, 110), np.arange(20, 120), np.arange(500, 600)]
    assert N.link_sets([s.astype(np.uint64) for s in sets], 80).tolist() == [0, 0, 0, 3]


def test_repeated_passages_go_and_first_ones_stay(spark):
    passage = prose(50, 72)
    texts = [prose(51, 60) + "\n" + passage, prose(52, 60) + "\n" + passage + "\n" + prose(53, 30),
             prose(54, 90), passage, passage + "\n" + prose(55, 40) + "\n" + passage, *ODD_TEXTS]
    rows = {r.doc_id: r for r in remove_repeated_passages(
        with_clashes(documents(spark, texts), ["removed_lines", "gone", "doc_key"]).select("*")).collect()}
    assert len(rows) == len(texts)
    assert rows[0].text == texts[0] and rows[2].text == texts[2]
    assert words(rows[1].text) == words(prose(52, 60) + "\n" + prose(53, 30)) and rows[1].removed_words == 72
    assert rows[3].text == "" and words(rows[4].text) == words(prose(55, 40))
    for i in range(5, len(texts)):
        assert rows[i].text == texts[i] and rows[i].removed_words == 0


def without_earlier_runs(texts: list, n: int = 50) -> list[list[str]]:
    """The words of each text that lie in no run of ``n`` words that occurred before."""
    seen, left = set(), []
    for text in texts:
        w = words(text)
        gone = set()
        for i in range(len(w) - n + 1):
            run = tuple(w[i:i + n])
            if run in seen:
                gone |= set(range(i, i + n))
            seen.add(run)
        left.append([x for i, x in enumerate(w) if i not in gone])
    return left


def test_repeated_words_match_every_earlier_run(spark):
    rng, source = random.Random(8), [prose(300 + i, 400).split(" ") for i in range(4)]
    texts = []
    for i in range(80):  # passages that start and end anywhere in a sentence, some just too short
        parts = []
        for _ in range(rng.randint(1, 4)):
            at, n = rng.randint(0, 250), rng.choice([30, 48, 49, 50, 51, 60, 90])
            parts += [prose(1000 * i + len(parts) + 5000, rng.randint(1, 40)), " ".join(rng.choice(source)[at:at + n])]
        texts.append(rng.choice([" ", "\n"]).join(parts))
    texts += ["again and " * 90, prose(400, 7) * 30, prose(401, 130).replace(".", ""), "so " + prose(401, 130).replace(".", ""), *ODD_TEXTS]
    rows = remove_repeated_passages(documents(spark, texts)).orderBy("doc_id").collect()
    expected = without_earlier_runs(texts)
    assert [words(r.text) for r in rows] == expected
    assert [r.removed_words for r in rows] == [len(words(t)) - len(e) for t, e in zip(texts, expected)]
    assert sum(r.removed_words > 0 for r in rows) > 40


def test_passages_go_whole_when_their_first_part_is_more_common(spark):
    start, rest = prose(410, 30), prose(411, 30)
    texts = [start, f"{start} {prose(412, 20)}", f"{start} {rest}", f"{prose(413, 9)} {start} {rest} {prose(414, 9)}"]
    rows = {r.doc_id: r for r in remove_repeated_passages(documents(spark, texts)).collect()}
    assert [rows[i].removed_words for i in range(4)] == [0, 0, 0, 60]
    assert words(rows[3].text) == words(prose(413, 9) + " " + prose(414, 9))


def test_deleted_lines_all_occur_before(spark):
    rng = random.Random(3)
    lines = [prose(1000 + i, 6 + i % 9, per_line=30) for i in range(30)]
    texts = ["\n".join(rng.choice(lines) for _ in range(rng.randint(1, 25))) for _ in range(60)]
    seen = set()
    for row in remove_repeated_passages(documents(spark, texts)).orderBy("doc_id").collect():
        before = [x for x in texts[row.doc_id].split("\n")]
        left = [x for x in (row.text or "").split("\n") if x]
        assert set(before) - set(left) <= seen | set(left)
        seen |= set(before)


def contained(texts, items):
    fold = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    sets = lambda t: {tuple(fold(t)[i:i + 5]) for i in range(len(fold(t)) - 4)}
    return {(i, j) for i, t in enumerate(texts) for have in [sets(t)] for j, item in enumerate(items)
            for want in [sets(item)] if want and 100 * len(want & have) >= 80 * len(want)}


def test_benchmark_items_match_exact_containment(spark):
    items = [prose(70 + i, 12 + 9 * i) for i in range(12)] + ["two words", None, "", prose(70, 12)]
    items[2] = items[2].replace("é", "e")
    texts = [prose(90, 2000) + " " + items[2].upper() + " " + prose(91, 3000), items[0], edited(items[9], 1, 1) + prose(92, 50),
             edited(items[9], 2, 12), items[4].replace(" ", ", "), prose(93, 4000), *ODD_TEXTS]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = with_clashes(documents(spark, texts), ["item_id", "containment"])
    found = find_contamination(rows, benchmark)
    expected = contained(texts, items)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected and len(expected) >= 5
    clean = without_contamination(rows, benchmark)
    assert clean.columns == rows.columns
    assert {r.doc_id for r in clean.collect()} == set(range(len(texts))) - {i for i, _ in expected}
    assert find_contamination(rows, benchmark.limit(0)).count() == 0
    assert without_contamination(rows.limit(0), benchmark).count() == 0
    assert clean.where(F.col("doc_id").isNull()).count() == 0


def test_short_benchmark_items_are_found_in_long_documents(spark):
    items = [" ".join(f"q{i}w{k}" for k in range(1 + i % 14)) for i in range(280)]
    texts = [f"{prose(600 + i, 400)} {item.upper()}, {prose(900 + i, 400)}" for i, item in enumerate(items)]
    texts += ["q3w0 q3w1 apart q3w2 q3w3", "q1w0", "q1w0 q1w1"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = find_contamination(documents(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [*((i, i) for i in range(280)), (282, 1)]
    assert {r.containment for r in found} == {1.0}
