"""The whole pipeline on documents made up for this test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tests.llm.samples import ODD_TEXTS, documents, prose


def edited(text: str, seed: int, every: int) -> str:
    """``text`` with a word changed about every ``every`` words."""
    rng = random.Random(seed)
    return " ".join(w if rng.randrange(every) else "changed" + str(rng.randrange(999)) for w in text.split(" "))


@pytest.fixture(scope="module")
def mix(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    own = [prose(i, 200) for i in range(20)]
    item = prose(99, 30)
    texts = own + [own[0], edited(own[1], 1, 70), edited(own[2], 2, 60), edited(own[2], 3, 60),
                   prose(50, 150) + "\n" + prose(98, 60), prose(51, 150) + "\n" + prose(98, 60), prose(52, 150) + "\n" + item, *ODD_TEXTS]
    documents(spark, texts).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return texts, {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}


def test_one_of_each_group_stays_whole(mix):
    texts, rows = mix
    assert {0, 1, 2} <= set(rows) and not {20, 21, 22, 23} & set(rows)
    assert all(rows[i].text == texts[i] for i in range(20) if i in rows)


def test_no_remnants_and_no_benchmark_items(mix):
    texts, rows = mix
    assert all(len(r.text.split()) >= 50 for r in rows.values())
    assert set(rows) == {*range(20), 24, 25}
    assert rows[24].text == texts[24] and rows[25].text.strip() == prose(51, 150)  # a shared passage stays in the first


def test_stages_take_an_empty_table(spark, tmp_path):
    docs = documents(spark, [])
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, str(tmp_path)).count() == 0
