"""The corpus pipeline and its stages on a small folder of tables. All texts are made up for the tests."""

import random

import pytest

import corpus_pipeline

ITEM = " ".join(f"exam{k}" for k in range(40))
LINE = "This notice stands on every page of the site and says nothing new."


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice("the river and a stone of cloud in paper was green for seven over all".split()) + (str(rng.randint(0, 99)) * (k % 3 == 0))
                    for k in range(n))


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    copy = prose(1000, 200)
    texts = {1: prose(1, 500) + " " + ITEM + " " + prose(2, 500), 2: copy, 3: copy + " end", 4: "too short", 5: None}
    texts |= {k: f"{prose(k, 60)}\n{LINE}\nlast words" for k in range(10, 20)}
    rows = [(k, t, "en", "web", len(t or "")) for k, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, 1, 0) for k in range(10, 20)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("i", ITEM), ("short", "river stone")], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages(spark, base):
    docs, texts = spark.read.parquet(f"{base}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, base), "test-stage")
        assert docs.columns == columns
        rows = docs.collect()
        texts[name] = {r["doc_id"]: r["text"] for r in rows}
        assert all(r["n_chars"] == len(r["text"]) for r in rows)
    kept = {1, 2, 3, *range(10, 20)}
    assert set(texts["quality rules"]) == kept
    assert [k for k, t in texts["line dedup"].items() if LINE in t] == [19]
    assert set(texts["near-duplicate removal"]) == kept - {3}
    clean = texts["benchmark decontamination"]
    assert clean[1].split() == (prose(1, 500) + " " + prose(2, 500)).split()  # the whole item goes, however long the document
    assert all(clean[k] == t for k, t in texts["near-duplicate removal"].items() if k != 1)


def test_run(spark, base):
    found = {r["doc_id"]: r["n_tokens"] for r in corpus_pipeline.run(spark, base).collect()}
    assert set(found) == {1, 2, *range(10, 20)} and min(found.values()) > 10
