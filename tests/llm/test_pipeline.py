"""The cleaning pipeline keeps clean documents and acts on what its stages find."""

import random

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(9)
    text = lambda n: " ".join(rng.choice("the and of in on with at from house river stone green".split()) + str(rng.randrange(900)) for _ in range(n))
    item, passage = text(30), text(60)
    # made up for the test: clean texts, one without letters, a repeated passage, a near-copy and a benchmark item
    base = text(200)
    texts = [text(100), "123 456", text(40) + "\n" + passage, text(40) + "\n" + passage, base, base.replace(" ", "  ", 1) + " end", text(50) + " " + item, None]
    rows = [(i, t, "en", "s", t and len(t)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    left = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(left) == {0, 2, 3, 4}
    assert passage in left[2].text and passage not in left[3].text and left[3].n_chars == len(left[3].text)
    assert left[0].text == texts[0] and left[0].piece_ids
