"""The whole corpus pipeline and the licence scan as Spark jobs, on small tables made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from jobscope.llm import licences

WORDS = "job data query cloud model team skill report table shift night coach board chart scale value".split()


def test_pipeline_keeps_one_of_each_clean_text(spark, workdir):
    rng = random.Random(17)
    texts = [" ".join(rng.choices(WORDS, k=80)) for _ in range(600)]
    item = " ".join(rng.choices(WORDS, k=30))
    rows = [(i, text + (" %%%" * 40 if i % 4 == 0 else "")) for i, text in enumerate(texts)]
    rows += [(700, texts[1]), (701, texts[2].replace(" ", "  ")), (702, texts[3] + " more"), (703, f"{texts[5]} {item}"), (704, None), (705, "")]
    spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{workdir}/documents.parquet"
    )
    labels = [(i, int(i % 4 > 0), 0) for i in range(600)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{workdir}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{workdir}/benchmark.parquet")
    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, workdir).collect()}
    assert set(kept) - {704, 705} == {i for i in range(600) if i % 4}
    assert not {704, 705} <= set(kept)
    assert all(r.n_tokens > 0 for i, r in kept.items() if i < 700)


def test_licences_of_a_table(spark):
    rows = [(1, "Released under the MIT License. GNU General Public License"), (2, None), (3, ""), (None, "x" * 50_000)]
    documents = spark.createDataFrame([(*row, "extra") for row in rows], "doc_id long, text string, labels string")
    found = {r.doc_id: r for r in licences.find_licences(documents).collect()}
    assert found[1].base_labels == "gpl,mit" and (found[1].n_base, found[1].first_word, found[1].last_word) == (2, 3, 5)
    assert [(found[i].n_words, found[i].base_labels, found[i].first_word) for i in (2, 3, None)] == [(0, "", None), (0, "", None), (1, "", None)]
    assert licences.find_licences(documents.limit(0)).count() == 0
    own = licences.find_licences(documents, [("ours", "released under the mit license")]).where("doc_id = 1").head()
    assert (own.labels, own.spans) == ("gpl,mit,ours", "ours:0:5")
