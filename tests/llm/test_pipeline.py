import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tidewater.llm import packing


def test_stages_keep_the_columns_and_run_to_the_end(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, f"{data_root}/odd")
        assert kept.schema == docs.schema or [f.dataType for f in kept.schema] == [f.dataType for f in docs.schema]
        docs = corpus_pipeline.stored(kept, "stage")
        assert docs.count() > 0
    assert corpus_pipeline.pack(spark, docs, "").count() > 0


def test_near_copies_with_a_few_edits_are_dropped(spark):
    """Three edits in 150 words leave 82 % of the five-word shingles, but under 90 % of the three-word ones."""
    words = [f"w{i}" for i in range(150)]
    edited = [f"e{i}" if i in (30, 70, 110) else w for i, w in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(edited)), (3, "another text")], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.near_duplicates(spark, docs, "").collect()) == [1, 3]


def test_rows_are_removed_one_by_one(spark, scratch):
    """Repeated rows leave one, and a text under the same doc_id as a removed one stays."""
    long = " ".join(f"w{i}" for i in range(80))
    item = "what is the seventh word of this rather long made up question"
    rows = [(1, long), (1, long), (1, "a clean text"), (2, long + " end"), (2, "another clean text"), (3, None), (3, None), (4, f"see: {item}"), (4, "clean")]
    docs = corpus_pipeline.stored(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), "rows")
    texts = lambda df: sorted((r.doc_id, r.text or "") for r in df.collect())
    kept = texts(corpus_pipeline.near_duplicates(spark, docs, ""))
    assert len([t for _, t in kept if t.startswith("w0")]) == 1 and len(kept) == len(rows) - 2
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert texts(corpus_pipeline.benchmark_passages(spark, docs, scratch)) == sorted((d, t or "") for d, t in rows if "seventh" not in (t or ""))


def test_quality_and_line_stages_drop_what_they_should(spark):
    good = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, "a", good, 9), (2, "b", "too short", 9), (3, "c", None, 9), (4, "d", "same words " * 60, 9)]
                                 + [(i, f"s{i}", good, 9) for i in range(5, 25)],
                                 "doc_id long, source string, text string, n_chars int")
    assert [r.doc_id for r in corpus_pipeline.quality_rules(spark, docs, "").orderBy("doc_id").collect()] == [1, *range(5, 25)]
    run = "".join(f"shared line number {i} of a run\n" for i in range(4))
    docs = spark.createDataFrame([(1, "s", run + "own", 9), (2, "s", "mine\n" + run, 9), (3, "s", run, 9)], docs.schema)
    kept = {r.doc_id: r for r in corpus_pipeline.line_runs(spark, docs, "").collect()}
    assert kept.keys() == {1, 2} and kept[1].text == run + "own" and kept[2].text.strip() == "mine"
    assert all(r.n_chars == len(r.text) for r in kept.values())


def test_packing_gives_the_tokens_of_each_text(spark):
    text = "Some words, to be packed: 12 of them or so."
    rows = corpus_pipeline.pack(spark, spark.createDataFrame([(1, text)], "doc_id long, text string"), "").orderBy("start").collect()
    ids = Tokenizer.from_file(packing.default_tokenizer()).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(b"".join(r.ids for r in rows), dtype="<u4").tolist() == [*ids, 1]
