"""The corpus pipeline on the smallest tables."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_document_columns(spark, odd_dir):
    from rosterlens.session import materialize
    docs = read = spark.read.parquet(f"{odd_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, odd_dir), name)
        assert docs.columns == read.columns and 0 < docs.count() <= read.count()
    packed = corpus_pipeline.pack(spark, docs, odd_dir)
    assert packed.count() == docs.count()


def test_short_hosts_of_one_passage_lose_it(spark, odd_dir):
    """Two thirds to nine tenths of each host repeat; only the document that repeats another almost wholly stays whole."""
    def line(name, n):
        return " ".join(f"{name}{k}" for k in range(n))

    passage, page = line("shared", 100), "\n".join(line(f"page{k}x", 60) for k in range(10))
    texts = [f"{passage}\n{line('a', 20)}", f"{passage}\n{line('b', 20)}", page, f"{page}\nnew end", f"{line('page3x', 60)}\n{line('c', 8)}"]
    docs = spark.createDataFrame([(k, text, len(text)) for k, text in enumerate(texts)], "doc_id long, text string, n_chars long")
    cleaned = corpus_pipeline.drop_repeated_lines(spark, docs, odd_dir)
    assert {row["doc_id"]: row["text"] for row in cleaned.collect()} == {
        0: texts[0], 1: line("b", 20), 2: page, 3: texts[3], 4: line("c", 8)}
    assert {row["doc_id"] for row in corpus_pipeline.keep_one_of_each_group(spark, cleaned, odd_dir).collect()} == {0, 1, 2, 4}
