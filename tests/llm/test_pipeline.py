from pyspark.sql import functions as F
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS,
    LABELS,
    documents,
    preserves_other_columns,
    paragraphs,
    generate_text,
)
from tests.support import to_multiset, write_table


def test_each_stage_produces_expected_output(spark, sample_dir):
    passage = generate_text(50, 90)
    texts = {
        1: paragraphs(1, 2, 3),
        # Synthetic toxic text for this test.
        2: f"{generate_text(4, 30)} stupid idiot, pathetic loser",
        3: paragraphs(5, 1, 2, 3, 6),
        4: generate_text(7, 3_000),
        5: generate_text(7, 3_001),
        6: f"first<{passage}>",
        7: f"second({passage})",
    }
    docs_df = documents(spark, texts.items()).withColumn("n_chars", length("text"))
    expected_changes = [
        {2: None},
        {3: paragraphs(5, 6)},
        {5: None},
        {6: "first<>", 7: "second()"},
    ]
    for (_, stage), change in zip(
        corpus_pipeline.STAGES[:-1], expected_changes, strict=True
    ):
        docs_df = spark.createDataFrame(stage(spark, docs_df, sample_dir).toArrow())
        texts = {n: text for n, text in (texts | change).items() if text}
        actual = {row.doc_id: (row.text, row.n_chars) for row in docs_df.collect()}
        assert actual == {n: (text, len(text)) for n, text in texts.items()}
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs_df, sample_dir).collect()
    assert {piece.doc_id for piece in pieces} == set(texts)


def test_removes_shared_passage_of_51_short_words(spark, sample_dir):
    passage, phrase = (
        " ".join(f"{c}{n}" for n in range(k)) for c, k in (("a", 51), ("b", 50))
    )
    assert len(passage) < 400
    rows = [
        (1, f"x {passage} y"),
        (2, f"z {passage}"),
        (3, f"x {phrase} y"),
        (4, f"z {phrase}"),
    ]
    deduped_df = corpus_pipeline.remove_repeated_passages(
        spark, documents(spark, rows), sample_dir
    )
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(
        [(1, "x  y"), (2, "z "), *rows[2:]]
    )


def test_all_stages_handle_edge_case_documents(compiled, odd_docs, sample_dir):
    docs_df = odd_docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = compiled.createDataFrame(
            stage(compiled, docs_df, sample_dir).toArrow()
        )
        assert preserves_other_columns(odd_docs, docs_df)
    pieces = corpus_pipeline.STAGES[-1][1](compiled, docs_df, sample_dir).collect()
    assert sum(piece.start == 0 for piece in pieces) == docs_df.count()


def test_pipeline_packs_all_tokens_of_retained_documents(
    compiled, sample_dir, sample_docs
):
    pieces_df = corpus_pipeline.run(compiled, sample_dir)
    packed = (
        pieces_df.groupBy("doc_id", "doc_tokens")
        .agg(F.sum("length").alias("length"))
        .collect()
    )
    assert all(row.doc_tokens == row.length for row in packed)
    assert 0.7 * len(sample_docs) < len(packed) < 0.9 * len(sample_docs)


def test_empty_tables_return_no_rows(spark, tmp_path):
    write_table(tmp_path, DOCUMENTS, [])
    write_table(tmp_path, LABELS, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
