"""Tests for the five pipeline stages, with one synthetic case per stage. The credential is fake."""

import corpus_pipeline
from repotally.workspace import materialise
from tests.llm.corpus import collect_multiset, generate_prose, with_clashing_columns
from tests.support import get_env_or_skip, make_df


def make_dataset(spark, data_dir, doc_rows, benchmark_rows):
    get_env_or_skip("TOKENIZER_DIR")
    rows = [(doc_id, text, None, len(text or "")) for doc_id, text in doc_rows]
    docs = make_df(
        spark, rows, "doc_id bigint, text string, lang string, n_chars bigint"
    )
    with_clashing_columns(docs).write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, benchmark_rows, "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    original = generate_prose(200, "original")
    benchmark_text = generate_prose(30, "item")
    doc_rows = [
        (1, original),
        (1, original),
        (2, f"{original} And more."),
        (3, " | ".join(generate_prose(80, "menu").split())),
        (4, f"{generate_prose(100, 'leak')} {benchmark_text}"),
        (5, f"{generate_prose(100, 'secret')} Use token=madeup123 here."),
        (6, f"{generate_prose(3000, 'long')}\nHome | News | Shop"),
        (7, None),
        (8, ""),
        (None, generate_prose(60, "no id")),
    ]
    docs = make_dataset(spark, tmp_path, doc_rows, [(0, benchmark_text)])
    schema, doc_ids_by_stage = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialise(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == schema
        assert docs.filter("n_chars <> length(text)").isEmpty()
        doc_ids_by_stage.append(
            [row.doc_id for row in docs.orderBy("doc_id").collect()]
        )
    assert doc_ids_by_stage == [
        [None, 1, 1, 2, 4, 5, 6],
        [None, 1, 4, 5, 6],
        *[[None, 1, 5, 6]] * 2,
    ]

    final_texts = dict(collect_multiset(docs, "doc_id", "text").elements())
    assert final_texts[1] == original and final_texts[6] == generate_prose(3000, "long")
    assert final_texts[5].endswith("Use token=[REDACTED] here.")
    pieces = corpus_pipeline.pack(spark, docs, str(tmp_path)).collect()
    assert {piece.doc_id for piece in pieces} == set(final_texts) and len(pieces) > len(
        final_texts
    )
    assert all(
        len(piece.ids) == 4 * piece.length <= 4 * (4096 - piece.offset)
        for piece in pieces
    )


def test_returns_no_rows_when_all_documents_are_filtered_out(spark, tmp_path):
    make_dataset(spark, tmp_path, [(1, "Too short.")], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
