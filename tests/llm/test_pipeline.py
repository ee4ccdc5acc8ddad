"""Test the pipeline end to end on a synthetic corpus that exercises every stage."""

import corpus_pipeline
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    generate_sentence,
    table,
    with_conflicting_columns,
)

COLUMNS = f"{DOCUMENTS_SCHEMA}, n_chars BIGINT"
FOOTER = generate_sentence("footer", 8)
QUESTION = generate_sentence("question", 15)


def run_stages(spark, tmp_path, documents):
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, [(1, QUESTION)], "item_id BIGINT, text STRING").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    stage_outputs = [
        spark.read.parquet(str(path)) for path in sorted((tmp_path / "out").iterdir())
    ]
    assert [df.dtypes for df in stage_outputs] == [documents.dtypes] * len(
        corpus_pipeline.STAGES
    )
    return [df.collect() for df in stage_outputs]


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    texts = {i: f"{generate_sentence(i, 100)}\n{FOOTER}" for i in range(60)}
    texts |= {
        100: generate_sentence(100, 100).upper(),
        101: None,
        102: "",
        103: generate_sentence(7, 98),
        None: generate_sentence("none", 60),
    }
    texts |= {104: f"{generate_sentence('long', 50_000)} {QUESTION}"}
    rows = [
        (doc_id, text, "en" if doc_id else None, "web", text and len(text) or 0)
        for doc_id, text in texts.items()
    ]
    documents = with_conflicting_columns(
        table(spark, [*rows, rows[5]], COLUMNS), "row document n_lines topic kept words"
    )
    filtered, line_deduped, doc_deduped, decontaminated, sampled = run_stages(
        spark, tmp_path, documents
    )

    def get_doc_ids(stage_rows):
        return sorted((row.doc_id for row in stage_rows), key=repr)

    assert (
        get_doc_ids(filtered)
        == get_doc_ids(line_deduped)
        == sorted([*range(60), 5, 103, 104, None], key=repr)
    )
    assert [row.doc_id for row in line_deduped if FOOTER in row.text] == [0]
    assert all(
        row.n_chars == len(row.text) and row.n_lines == "mine" for row in line_deduped
    )
    assert get_doc_ids(doc_deduped) == sorted([*range(60), 104, None], key=repr)
    assert get_doc_ids(decontaminated) == sorted([*range(60), None], key=repr)
    assert set(sampled) < set(decontaminated) and 15 < len(sampled) < 45


def test_all_stages_handle_empty_corpus(spark, tmp_path):
    assert not any(run_stages(spark, tmp_path, table(spark, [], COLUMNS)))
