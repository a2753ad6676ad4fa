import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from lakeferry.llm.frames import checkpoint_and_cleanup
from tests.compare import assert_same_rows, records
from tests.llm.corpus import (
    create_documents_df,
    replace_random_words,
    generate_text,
    collect_results,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_each_stage_processes_previous_stage_output(spark, tokenizer):
    passage = generate_text(50, 70)
    clean = {i: generate_text(i, 300) for i in range(20)} | {
        20: f"{passage}.",
        None: generate_text(22, 40_000),
    }
    overlapping = {21: f"[{generate_text(21, 200)}|{passage}]"}
    duplicates = {30: clean[3], 31: replace_random_words(clean[4], 1, 2)}
    rejected = {40: None, 41: "", 42: "404 - 500", 43: "漢字かな交じり文 " * 5}
    texts = clean | overlapping | duplicates | rejected
    input_rows = [
        (doc_id, text, None if doc_id in (7, 43) else "xx", None, len(text or ""))
        for doc_id, text in texts.items()
    ]
    docs_df = create_documents_df(spark, [*input_rows, input_rows[0]], SCHEMA)

    deduplicated = clean | {21: overlapping[21].replace(passage, "")}
    expected_by_stage = [
        [*(clean | overlapping | duplicates).items(), (0, clean[0])],
        (clean | overlapping).items(),
        deduplicated.items(),
    ]
    for (_, stage), expected in zip(
        corpus_pipeline.STAGES[:-1], expected_by_stage, strict=True
    ):
        previous_df = docs_df
        docs_df = checkpoint_and_cleanup(stage(spark, docs_df, ""))
        assert docs_df.dtypes == previous_df.dtypes
        assert_same_rows(
            collect_results(docs_df, "doc_id", "text", "n_chars"),
            [(doc_id, text, len(text)) for doc_id, text in expected],
        )

    segments = records(corpus_pipeline.STAGES[-1][1](spark, docs_df, ""))
    for doc_id, text in deduplicated.items():
        token_count = len(tokenizer.encode(text, add_special_tokens=False)) + 1
        assert (
            sum(segment.length for segment in segments if segment.doc_id == doc_id)
            == token_count
        )


def test_empty_input_passes_through_all_stages(spark, tmp_path):
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    pq.write_table(schema.empty_table(), tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
