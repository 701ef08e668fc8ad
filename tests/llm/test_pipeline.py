import random

import corpus_pipeline
from bedledger.scratch import materialize
from tests.llm.corpus import (
    document,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
)

# Fake credential, used only for testing.
SECRET = "token = 5e1f09c7b3a2d8465e1f"


def test_each_stage_processes_full_output_of_previous_stage(spark):
    rng = random.Random(11)
    rows = [
        document(n, generate_text(rng, 400, lang), lang, f"source {n % 2}")
        for n, lang in enumerate(["en", "de", "fr"] * 14)
    ]
    rows += [
        document(100, rows[0][1]),
        document(101, rows[3][1].upper()),
        document(102, "1 2 3"),
    ]
    rows += [
        document(103, f"{generate_text(rng, 50)} {SECRET}", source="source 1"),
        *make_edge_case_documents(),
    ]
    docs = make_documents_df(spark, rows, clashing=True)
    outputs = []
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, ""))
        outputs.append(docs.collect())
    identified, deduplicated, redacted, mixed, packed = outputs

    def doc_ids(output):
        return {row.doc_id for row in output}

    valid_ids = {*range(42), 103, 9004, 9005}
    assert valid_ids | {100, 101} <= doc_ids(identified) and not {
        102,
        9000,
        9002,
    } & doc_ids(identified)
    assert doc_ids(identified) - doc_ids(deduplicated) == {100, 101}
    # Edge-case document -7 is a long run of one hex digit, so it is also redacted.
    changed = set(redacted) - set(deduplicated)
    assert doc_ids(changed) == {103, -7} and len(redacted) == len(deduplicated)
    assert all(
        row.text.endswith("<SECRET>") and row.n_chars == len(row.text)
        for row in changed
    )
    assert set(mixed) < set(redacted) and len(mixed) > len(set(mixed))
    assert sum(row.token_start == 0 for row in packed) == len(mixed) and doc_ids(
        packed
    ) == doc_ids(mixed)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    make_documents_df(spark).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
