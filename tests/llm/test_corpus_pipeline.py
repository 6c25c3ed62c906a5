"""Pipeline tests on a synthetic corpus seeded with each kind of text that should be removed."""

from __future__ import annotations

from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpus import (
    make_document_table,
    make_documents_df,
    export,
    make_label_table,
    edge_case_rows,
    generate_prose,
)
from yieldmart.sources.scratch import materialize


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    passage = generate_prose(5000, 60)
    clean = {n: generate_prose(n, 200) for n in range(200)} | {
        0: f"{generate_prose(0, 200)}({passage})"
    }
    # A multi-megabyte text, with words merged to limit repetition from the small syllable set.
    clean[199] = generate_prose(199, 700_000).replace("a ", "a").replace("o ", "o")
    low_quality = {n: generate_prose(n).replace(" ", "### ") for n in range(200, 230)}
    toxic = {n: f"{generate_prose(n, 200)} you idiot" for n in range(230, 260)}
    toxic[260] = f"{generate_prose(260, 200)} y0u 1 d 1 0 t"
    duplicates = {300: clean[1], 301: f"{clean[2]} more"}
    overlapping = {400: f"{generate_prose(400, 100)}[{passage}]"}
    rows = [
        *(clean | low_quality | toxic | duplicates | overlapping).items(),
        *edge_case_rows(),
    ]
    labels = make_label_table(
        (n, int(n not in low_quality), int(n in toxic)) for n in range(260)
    )
    corpus_dir = export(tmp_path, labels=labels)

    docs = make_documents_df(spark, rows).withColumns(
        {name: lit("mine") for name in ("kept", "score")}
    )
    input_dtypes, removed_ids = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_ids = {row.doc_id for row in docs.select("doc_id").collect()}
        docs = materialize(stage(spark, docs, corpus_dir), name)
        rows_by_id = {row.doc_id: row for row in docs.collect()}
        removed_ids.append(input_ids - set(rows_by_id))
        assert docs.dtypes == input_dtypes
    assert removed_ids == [
        {*low_quality, 9000, 9001, 9002, 9003, 9004, 9006},
        set(toxic),
        set(duplicates),
        set(),
    ]
    assert docs.count() == len(rows_by_id) and {
        row.kept for row in rows_by_id.values()
    } == {"mine"}
    assert all(rows_by_id[doc_id].text == text for doc_id, text in clean.items())
    assert (rows_by_id[400].text, rows_by_id[400].n_chars) == (
        f"{generate_prose(400, 100)}[]",
        len(rows_by_id[400].text),
    )

    packed_df = corpus_pipeline.pack_sequences(spark, docs, corpus_dir)
    assert {row.doc_id for row in packed_df.collect()} == set(rows_by_id)


def test_empty_corpus_returns_empty_packing_list(spark, tmp_path):
    corpus_dir = export(
        tmp_path, documents=make_document_table([]), labels=make_label_table([])
    )
    assert corpus_pipeline.run(spark, corpus_dir).select("sequence_id").collect() == []
