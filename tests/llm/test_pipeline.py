import corpus_pipeline
from tagloom.sources.scratch import materialize
from tagloom.sources.tables import table_path
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
)

FOOTER = "all rights reserved by the owners of this site"
BENCHMARK_TEXT = generate_text("item", 30)


def write_data_folder(spark, folder, docs, labels):
    tables = {
        "documents": docs,
        "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
        "benchmark": spark.createDataFrame(
            [(0, BENCHMARK_TEXT)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(table_path(str(folder), name))
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    good_rows = [
        (100 + i, f"{generate_text(i, 200)}\n{FOOTER}", f"site{i}") for i in range(60)
    ]
    spam_rows = [
        (200 + i, generate_text(i, 80).upper().replace(" ", "!! "), "spam")
        for i in range(20)
    ]
    injected_rows = [
        (300, generate_text(0, 199), None),
        (301, f"{generate_text('host', 90)} {BENCHMARK_TEXT}", None),
    ]
    docs = documents(
        spark,
        [*good_rows, *spam_rows, *injected_rows, *make_edge_case_rows()],
        clashing=True,
    )
    folder = write_data_folder(
        spark,
        tmp_path,
        docs,
        [(row[0], int(row in good_rows)) for row in good_rows + spam_rows],
    )

    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_docs, docs = docs, materialize(stage(spark, docs, folder))
        assert tuple(docs.columns) == corpus_pipeline.DOCUMENT_COLUMNS
        dropped_ids[name] = [
            row.doc_id
            for row in input_docs.select("doc_id")
            .exceptAll(docs.select("doc_id"))
            .collect()
        ]
    assert {name: sorted(ids) for name, ids in dropped_ids.items()} == {
        "quality": list(range(200, 220)),
        "line_dedup": [],
        "near_dedup": [4, 300],
        "decontamination": [301],
    }
    assert collect_sorted_rows(docs.filter("doc_id = 100"), "text", "n_chars") == [
        (generate_text(0, 200), len(generate_text(0, 200)))
    ]
    assert collect_sorted_rows(
        corpus_pipeline.pack(spark, docs, folder).filter("piece = 0"), "doc_id"
    ) == collect_sorted_rows(docs, "doc_id")


def test_empty_corpus_produces_no_chunks(spark, tmp_path):
    chunks_df = corpus_pipeline.run(
        spark, write_data_folder(spark, tmp_path, documents(spark, []), [])
    )
    assert chunks_df.count() == 0 and {"doc_id", "sequence_id", "offset"} <= set(
        chunks_df.columns
    )
