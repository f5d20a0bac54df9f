"""End-to-end tests for the corpus pipeline. The documents and the email address are synthetic."""

import pyarrow as pa

import corpus_pipeline
from tests.compare import collect_sorted_rows
from tests.llm.corpus import documents, random_text, replace_random_words, write_table
from tunemart.llm.tables import SCHEMAS
from tunemart.storage.scratch import materialize


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    texts = {doc_id: random_text(doc_id, 120) for doc_id in range(100)}
    texts |= {
        doc_id: random_text(doc_id, 120).replace(" ", " ~~ ")
        for doc_id in range(100, 130)
    }
    item_text = random_text(999, 30)
    texts |= {
        200: texts[0],
        201: replace_random_words(texts[1], 1, 1),
        202: f"{random_text(202, 90)} {item_text}",
        203: None,
        204: "",
    }
    texts[205] = f"{random_text(205, 120)} mail me@example.org"
    write_table(
        tmp_path,
        "labels",
        doc_id=range(130),
        quality=pa.array([1] * 100 + [0] * 30, pa.int32()),
    )
    write_table(tmp_path, "benchmark", item_id=[1], text=[item_text])
    rows = [
        (doc_id, text, None, f"s{doc_id % 3}" if doc_id else None, None)
        for doc_id, text in texts.items()
    ]
    docs = input_df = documents(spark, [*rows, rows[5]], SCHEMAS["documents"])

    remaining_ids, removed_by_stage = set(texts), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == input_df.dtypes
        removed_by_stage.append(
            sorted(
                remaining_ids
                - (remaining_ids := {row.doc_id for row in docs.collect()})
            )
        )
    assert removed_by_stage == [list(range(100, 130)), [200, 201], [202], []]
    assert docs.count() == len(remaining_ids)
    redacted_text = texts[205].replace("me@example.org", "[EMAIL]")
    assert collect_sorted_rows(docs.filter("doc_id = 205"), "text", "n_chars") == [
        (redacted_text, len(redacted_text))
    ]

    def count_words(df):
        return sum(len((row.text or "").split()) for row in df.collect())

    assert (
        abs(
            count_words(corpus_pipeline.mix(spark, docs, str(tmp_path)))
            - 1.5 * count_words(docs)
        )
        < 3 * 120
    )


def test_empty_tables_produce_empty_mix(spark, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
