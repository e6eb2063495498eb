import pytest

import corpus_pipeline
from starloom.llm.corpus import read_table
from starloom.sources.scratch import materialize
from tests.llm.plain import documents, replace_words
from tests.support import collect_sorted_rows, run_sql

# Fake credential for testing.
SECRET = "token=Zq8Lm3Xw7Rt5Yp2K"


@pytest.fixture(scope="module")
def planted(medium_dir) -> list[tuple]:
    """Return ten clean documents plus rows that exercise each pipeline stage."""
    sql_for_label = """SELECT text FROM documents JOIN labels USING (doc_id)
        WHERE quality = {} AND n_chars BETWEEN 1000 AND 3000 AND NOT regexp_matches(text, '[0-9]')
        AND NOT EXISTS (FROM benchmark WHERE contains(documents.text, benchmark.text))
        ORDER BY doc_id""".format
    clean, low_quality = (
        [text for (text,) in run_sql(sql_for_label(label), medium_dir)[1]]
        for label in (1, 0)
    )
    (benchmark_text,) = run_sql(
        "SELECT text FROM benchmark ORDER BY item_id", medium_dir
    )[1][0]
    texts = dict(enumerate(clean[:10]))
    texts |= {
        20: low_quality[0],
        21: None,
        22: "",
        30: clean[0],
        31: replace_words(clean[1], [50]),
    }
    texts |= {
        40: f"{clean[10]} {benchmark_text}",
        50: f"{clean[11]} {SECRET}",
        None: clean[12],
    }
    rows = [
        (doc_id, text, "en", "src1", len(text or "")) for doc_id, text in texts.items()
    ]
    return [*rows, rows[2], (60, clean[13])]


def test_each_stage_affects_only_its_target_rows(spark, medium_dir, planted):
    docs = input_df = documents(spark, planted)
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        previous_df, docs = docs, materialize(stage(spark, docs, medium_dir))
        assert docs.dtypes == input_df.dtypes
        dropped_df = previous_df.select("doc_id").exceptAll(docs.select("doc_id"))
        dropped_ids[name] = [doc_id for (doc_id,) in collect_sorted_rows(dropped_df)]
    assert dropped_ids == {
        "quality_rules": [20, 21, 22],
        "near_dedup": [2, 30, 31],
        "decontamination": [40],
        "secret_scan": [],
    }
    changed_df = docs.select("doc_id", "text").subtract(
        input_df.select("doc_id", "text")
    )
    assert [
        (doc_id, text[-14:]) for doc_id, text in collect_sorted_rows(changed_df)
    ] == [(50, "token=[SECRET]")]
    assert docs.filter("NOT n_chars <=> length(text)").isEmpty()

    mixed_df = corpus_pipeline.mix_sources(spark, docs, medium_dir)
    word_counts = [
        [len(text.split()) for (text,) in collect_sorted_rows(df, "text")]
        for df in (docs, mixed_df)
    ]
    assert (
        0
        <= sum(word_counts[1]) - round(0.8 * sum(word_counts[0]))
        < 2 * max(word_counts[0])
    )


def test_pipeline_handles_empty_tables(spark, small_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, small_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
