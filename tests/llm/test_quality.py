import numpy as np
import pytest

from starloom.definitions import build_definition_sql
from starloom.llm import quality
from starloom.llm.corpus import read_table
from tests.llm.plain import documents, generate_text, with_conflicting_columns
from tests.support import assert_matches_sql, create_dataframe, collect_sorted_rows

LABEL_SCHEMA = "doc_id long, quality int"


def test_model_is_accurate_and_calibrated_on_holdout_labels(spark, medium_dir):
    docs, labels = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    model = quality.train(
        with_conflicting_columns(docs),
        with_conflicting_columns(labels.filter("doc_id % 3 != 0")),
    )
    scored_df = quality.score_documents(docs, model)
    metrics_df = scored_df.drop("kept", "probability", "tier")
    assert_matches_sql(metrics_df, build_definition_sql("quality_measures"), medium_dir)

    holdout_df = scored_df.join(labels.filter("doc_id % 3 = 0"), "doc_id").filter(
        "NOT base_failed"
    )
    y_true, y_pred, probability = np.array(
        collect_sorted_rows(holdout_df, "quality", "kept", "probability")
    ).T
    assert (y_true == y_pred).mean() >= 0.97
    assert ((probability - y_true) ** 2).mean() <= 0.02
    assert probability.mean() == pytest.approx(y_true.mean(), abs=0.05)


def test_quality_rules_handle_edge_cases(spark):
    phrase = generate_text(1, 9)
    long_text = generate_text(2, 150_000)
    rows = [
        (None, None),
        (1, ""),
        (2, "a#b\x0b😀\xa0é\n \n \na#b\x0b😀\xa0é\nx\r\nx"),
        (3, f"{phrase} {generate_text(3, 42)} {phrase}"),
        (4, f"{phrase} {generate_text(3, 41)} {phrase}"),
        (5, "la " * 20),
        (5, "la " * 20),
        (6, f"{phrase} {long_text} {phrase}"),
    ]
    docs = documents(spark, rows)
    model = quality.train(
        docs,
        create_dataframe(spark, LABEL_SCHEMA, [(3, None), (None, 1), (4, 0), (4, 1)]),
    )
    scored_df = quality.score_documents(docs, model)
    assert collect_sorted_rows(
        scored_df, "doc_id", "n_words", "n_repeat_words", "kept", "probability"
    ) == [
        (None, 0, 0, False, 0.5),
        (1, 0, 0, False, 0.5),
        (2, 6, 0, False, 0.5),
        (3, 60, 18, True, 0.5),
        (4, 59, 18, False, 0.5),
        (5, 20, 20, False, 0.5),
        (5, 20, 20, False, 0.5),
        (6, 150_018, 18, True, 0.5),
    ]
    metric_columns = ("word_chars", "n_symbols", "n_dup_lines")
    assert collect_sorted_rows(scored_df.filter("doc_id = 2"), *metric_columns) == [
        (14, 2, 1)
    ]
    assert collect_sorted_rows(
        quality.filter_by_quality(docs, model)
    ) == collect_sorted_rows(docs.filter("doc_id IN (3, 6)"))
    assert quality.score_documents(documents(spark, []), model).isEmpty()


def test_all_negative_labels_reject_every_document(spark):
    docs = documents(
        spark, [(doc_id, generate_text(doc_id, 30)) for doc_id in range(9)]
    )
    model = quality.train(
        docs,
        create_dataframe(spark, LABEL_SCHEMA, [(doc_id, 0) for doc_id in range(9)]),
    )
    assert quality.filter_by_quality(docs, model).isEmpty()


def test_training_examples_are_deduplicated_by_doc_id(spark):
    docs = documents(spark, [(i % 9, generate_text(i, 30)) for i in range(900)])
    labels = create_dataframe(spark, LABEL_SCHEMA, [(doc_id, 0) for doc_id in range(9)])
    # With n examples, all negative, the odds of the positive class are 1 to n + 1.
    num_examples = round(np.exp(-quality.train(docs, labels, max_rows=5).bias)) - 1
    assert 1 <= num_examples <= 5
