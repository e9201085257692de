"""Tests for quality filtering by importance resampling."""

import math
from collections import Counter

import pytest

from gatelag.llm.quality import Resampler, ResamplingSettings, build_target_from_labels
from gatelag.operators.frames import create_small_frame
from gatelag.queries.inputs import table
from tests.llm.made_up import (
    make_edge_case_rows,
    count_id_text_pairs,
    documents,
    generate_text,
)

# Synthetic low-quality documents.
LOW_QUALITY_DOCS = [
    (i, generate_text(i, 80).upper().replace(" ", "!! ")) for i in range(100, 130)
]
HIGH_QUALITY_DOCS = [(i, generate_text(i, 200)) for i in range(100)]


def test_predicts_held_out_labels(spark, sample_data):
    corpus_df, labels_df = (
        table(spark, str(sample_data / "sf0.01"), n) for n in ("documents", "labels")
    )
    target_df, fraction = build_target_from_labels(
        corpus_df, labels_df.filter("doc_id % 2 = 0")
    )
    ranked_df = Resampler.fit(corpus_df, target_df).draw(corpus_df, fraction)
    confusion = Counter(
        ranked_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
        .select("quality", "kept")
        .collect()
    )
    assert confusion[1, True] / (confusion[1, True] + confusion[1, False]) > 0.95
    assert confusion[0, False] / (confusion[0, True] + confusion[0, False]) > 0.8


def test_samples_exact_fraction_and_drops_blank_and_low_quality_documents_first(spark):
    rows = [*HIGH_QUALITY_DOCS, *LOW_QUALITY_DOCS, *make_edge_case_rows()]
    input_df = documents(spark, rows)
    fraction = 105 / len(rows)
    resampler = Resampler.fit(input_df, documents(spark, HIGH_QUALITY_DOCS[:50]))
    ranked = sorted(
        resampler.draw(input_df, fraction).collect(), key=lambda row: row.draw_rank
    )
    assert [row.draw_rank for row in ranked] == list(range(1, len(rows) + 1))
    assert [row.kept for row in ranked] == [True] * 105 + [False] * (len(rows) - 105)
    assert [row.doc_id for row in ranked[-4:]] == [None, 9000, 9001, 9002]
    assert not {row.doc_id for row in ranked[:105]} & dict(LOW_QUALITY_DOCS).keys()

    selected = count_id_text_pairs(
        resampler.select(input_df.repartition(5), fraction), input_df
    )
    assert Counter(row[0] for row in selected.elements()) == Counter(
        r.doc_id for r in ranked[:105]
    )


def test_samples_documents_in_proportion_to_weight(spark):
    text_expr = "if(id % 2 = 0, 'a', 'b') AS text"
    corpus_df = spark.range(0, 40_000, 1, 2).selectExpr("id AS doc_id", text_expr)
    target_df = corpus_df.filter("text = 'a' OR doc_id % 8 = 1")
    resampler = Resampler.fit(
        corpus_df, target_df, ResamplingSettings(bucket_bits=8, passage_ngrams=1)
    )
    counts = Counter(
        row.log_weight
        for row in resampler.draw(corpus_df, 0.05).filter("kept").collect()
    )
    low, high = sorted(counts)
    assert math.exp(high - low) == pytest.approx(4, rel=0.05)
    assert counts[high] / counts[low] == pytest.approx(4, rel=0.2)


def test_target_sample_is_capped_but_fraction_uses_all_labels(spark):
    label_rows = [(i, int(i < 8)) for i in range(10)] + [
        (0, 0),
        (10, None),
        (None, 1),
        (777, 1),
    ]
    labels_df = create_small_frame(spark, label_rows, "doc_id bigint, quality int")
    target_df, fraction = build_target_from_labels(
        documents(spark, HIGH_QUALITY_DOCS), labels_df, max_documents=3
    )
    ids = [row.doc_id for row in target_df.collect()]
    assert (
        fraction == pytest.approx(0.7) and len(ids) == 3 and set(ids) < set(range(1, 8))
    )


def test_keeps_all_documents_when_labels_are_empty(spark):
    input_df = documents(spark, make_edge_case_rows())
    target_df, fraction = build_target_from_labels(
        input_df, create_small_frame(spark, [], "doc_id bigint, quality int")
    )
    selected_df = Resampler.fit(input_df, target_df).select(input_df, fraction)
    assert count_id_text_pairs(selected_df, input_df) == Counter(
        row[:2] for row in make_edge_case_rows()
    )
