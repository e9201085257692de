"""Tests for the predefined queries and the pipeline on sample and empty tables."""

import hashlib
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from gatelag.llm import queries
from gatelag.llm.shuffles import materialize
from gatelag.operators.frames import create_small_frame
from tests.comparing import assert_tables_equal, run_sql
from tests.llm import brute_force
from tests.llm.made_up import (
    make_edge_case_rows,
    count_id_text_pairs,
    documents,
    generate_text,
)
from tests.llm.test_token_files import reference_token_ids, get_tokenizer_path

QUERIES = [
    corpus_pipeline.run,
    queries.shard_layout,
    queries.exact_copies,
    queries.near_copies,
    queries.benchmark_overlap,
    queries.quality_draw,
    queries.repeated_passages,
    queries.source_mix,
    queries.language_scores,
    queries.stored_tokens,
]


def run_all_queries(spark, folder):
    """Run all queries in a thread pool, since planning dominates runtime on small tables."""
    with ThreadPoolExecutor(4) as pool:
        return {
            q: pool.submit(lambda q=q: q(spark, str(folder)).toArrow()) for q in QUERIES
        }


@pytest.fixture(scope="module")
def folder(sample_data):
    return sample_data / "sf0.001"


@pytest.fixture(scope="module")
def texts(folder):
    return (
        pq.read_table(folder / "documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


@pytest.fixture(scope="module")
def result_of(spark, folder):
    futures = run_all_queries(spark, folder)
    return lambda query: futures[query].result().sort_by("doc_id")


@pytest.fixture(scope="module")
def empty_results(spark, folder, tmp_path_factory):
    empty_dir = tmp_path_factory.mktemp("empty")
    for name in ("documents.parquet", "labels.parquet", "benchmark.parquet"):
        pq.write_table(pq.read_table(folder / name)[:0], empty_dir / name)
    return run_all_queries(spark, empty_dir)


def columns(table, *names):
    return list(zip(*(table[name].to_pylist() for name in names), strict=True))


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_no_rows(query, empty_results, result_of):
    assert_tables_equal(empty_results[query].result(), result_of(query)[:0])


def test_queries_match_reference_sql(result_of, folder):
    assert_tables_equal(
        result_of(queries.exact_copies), run_sql(queries.EXACT_DUPLICATES_SQL, folder)
    )
    expected_overlap = run_sql(queries.BENCHMARK_OVERLAP_SQL, folder)
    assert_tables_equal(result_of(queries.benchmark_overlap), expected_overlap)


def test_fingerprints_are_hex_encoded(result_of, texts):
    actual = result_of(queries.near_copies)["fingerprint"].to_pylist()
    assert actual == [f"{brute_force.simhash(text):016x}" for text in texts]


def test_repeated_passage_summary_matches_brute_force(result_of, texts):
    actual = columns(
        result_of(queries.repeated_passages), "n_removed", "n_spans", "kept_sha256"
    )
    assert actual == [
        (
            sum(stop - start for start, stop in spans),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for spans, deduped in brute_force.repeats(list(enumerate(texts)), 100).values()
    ]


def test_model_fits_only_training_split_and_beats_baseline_on_holdout(result_of, texts):
    held_out = [zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(texts))]
    train_texts = (
        text for text, is_held_out in zip(texts, held_out) if not is_held_out
    )
    counts = Counter(
        token for text in train_texts for token in [*brute_force.words(text), None]
    )
    actual = result_of(queries.language_scores).to_pandas()
    assert actual.held_out.tolist() == held_out and set(actual.train_tokens) == {
        counts.total()
    }
    expected = [brute_force.unigram_score(text, counts) for text in texts]
    assert np.allclose(
        actual[["n_tokens", "n_known", "base_score"]], expected, rtol=1e-9
    )
    assert actual.score[held_out].sum() > actual.base_score[held_out].sum()


def test_stored_token_summary_matches_reference_tokenizer(result_of, texts):
    token_arrays = [
        np.array([*ids, 0], "<u4")
        for ids in reference_token_ids(texts, get_tokenizer_path())
    ]
    actual = columns(result_of(queries.stored_tokens), "n_tokens", "ids_crc32")
    assert actual == [(len(ids), zlib.crc32(ids)) for ids in token_arrays]


def test_mix_meets_budget_and_shards_are_balanced(result_of, texts):
    mix, shards = (
        result_of(q).to_pandas() for q in (queries.source_mix, queries.shard_layout)
    )
    assert mix["size"].tolist() == [len(brute_force.words(text)) for text in texts]
    assert mix.groupby("source").target.first().sum() == pytest.approx(
        1.5 * mix["size"].sum()
    )
    assert mix.taken.sum() == pytest.approx(
        1.5 * mix["size"].sum(), abs=mix["size"].max() / 2
    )
    sizes = np.bincount(shards.shard, shards["size"])
    assert (
        len(sizes) == 40 and np.abs(sizes - sizes.mean()).max() <= shards["size"].max()
    )


def test_each_pipeline_stage_produces_expected_rows(spark, tmp_path):
    # The spam, near-duplicate and contaminated documents are synthetic.
    clean_rows = [
        (i, generate_text(i, 600), "web" if i % 3 else "books") for i in range(60)
    ]
    spam_rows = [(i, "BUY!! " * 50 + str(i)) for i in range(100, 110)]
    injected_rows = [
        (200, generate_text(1, 600) + " ka"),
        (201, f"{generate_text(201, 300)} {generate_text(777, 12)}"),
    ]
    label_rows = [(i, 1) for i in range(44)] + [(i, 0) for i in range(100, 110)]
    labels_df = create_small_frame(spark, label_rows, "doc_id bigint, quality int")
    benchmark_df = create_small_frame(
        spark, [(1, generate_text(777, 12))], "item_id bigint, text string"
    )
    pq.write_table(labels_df.toArrow(), tmp_path / "labels.parquet")
    pq.write_table(benchmark_df.toArrow(), tmp_path / "benchmark.parquet")

    input_df = docs_df = documents(
        spark, [*clean_rows, *spam_rows, *injected_rows, *make_edge_case_rows()]
    )
    ids = {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)), name)
        pair_counts = count_id_text_pairs(docs_df.drop("shard", "slot"), input_df)
        ids[name] = Counter(doc_id for doc_id, _ in pair_counts.elements())

    assert ids["quality"].keys() >= {*range(60), 200, 201}
    assert not ids["quality"].keys() & {*range(100, 110), 9000, 9001}
    assert ids["quality"] - ids["near_dedup"] == {200: 1, 9005: 1, None: 1}
    assert ids["near_dedup"] - ids["decontamination"] == {201: 1}
    assert ids["mixing"].keys() <= ids["decontamination"].keys()
    assert all(ids["mixing"][doc_id] == 2 for doc_id in range(0, 60, 3))
    assert ids["sharding"] == ids["mixing"]
    assert docs_df.select("shard", "slot").distinct().count() == ids["mixing"].total()
