"""Tests for language model scoring with a probabilistic suffix tree."""

import math
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from gatelag.llm import buckets, language_model, tree_scoring
from gatelag.llm.language_model import LanguageModel, words_to_symbols
from gatelag.llm.suffix_tree import (
    ENCODED_TEXT_SCHEMA,
    TreeSettings,
    extend_contexts,
    to_encoded_row,
)
from tests.llm import brute_force
from tests.llm.made_up import make_edge_case_rows, documents


def sentence(seed):
    """Generate random tokens and phrases whose last word depends on the word three tokens back."""
    phrases = ["heads", "tails", "left of the road", "right of the river"]
    return " ".join(random.Random(seed).choices(phrases, (4, 4, 1, 1), k=40))


TRAINING_ROWS = [*((i, sentence(i)) for i in range(300)), *make_edge_case_rows()]


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(documents(spark, TRAINING_ROWS))


def encode_text(model, text):
    return words_to_symbols(pa.array(text.split(), pa.string()), model.ranked)


def is_retained(model, context):
    context_hash = np.zeros(1, np.int64)
    for symbol in encode_text(model, context)[::-1]:
        context_hash = extend_contexts(context_hash, np.array([symbol]))
    return model.tree.contexts.filter(f"context = {context_hash[0]}L").count() == 1


def get_probabilities(spark, model, symbols):
    encoded_df = spark.createDataFrame(
        pa.table(to_encoded_row(symbols)), ENCODED_TEXT_SCHEMA
    )
    total_weight = model.token_count + model.word_count + 1
    probabilities_df = tree_scoring.map_probabilities(
        encoded_df,
        model.tree,
        total_weight,
        lambda *args: pa.table({"p": args[-1]}),
        "p double",
    )
    return probabilities_df.toArrow()["p"].to_numpy()


def compute_reference_scores(train_texts, texts):
    """Score texts with a reference suffix tree built from Python dictionaries."""

    def iter_context_token_pairs(text):
        tokens = [None, *brute_force.words(text), None]
        for i in range(1, len(tokens)):
            yield tuple(tokens[max(0, i - 4) : i][::-1]), tokens[i]

    next_counts = defaultdict(Counter)
    priors = {}
    retained = set()
    for text, copies in Counter(train_texts).items():
        for context, token in iter_context_token_pairs(text):
            for length in range(len(context) + 1):
                next_counts[context[:length]][token] += copies
    totals = {context: counts.total() for context, counts in next_counts.items()}

    def compute_divergence(context, prior):
        total = totals[context]
        parent = context[:-1]
        divergence = 0
        for token, n in next_counts[context].items():
            parent_prob = max(next_counts[parent][token] - 1, 1e-9) / (
                totals[parent] - 1
            )
            divergence += (
                n
                / total
                * math.log(((n - 1) / parent_prob + prior) / (total - 1 + prior))
            )
        return round(divergence, 9), prior

    for context, total in totals.items():
        if context and total >= 4:
            best, priors[context] = max(
                compute_divergence(context, 8**power) for power in range(6)
            )
            if best >= max(0.01, 8 / total):
                retained.update(context[: length + 1] for length in range(len(context)))

    def compute_prob(context, token):
        if not context:
            return (next_counts[()][token] + 1) / (
                totals[()] + len(next_counts[()]) + 1
            )
        parent_prob = compute_prob(context[:-1], token)
        if context not in retained:
            return parent_prob
        prior = priors[context]
        return (next_counts[context][token] + prior * parent_prob) / (
            totals[context] + prior
        )

    return [
        sum(math.log10(compute_prob(*pair)) for pair in iter_context_token_pairs(text))
        for text in texts
    ]


def compute_model_scores(spark, model, texts, *score_args):
    scored_df = model.score(documents(spark, list(enumerate(texts))), *score_args)
    return [row.score for row in sorted(scored_df.collect())]


def test_counts_are_exact_with_broadcast_or_joined_vocabulary(spark, model):
    counts = Counter(
        token for row in TRAINING_ROWS for token in [*brute_force.words(row[1]), None]
    )
    assert (model.token_count, model.word_count) == (counts.total(), len(counts))
    rows = [*make_edge_case_rows(), (1, "HEADS never-seen END end"), (2, sentence(999))]
    expected = sorted(
        (str(row[0]), *brute_force.unigram_score(row[1], counts)) for row in rows
    )
    scores = []
    for limit in (100_000, 5):
        scored = model.score(documents(spark, rows), limit).collect()
        actual = sorted((str(row.doc_id), *row[1:]) for row in scored)
        assert [row[:3] for row in actual] == [row[:3] for row in expected]
        assert [row[3] for row in actual] == pytest.approx([row[3] for row in expected])
        scores.append([row[4] for row in actual])
    assert scores[0] == pytest.approx(scores[1]) and all(
        -math.inf < s < 0 for s in scores[0]
    )


def test_retains_only_contexts_more_informative_than_their_suffix(model):
    assert all(
        is_retained(model, context) for context in ("the", "of the", "left of the")
    )
    assert not any(
        is_retained(model, context) for context in ("heads tails", "heads left of the")
    )


@pytest.mark.parametrize("context", ["", "heads", "left of the", "road road the"])
def test_next_token_probabilities_are_positive_and_sum_to_one(spark, model, context):
    words = [row.word for row in model.vocabulary.collect()]
    alphabet = words_to_symbols(pa.array([*words, "never-seen"]), model.ranked)
    texts = np.array([[*encode_text(model, context), symbol, 0] for symbol in alphabet])
    probabilities = get_probabilities(spark, model, texts.ravel()).reshape(texts.shape)[
        :, -2
    ]
    assert probabilities.min() > 0 and probabilities.sum() == pytest.approx(1)


def test_held_out_text_outscores_unigram_baseline_and_corrupted_text(spark, model):
    text = sentence(1000)
    rows = [(1, text), (2, text.replace("road", "river"))]
    original, corrupted = sorted(model.score(documents(spark, rows)).collect())
    probabilities = get_probabilities(
        spark, model, np.array([*encode_text(model, text), 0])
    )
    assert original.score == pytest.approx(np.log10(probabilities).sum())
    assert original.score > original.base_score / 2
    assert original.score > corrupted.score + 2 * text.count("road") > corrupted.score


def test_model_fitted_on_empty_corpus_returns_finite_scores(spark):
    empty_model = LanguageModel.fit(documents(spark, []))
    (row,) = empty_model.score(documents(spark, [(1, "two words")])).collect()
    assert row[:4] == (1, 3, 0, 0.0) and -math.inf < row.score < 0


@pytest.mark.parametrize("hot_share", [TreeSettings().hot_share, 0.05])
def test_rare_words_and_contexts_affect_scores_in_large_corpus(
    spark, monkeypatch, hot_share
):
    monkeypatch.setattr(buckets, "_LEAST_WAVE_ENTRIES", 50_000)
    monkeypatch.setattr(language_model, "_MOST_RANKED_WORDS", 5)
    # Five occurrences are a tiny fraction of this corpus, and these words all share a suffix.
    rare_texts = [f"ask{i}ing of the tell{i}ing" for i in range(200)] * 5
    train_texts = [
        *map(sentence, range(2_000)),
        *rare_texts,
        *(row[1] for row in make_edge_case_rows()),
    ]
    train_df = documents(spark, list(enumerate(train_texts)))
    model = LanguageModel.fit(train_df, TreeSettings(hot_share=hot_share))
    texts = [
        "ask1ing of the tell1ing",
        "ask1ing of the tell2ing",
        sentence(-1),
        *train_texts[1_950:],
    ]
    scores = compute_model_scores(spark, model, texts)
    assert model.token_count > 100_000 and scores[0] > scores[1] + 2
    assert scores == pytest.approx(
        compute_reference_scores(train_texts, texts), rel=1e-9
    )


def test_singleton_ngram_affects_scores_at_any_broadcast_limit(spark, monkeypatch):
    train_texts = [
        *["heads tails " * 500] * 2_100,
        *["left road"] * 20,
        "left river",
        "lake",
    ]
    model = LanguageModel.fit(documents(spark, list(enumerate(train_texts))))
    texts = ["left river", "left lake", "heads tails never-seen left road"]
    scores = compute_model_scores(spark, model, texts)
    assert model.token_count > 2_000_000 and scores[0] > scores[1] + 2
    assert scores == pytest.approx(
        compute_reference_scores(train_texts, texts), rel=1e-9
    )
    monkeypatch.setattr(tree_scoring, "_MOST_SIEVE_CELLS", 1)
    assert all(
        compute_model_scores(spark, model, texts, limit) == scores for limit in (0, 12)
    )


def test_block_does_not_materialize_all_lookup_keys():
    symbols = np.append(np.random.default_rng(0).integers(1, 9, 300_000), 0)
    lookups = tree_scoring._iter_lookup_keys(
        symbols, 4, tree_scoring._Sieve(np.array([-1]))
    )
    tracemalloc.start()
    key_bytes = sum(
        values.nbytes
        for _, values in tree_scoring._resolve_lookups(lookups, np.negative)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert key_bytes > 12 * symbols.nbytes and peak_bytes < 2 * key_bytes


def test_branches_are_pruned_before_they_are_stored(spark):
    train_texts = [*map(sentence, range(300)), *["one two three four five"] * 9]
    train_df = documents(spark, list(enumerate(train_texts)))
    model = LanguageModel.fit(train_df, TreeSettings(hot_share=1))
    stored_df = model.tree.repeated.select("context").distinct()
    assert (
        stored_df.join(model.tree.contexts, "context", "anti").count()
        <= model.word_count + 1
    )
    texts = [sentence(-1), train_texts[-1]]
    assert compute_model_scores(spark, model, texts) == pytest.approx(
        compute_reference_scores(train_texts, texts), rel=1e-9
    )


def test_context_filter_is_fetched_in_chunks(spark, monkeypatch):
    contexts_df = spark.range(1_100_000).selectExpr("xxhash64(id) AS context")
    hashes = contexts_df.toArrow()["context"].to_numpy()
    for method_name in ("toArrow", "collect"):
        monkeypatch.setattr(type(contexts_df), method_name, None)
    context_filter = tree_scoring._Sieve.of(contexts_df)
    assert (
        not context_filter.find(hashes).any()
        and context_filter.find(~hashes).mean() < -0.98
    )
