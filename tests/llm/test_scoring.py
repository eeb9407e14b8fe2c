"""Test the language and toxicity models on held-out data and against reference implementations."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    create_test_df,
    lower,
    generate_edge_case_documents,
    generate_text,
    collect_results,
    read_parquet_rows,
    words,
)
from tests.support import assert_rows_equal, get_sample_data_dir, to_sorted_tuples
from tillstream.llm import counting
from tillstream.llm.context_mixing import (
    _extract_ngrams,
    count_ngrams,
    train_language_model,
)
from tillstream.llm.corpus import (
    DOC_KEY,
    is_held_out,
    select_keyed_text,
    read_documents,
)
from tillstream.llm.lm_scoring import lm_scoring, score_likelihood
from tillstream.llm.toxicity import score_toxicity, toxicity, train_toxicity

BASELINE_COLUMNS = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score"]


def held_out(doc_id, n_folds):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % n_folds == 0


def expected_baseline_scores(rows):
    tokenized_docs = [(doc_id, [*words(lower(text)), None]) for doc_id, text in rows]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if not held_out(doc_id, 10)
        for token in tokens
    )
    total = counts.total()
    for doc_id, tokens in tokenized_docs:
        score = sum(
            math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for token in tokens
        )
        yield doc_id, len(tokens), sum(
            token in counts for token in tokens
        ), total, score


def grams(text):
    padded = b"\xff" * 4 + lower(text).encode() + b"\xff"
    return [
        int.from_bytes(padded[start : start + 5]) for start in range(len(padded) - 4)
    ]


def test_likelihood_handles_edge_case_documents(spark):
    rows = generate_edge_case_documents()
    scored_df = score_likelihood(create_test_df(spark, rows), ~is_held_out(10))
    assert_rows_equal(
        scored_df.select(BASELINE_COLUMNS), expected_baseline_scores(rows)
    )
    scores = set(collect_results(scored_df.fillna({"text": ""}), "text", "score"))
    assert len(scores) == len({text or "" for _, text in rows})
    assert all(-math.inf < score < 0 for _, score in scores)


def test_empty_training_set_yields_eight_bits_per_byte(spark):
    docs_df = create_test_df(spark, [(1, "abc"), (2, None)])
    scored_df = score_likelihood(docs_df, docs_df["lang"] == "unknown")
    assert_rows_equal(
        scored_df.select("doc_id", "n_known", "bits_per_byte"),
        [(1, 0, 8.0), (2, 0, 8.0)],
    )


def test_model_is_normalized_and_outperforms_components_on_held_out_data(
    spark, sample_dir
):
    model = train_language_model(
        count_ngrams(read_documents(spark, sample_dir), ~is_held_out(10))
    )
    for context in (b" the", b"\xff\xff\xff\xff", b"\0q\0z"):
        costs_df = model.costs(
            spark.range(256).selectExpr(f"id + {int.from_bytes(context) << 8} AS gram")
        )
        assert sum(
            2**-bits for _, bits in to_sorted_tuples(costs_df)
        ) == pytest.approx(1, abs=1e-4)

    texts = [
        text
        for doc_id, text in read_parquet_rows(sample_dir, "documents", "doc_id", "text")
        if held_out(doc_id, 10)
    ]
    eval_texts = [*texts, *(text[::-1] for text in texts)]
    eval_ngrams_df = count_ngrams(create_test_df(spark, enumerate(eval_texts)))
    ngrams_per_doc = list(map(grams, eval_texts))

    def compute_bits(**mixer_overrides):
        costs = dict(
            to_sorted_tuples(
                model._replace(mixer=model.mixer._replace(**mixer_overrides)).costs(
                    eval_ngrams_df
                )
            )
        )
        return np.reshape(
            [sum(map(costs.get, doc_ngrams)) for doc_ngrams in ngrams_per_doc], (2, -1)
        )

    bits, reversed_text_bits = compute_bits()
    zero_corrections = 0 * model.mixer.corrections
    assert bits.sum() < compute_bits(corrections=zero_corrections)[0].sum()
    for fixed_weights in [
        *np.eye(len(model.mixer.orders)),
        1 / len(model.mixer.orders),
    ]:
        assert (
            bits.sum()
            < compute_bits(
                corrections=zero_corrections,
                weights=0 * model.mixer.weights + fixed_weights,
            )[0].sum()
        )
    assert bits.sum() < 8 * len(zlib.compress(lower("".join(texts)).encode(), 9))
    assert (bits < reversed_text_bits).all()


def test_document_bits_equal_sum_of_ngram_costs(spark):
    model = train_language_model(
        count_ngrams(create_test_df(spark, [(1, "abracadabra"), (2, "cadabra")])),
        orders=(1, 2),
    )
    texts = ["other", "ABRAabra", ""]
    docs_df = create_test_df(spark, enumerate(texts))
    costs = dict(to_sorted_tuples(model.costs(count_ngrams(docs_df))))
    actual = dict(
        to_sorted_tuples(
            model.bits(docs_df)
            .join(select_keyed_text(docs_df), DOC_KEY)
            .select("text", "bits")
        )
    )
    assert actual == pytest.approx(
        {text: sum(map(costs.get, grams(text))) for text in texts}, rel=1e-5
    )


@pytest.mark.parametrize("order", [1, 3])
def test_predictor_uses_global_counts_with_small_sections(spark, order):
    rng = random.Random(0)
    rows = [(doc_id, generate_text(rng, 30)) for doc_id in range(40)]

    def get_bit_prefixes(gram):
        bit_string = f"{gram:040b}"[32 - 8 * order :]
        return [
            bit_string[:end] for end in range(len(bit_string) - 7, len(bit_string) + 1)
        ]

    train_ngrams = [
        gram
        for doc_id, text in rows
        if not held_out(doc_id, 10)
        for gram in grams(text)
    ]
    prefix_counts = Counter(
        prefix for gram in train_ngrams for prefix in get_bit_prefixes(gram)
    )

    def compute_bit_cost(prefix):
        return -math.log2(
            (prefix_counts[prefix] + 0.4)
            / (
                prefix_counts[f"{prefix[:-1]}0"]
                + prefix_counts[f"{prefix[:-1]}1"]
                + 0.8
            )
        )

    counts_df = count_ngrams(create_test_df(spark, rows), ~is_held_out(10))
    model = train_language_model(counts_df, [order])
    assert dict(to_sorted_tuples(model.counts)) == Counter(train_ngrams)
    identity_mixer = model.mixer._replace(
        weights=0 * model.mixer.weights + 1, corrections=0 * model.mixer.corrections
    )
    expected = {
        gram: sum(map(compute_bit_cost, get_bit_prefixes(gram)))
        for _, text in rows
        for gram in grams(text)
    }
    assert dict(
        to_sorted_tuples(model._replace(mixer=identity_mixer).costs(counts_df, 100))
    ) == pytest.approx(expected, rel=1e-5)


def test_mixer_is_independent_of_partitioning_and_held_out_data(spark):
    docs_df = create_test_df(spark, generate_edge_case_documents())
    count_dfs = count_ngrams(docs_df, ~is_held_out(10)), count_ngrams(
        docs_df.filter(~is_held_out(10)).repartition(1)
    )
    actual, expected = (
        train_language_model(counts_df, section_grams=5000).mixer
        for counts_df in count_dfs
    )
    assert actual.weights == pytest.approx(
        expected.weights
    ) and actual.corrections == pytest.approx(expected.corrections)


@pytest.mark.alone
def test_sums_lookup_values_across_buckets_and_partitions(spark, monkeypatch):
    monkeypatch.setattr(counting, "count_parts", lambda *_: 200)
    texts = [
        None,
        "",
        *(generate_text(random.Random(seed), seed) for seed in range(1, 12)),
    ]
    docs_df = create_test_df(spark, enumerate(texts))
    lookup_df = count_ngrams(docs_df).selectExpr("gram", "gram % 1000")
    totals_df = counting.sum_lookup_values(
        select_keyed_text(docs_df), _extract_ngrams, lookup_df, bucket_keys=50
    ).join(select_keyed_text(docs_df, "doc_id"), DOC_KEY)
    expected = [
        (doc_id, sum(gram % 1000 for gram in grams(text)))
        for doc_id, text in enumerate(texts)
    ]
    assert sorted(to_sorted_tuples(totals_df.select("doc_id", "total"))) == expected


def test_baseline_scores_match_reference_on_sample_data(spark, sample_dir):
    rows = read_parquet_rows(sample_dir, "documents", "doc_id", "text")
    actual_df = lm_scoring(spark, sample_dir).select(*BASELINE_COLUMNS, "held_out")
    assert_rows_equal(
        actual_df,
        [(*row, held_out(row[0], 10)) for row in expected_baseline_scores(rows)],
    )


def test_latent_factors_learn_interactions_that_linear_model_cannot(spark):
    # Synthetic data: each word is non-toxic with one subject and toxic with the other.
    rng, rows, labels = random.Random(0), [], []
    for doc_id in range(1500):
        subject, word = rng.randrange(2), rng.randrange(2)
        rows.append(
            (
                doc_id,
                f"{generate_text(rng, 6, 40)} {['elves', 'cheeses'][subject]} {['stink', 'vote'][word]}",
            )
        )
        labels.append((doc_id, int(subject == word)))
    docs_df = create_test_df(spark, rows)
    accuracy = {}
    for n_factors in (0, 4):
        model = train_toxicity(
            docs_df, create_test_df(spark, labels[:1200], "labels"), n_factors
        )
        scores = dict(
            score_toxicity(docs_df, model).select("doc_id", "score").collect()
        )
        accuracy[n_factors] = np.mean(
            [(scores[doc_id] >= 0.5) == toxic for doc_id, toxic in labels[1200:]]
        )
    assert accuracy[0] < 0.8 and accuracy[4] > 0.95, accuracy


def test_toxicity_handles_edge_case_documents(spark):
    # "Blockhead" is the placeholder toxic term in this test's synthetic data.
    rng = random.Random(0)
    rows = generate_edge_case_documents()
    toxic_rows = [(1000 + n, f"{generate_text(rng, 40)} Blockhead!") for n in range(30)]
    unlabelled_row = (2000, f"{' '.join(f'x{n}' for n in range(200_000))},blockhead")
    labels = (
        [(doc_id, 0) for doc_id, _ in rows]
        + [(doc_id, 1) for doc_id, _ in toxic_rows]
        + [(1000, 0), (2000, None)]
    )
    docs_df = create_test_df(spark, [*rows, *toxic_rows, unlabelled_row])
    actual = collect_results(
        score_toxicity(
            docs_df, train_toxicity(docs_df, create_test_df(spark, labels, "labels"))
        ),
        "doc_id",
        "score",
    )
    assert len(actual) == len(rows) + 31 and all(0 <= score <= 1 for _, score in actual)
    assert {doc_id for doc_id, score in actual if score >= 0.5} == {
        *range(1000, 1030),
        2000,
    }


def test_training_sample_respects_size_limits(spark):
    docs_df = create_test_df(
        spark, [(doc_id, f"{doc_id // 2:04}") for doc_id in range(200)]
    )
    labels_df = create_test_df(
        spark, [(doc_id, doc_id % 2) for doc_id in range(200)], "labels"
    )
    assert len(train_toxicity(docs_df, labels_df, max_examples=20).terms) <= 20
    assert len(train_toxicity(docs_df, labels_df, max_training_bytes=80).terms) <= 20
    untrained_model = train_toxicity(docs_df, labels_df.limit(0))
    assert set(collect_results(score_toxicity(docs_df, untrained_model), "score")) == {
        (0.5,)
    }


def test_toxicity_model_generalizes_to_held_out_documents(spark):
    large_sample_dir = get_sample_data_dir("sf0.1")
    predictions = {
        row.doc_id: row for row in toxicity(spark, large_sample_dir).collect()
    }
    assert all(
        row.held_out == held_out(doc_id, 5) for doc_id, row in predictions.items()
    )
    labels = read_parquet_rows(large_sample_dir, "labels", "doc_id", "toxic")
    confusion_matrix = Counter(
        (toxic, predictions[doc_id].predicted)
        for doc_id, toxic in labels
        if held_out(doc_id, 5)
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0] + confusion_matrix[0, 1]
    ), confusion_matrix
