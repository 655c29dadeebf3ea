import random
import tracemalloc
from collections import Counter
from dataclasses import replace
from math import log10

import numpy as np
import pytest

from scorekit.llm.language_model import ContextMixingModel, MixingSettings
from scorekit.llm.mixing import (
    LONG_CONTEXTS,
    Counters,
    Mixer,
    Opinions,
    iter_event_batches,
)
from scorekit.llm.texts import Texts
from scorekit.llm.unigram import UnigramModel
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_corpus,
    random_text,
    with_clashing_columns,
    words_of,
)

SMALL_SETTINGS = MixingSettings(
    shard_events=5000, learning_steps=200, common_events=2000
)
PHRASES = [random_text(3, seed) for seed in range(150)]


def phrased(seed: int) -> str:
    return " ".join(random.Random(seed).choices(PHRASES, k=20))


def to_normalised_bytes(text: str | None) -> bytes:
    return "".join(f"{word} " for word in words_of(text)).encode() + b"\n"


@pytest.fixture(scope="module")
def training(spark):
    return make_corpus(spark, [*map(phrased, range(200)), *EDGE_CASE_TEXTS])


@pytest.fixture(scope="module")
def model(training) -> ContextMixingModel:
    return ContextMixingModel.fit(with_clashing_columns(training), SMALL_SETTINGS)


@pytest.fixture(scope="module")
def unsharded(model) -> list[Counters]:
    """Return the context counters for the whole corpus as a single table."""
    events = model.events.toArrow()
    return [Counters.of(events["event"].to_numpy(), events["n"].to_numpy(), range(6))]


def score_texts(
    model: ContextMixingModel, texts: list[str | None], column: str = "bits_per_byte"
) -> list[float]:
    return [
        row[column]
        for row in collect_sorted_by_id(
            model.transform(make_corpus(model.events.sparkSession, texts))
        )
    ]


def plain_events(text: str | None) -> list[int]:
    padded = b"\t" * 5 + to_normalised_bytes(text)
    return [int.from_bytes(padded[i : i + 6], "little") for i in range(len(padded) - 5)]


@pytest.mark.parametrize("limit", [3, 64, 1 << 20])
def test_events_encode_each_byte_with_five_byte_context_from_same_text(limit):
    batches = [
        np.split(events, offsets[1:-1])
        for events, offsets in iter_event_batches(Texts.of(EDGE_CASE_TEXTS), limit)
    ]
    assert [np.concatenate(chunks).tolist() for chunks in zip(*batches)] == list(
        map(plain_events, EDGE_CASE_TEXTS)
    )


def test_event_batching_bounds_memory_for_long_text():
    texts = Texts.of([f"{phrased(0)} " * 40_000])
    tracemalloc.start()
    n_events = sum(len(events) for events, _ in iter_event_batches(texts, 1 << 17))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_events == len(texts.data) + 1 > 16_000_000 and peak_bytes < 5 * n_events


def test_each_bit_is_counted_once_per_context_order_across_shards(
    model, training, unsharded
):
    n_bytes = sum(
        len(to_normalised_bytes(row["text"])) for row in collect_sorted_by_id(training)
    )
    shards = [shard for _, shard in model.events.toPandas().groupby("shard")]
    tables = [
        Counters.of(shard["event"].to_numpy(), shard["n"].to_numpy(), LONG_CONTEXTS)
        for shard in shards
    ]
    tables.append(model.short_counters)
    assert (
        len(shards) > 1
        and sum(table.counts.sum() for table in tables) == 6 * 8 * n_bytes
    )
    assert sum(len(table.contexts) for table in tables) == len(unsharded[0].contexts)


def test_shard_count_scales_with_corpus_and_shard_size_stays_bounded(spark):
    small, large = (
        ContextMixingModel.fit(make_corpus(spark, [random_text(n, 0)]), SMALL_SETTINGS)
        for n in (2000, 16_000)
    )
    assert large.n_shards >= 7 * small.n_shards
    assert (
        large.events.groupBy("shard").count().toPandas()["count"].max()
        < 1.2 * SMALL_SETTINGS.shard_events
    )


@pytest.mark.parametrize(
    "context", [b"\t\t\t\t\t", PHRASES[0][:5].encode(), b"\xff?\x00~~"]
)
def test_next_byte_probabilities_sum_to_one(model, unsharded, context):
    events = np.array(
        [int.from_bytes(context + bytes([byte]), "little") for byte in range(256)]
    )
    assert np.exp2(
        -model.mixer.cost(Opinions.about(events, unsharded))
    ).sum() == pytest.approx(1, abs=1e-4)


def test_learned_weights_and_refinement_each_reduce_bits_per_byte_on_unseen_text(model):
    unseen = [phrased(seed) for seed in range(1000, 1030)]
    uniform_bpb, unrefined_bpb, refined_bpb = (
        np.mean(score_texts(replace(model, mixer=mixer), unseen))
        for mixer in (Mixer(), Mixer(model.mixer.weights), model.mixer)
    )
    assert refined_bpb < unrefined_bpb < 0.8 * uniform_bpb


def test_bits_per_byte_increases_from_in_domain_to_shuffled_to_random_text(model):
    words = phrased(1000).split()
    texts = [
        " ".join(words),
        " ".join(random.Random(0).sample(words, len(words))),
        random_text(60, 5000),
    ]
    in_domain_bpb, shuffled_bpb, random_bpb = score_texts(model, texts)
    assert 2 * in_domain_bpb < shuffled_bpb < random_bpb


def test_transform_sums_cost_over_all_bytes_of_each_row(spark, model, unsharded):
    texts = [*EDGE_CASE_TEXTS, random_text(30_000, 0), "same", "same"]
    docs = with_clashing_columns(
        make_corpus(spark, texts, [*range(len(texts) - 2), None, None])
    )
    for text, row in zip(
        texts, collect_sorted_by_id(model.transform(docs)), strict=True
    ):
        bits = model.mixer.cost(
            Opinions.about(np.array(plain_events(text)), unsharded)
        ).sum(dtype=float)
        assert row["score"] == pytest.approx(-bits * log10(2))
        assert row["bits_per_byte"] == pytest.approx(
            bits / len(to_normalised_bytes(text))
        )
        assert (row["text"], row["row_no"]) == (text, "row_no")


def test_scores_are_independent_of_broadcast_size_and_event_skew(model):
    texts = [
        *EDGE_CASE_TEXTS,
        *map(phrased, range(195, 205)),
        *["an unseen line"] * 300,
    ]
    shuffle_scores, broadcast_scores = (
        score_texts(
            replace(
                model,
                settings=replace(SMALL_SETTINGS, common_events=n, task_lookups=500),
            ),
            texts,
        )
        for n in (0, 1 << 20)
    )
    assert shuffle_scores == broadcast_scores and len(set(shuffle_scores[-300:])) == 1


def test_scores_match_exact_count_reference(spark):
    def iter_bits(text: str):
        padded = b"\t" * 5 + to_normalised_bytes(text)
        for end in range(5, len(padded)):
            for shift in range(7, -1, -1):
                prefix, bit = divmod((256 + padded[end]) >> shift, 2)
                yield [padded[end - n : end] for n in range(6)], prefix, bit

    texts = ["to be or not to be " * 9, "Be  quick", None]
    counts = Counter(
        (ctx, prefix, bit)
        for text in texts
        for contexts, prefix, bit in iter_bits(text)
        for ctx in contexts
    )
    model = ContextMixingModel.fit(
        make_corpus(spark, texts), MixingSettings(shard_events=10, common_events=12)
    )
    unseen = ["not to be quick", "bet", ""]
    for text, score in zip(unseen, score_texts(model, unseen, "score"), strict=True):
        expected = 0
        for contexts, prefix, bit in iter_bits(text):
            zeros, ones = (
                np.array([counts[ctx, prefix, value] for ctx in contexts])
                for value in (0, 1)
            )
            gate = np.digitize((zeros + ones)[3:], [0.5, 4, 32, 512], right=True) @ [
                25,
                5,
                1,
            ]
            mixed = model.mixer.weights[:, gate] @ np.log((ones + 0.2) / (zeros + 0.2))
            logit = mixed + np.interp(
                mixed,
                range(-12, 13),
                model.mixer.corrections.reshape(256, -1)[prefix, :25],
            )
            expected -= log10(1 + np.exp(-logit if bit else logit))
        assert score == pytest.approx(expected, rel=1e-4)


def test_fit_is_independent_of_partitioning(model, training):
    repartitioned_model = ContextMixingModel.fit(
        training.repartition(3), SMALL_SETTINGS
    )
    assert collect_sorted_by_id(
        repartitioned_model.events, "event"
    ) == collect_sorted_by_id(model.events, "event")
    np.testing.assert_array_equal(
        repartitioned_model.short_counters.counts, model.short_counters.counts
    )
    np.testing.assert_allclose(
        repartitioned_model.mixer.weights, model.mixer.weights, atol=1e-6
    )


@pytest.mark.parametrize(
    ("n_training", "common_words"), [(40, 1), (40, 300), (40, 1 << 20), (0, 300)]
)
def test_unigram_baseline_is_exact_for_any_broadcast_size(
    spark, n_training, common_words
):
    texts = [*EDGE_CASE_TEXTS, *map(phrased, range(30)), "new words", "new words"]
    counts = Counter(
        token for text in texts[:n_training] for token in [*words_of(text), None]
    )
    baseline = UnigramModel.fit(make_corpus(spark, texts[:n_training]))
    assert baseline.n_tokens == counts.total()
    docs = with_clashing_columns(
        make_corpus(spark, texts, [*range(len(texts) - 2), None, None])
    )
    for text, row in zip(
        texts, collect_sorted_by_id(baseline.score(docs, common_words)), strict=True
    ):
        frequencies = [counts[token] for token in [*words_of(text), None]]
        expected = sum(
            log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in frequencies
        )
        assert (row["n_tokens"], row["n_known"], row["own"]) == (
            len(frequencies),
            np.count_nonzero(frequencies),
            "own",
        )
        assert row["base_score"] == pytest.approx(expected, rel=1e-12)
