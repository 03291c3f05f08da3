"""Test the Katz backoff model against a dictionary-based reference implementation."""

import math
from collections import Counter, defaultdict
from functools import cache
from random import Random

import pytest

from kerbside.llm import katz
from tests.llm.corpora import EDGE_CASE_TEXTS, table

BOUNDARY = b" "


def tokens_of(text: str | None) -> tuple:
    return (BOUNDARY, *(text or "").encode().lower().split(), BOUNDARY)


class ReferenceKatzModel:
    def __init__(self, texts: list[str | None], model: katz.KatzModel):
        self.model = model
        self.after = defaultdict(Counter)
        for tokens in map(tokens_of, texts):
            for i in range(1, len(tokens)):
                for start in range(max(i - model.order + 1, 0), i + 1):
                    self.after[tokens[start:i]][tokens[i]] += 1
        self.backoff = cache(self._backoff)
        self.total = cache(lambda history: self.after[history].total())

    def _backoff(self, history: tuple) -> float:
        leftover_mass, lower_order_mass = (
            1 - sum(self.chance(context, word) for word in self.after[history])
            for context in (history, history[1:])
        )
        return leftover_mass / lower_order_mass

    def chance(self, history: tuple, word: bytes) -> float:
        if count := self.after[history][word]:
            return (
                count - self.model.discounts[len(history)][min(count, 6)]
            ) / self.total(history)
        if history:
            return self.backoff(history) * self.chance(history[1:], word)
        return self.model.unseen_mass / self.model.unseen_words

    def score(self, text: str | None) -> float:
        tokens = tokens_of(text)
        history_size = self.model.order - 1
        positions = range(1, len(tokens))
        return sum(
            math.log10(self.chance(tokens[max(i - history_size, 0) : i], tokens[i]))
            for i in positions
        )


def zipf_texts(seed: int, count: int) -> list[str]:
    rng = Random(seed)
    lengths = [rng.randint(0, 60) for _ in range(count)] + [8_000]
    return [
        " ".join(f"W{int(3_000 ** rng.random())}" for _ in range(n)) for n in lengths
    ]


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_normalized_reference_model(
    spark, in_small_portions, tmp_path, order
):
    train_texts = [*zipf_texts(1, 200), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    katz.train(table(spark, list(enumerate(train_texts))), str(tmp_path), order)
    model = katz.KatzModel.load(spark, str(tmp_path))
    reference = ReferenceKatzModel(train_texts, model)
    histories = Random(2).sample(list(reference.after), min(len(reference.after), 20))
    for history in [(), (b"never",), *histories]:
        history = history[: order - 1]
        unseen_mass = model.unseen_words * reference.chance(history, b"never")
        seen_mass = sum(reference.chance(history, word) for word in reference.after[()])
        assert seen_mass + unseen_mass == pytest.approx(1)

    texts = dict(enumerate([*train_texts[150:], *zipf_texts(2, 50), "quite new words"]))
    texts[None] = "w1 w2"
    actual = katz.score(table(spark, [*texts.items(), (0, texts[0])]), model).collect()
    assert len(actual) == len(texts) + 1
    for row in actual:
        assert row.n_tokens == len(tokens_of(texts[row.doc_id])) - 1
        assert row.score == pytest.approx(reference.score(texts[row.doc_id]), rel=1e-9)


def test_discounted_mass_equals_singleton_count(spark, tmp_path):
    count_of_counts = {1: 600, 2: 170, 3: 80, 4: 46, 5: 30, 6: 21}
    text = " ".join(
        f"w{count}_{word}"
        for count, n in count_of_counts.items()
        for word in list(range(n)) * count
    )
    (discounts,) = katz.train(table(spark, [(0, text)]), str(tmp_path), 1).discounts
    count_of_counts[1] += 1
    discounted_mass = sum(
        discounts[count] * count_of_counts[count] for count in range(1, 6)
    )
    assert discounted_mass == pytest.approx(count_of_counts[1])
    correction = 6 * count_of_counts[6] / count_of_counts[1]
    assert 1 - discounts[1] == pytest.approx(
        (2 * count_of_counts[2] / count_of_counts[1] - correction) / (1 - correction)
    )


def test_handles_empty_tables(spark, tmp_path):
    model = katz.train(table(spark, []), str(tmp_path))
    assert katz.score(table(spark, []), model).collect() == []
    assert katz.score(table(spark, [(1, "a b")]), model).collect() == [(1, 3, 0, 0, 0)]
