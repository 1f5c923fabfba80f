import collections
import math
import random

import numpy as np
import pytest

from sessionflow.llm import hash_arrays, language_model

SCHEMA = "doc_id long, text string, score string"


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA).repartition(3)


def discounts(counts):
    n = [sum(c == k for c in counts) for k in range(1, 5)]
    y = n[0] / max(n[0] + 2 * n[1], 1)
    found = [k - (k + 1) * y * n[k] / n[k - 1] if n[k - 1] else k / 2 for k in (1, 2, 3)]
    return [0] + [min(max(d, 0.1 * k), 0.95 * k) for k, d in enumerate(found, 1)]


class PlainModel:
    """Interpolated modified Kneser-Ney over three words, straight from its definition."""

    def __init__(self, texts):
        triples = collections.Counter()
        for t in texts:
            words = ["<s>", "<s>", *(t or "").lower().split(), "</s>"]
            triples.update(zip(words, words[1:], words[2:]))
        pairs = collections.Counter((v, w) for _, v, w in triples)
        words = collections.Counter(w for _, w in pairs)
        self.words = list(words)
        self.orders = [{(w,): n for w, n in words.items()}, pairs, triples]
        self.discounts = [discounts(o.values()) for o in self.orders]
        self.followers = [collections.defaultdict(list) for _ in self.orders]
        for order, followers in zip(self.orders, self.followers):
            for gram, n in order.items():
                followers[gram[:-1]].append(n)

    def probability(self, gram):
        if not gram:
            return 1 / (len(self.words) + 1)
        k = len(gram) - 1
        after, off = self.followers[k].get(gram[:-1], []), self.discounts[k]
        shorter = self.probability(gram[1:])
        if not after:
            return shorter
        n = self.orders[k].get(gram, 0)
        return (n - off[min(n, 3)] + sum(off[min(c, 3)] for c in after) * shorter) / sum(after)

    def score(self, text):
        words = ["<s>", "<s>", *(text or "").lower().split(), "</s>"]
        return sum(math.log10(self.probability(g)) for g in zip(words, words[1:], words[2:]))


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(25)]
    texts = [" ".join(rng.choices(vocabulary, [1 / (i + 1) for i in range(25)], k=rng.randint(0, 40))) for _ in range(60)]
    return [None, "", "W1 w1", "a b c " * 400, *texts, *texts[:5]]


def test_scores_equal_the_definition(spark, corpus):
    model = language_model.train(table(spark, corpus))
    asked = [*corpus, "unknown", "w1 unknown w2", "c a b", "b c"]
    got = {r["doc_id"]: r for r in language_model.score_texts(table(spark, asked), model).collect()}
    plain = PlainModel(corpus)
    assert model.words == len(plain.words) and len(got) == len(asked)
    for i, text in enumerate(asked):
        assert got[i]["score"] == pytest.approx(plain.score(text), rel=1e-9)
        assert got[i]["perplexity"] == pytest.approx(10 ** (-plain.score(text) / got[i]["n_tokens"]), rel=1e-9)


def test_probabilities_of_the_next_word_add_up_to_one(spark, corpus):
    model, plain = language_model.train(table(spark, corpus)), PlainModel(corpus)
    words = [*(w for w in plain.words if w != "</s>"), "unknown"]
    starts = ["", "w1", "w0 w1", "a b", "unknown w1", "w1 unknown"]
    asked = [*starts, *(f"{s} {w}".strip() for s in starts for w in words)]
    score = {asked[r["doc_id"]]: r["score"] for r in language_model.score_texts(table(spark, asked), model).collect()}
    for start in starts:
        last = ["<s>", "<s>", *start.split()][-2:]
        end = math.log10(plain.probability((*last, "</s>")))
        before = score[start] - end  # a text's score also holds its end
        after = {w: math.log10(plain.probability((last[1], w, "</s>"))) for w in words}
        found = [10 ** (score[f"{start} {w}".strip()] - before - after[w]) for w in words]
        assert sum(found) + 10**end == pytest.approx(1, rel=1e-9)


def test_counts_of_any_size_are_found_by_hash(tmp_path):
    rng = np.random.default_rng(1)
    keys = np.unique(rng.integers(0, 1 << 63, 5000, dtype=np.uint64) * np.uint64(2))
    counts = np.column_stack([rng.integers(0, 300, len(keys)), rng.integers(250, 10**10, len(keys))])
    for n in (0, 1, 17, len(keys)):
        hash_arrays.save_keys(str(tmp_path), f"t{n}", keys[:n])
        hash_arrays.save_counts(str(tmp_path), f"t{n}", counts[:n])
        reader = hash_arrays.HashArrays(str(tmp_path))
        assert (reader.places(f"t{n}", keys[:n]) == np.arange(n)).all()
        assert (reader.places(f"t{n}", keys + np.uint64(1 << 40)) == -1).all()
        if n:
            order = rng.permutation(n)
            assert (reader.counts(f"t{n}", order) == counts[order]).all()
            assert (reader.counts(f"t{n}", np.array([-1])) == 0).all()
