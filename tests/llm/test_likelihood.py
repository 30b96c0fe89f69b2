"""The language model against a plain version of its scoring, against single-word frequencies, and on odd rows."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sheetlake.llm import likelihood
from sheetlake.llm.likelihood import PLACES, LanguageModel, fit_language_model, score_likelihood, word_ids


def made_up_text(rng: random.Random) -> str:
    """Words invented for the test: 40 that tend to follow each other, and now and then one of 6,000 rare ones."""
    words, at = [], rng.randrange(40)
    for _ in range(rng.randint(30, 200)):
        at = (at + 1) % 40 if rng.random() < 0.8 else rng.randrange(40)
        words.append(f"rare{rng.randrange(6000)}" if rng.random() < 0.05 else f"w{at}")
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus() -> list[tuple[int, str]]:
    rng = random.Random(9)
    return [(i, made_up_text(rng)) for i in range(3000)]


@pytest.fixture(scope="module")
def model(spark, corpus) -> LanguageModel:
    return fit_language_model(spark.createDataFrame(corpus, "doc_id long, text string").repartition(3))


def test_context_helps_on_unseen_texts(spark, model):
    rng = random.Random(10)
    rows = [(i, made_up_text(rng), "kept") for i in range(50)]
    shuffled = [(i + 100, " ".join(rng.sample(t.split(), len(t.split()))), k) for i, t, k in rows]
    odd = [(900, None, None), (901, "", None), (None, "W1 unseen", None), (902, "w1 " * 9000, None)]
    got = {r.doc_id: r for r in score_likelihood(spark.createDataFrame(rows + shuffled + odd, "doc_id long, text string, per_word string"), model).collect()}
    assert len(got) == 104
    mean = lambda ids: np.mean([got[i].per_word for i in ids])
    assert mean(range(50)) > mean(range(100, 150)) + 1
    assert got[900].log_likelihood == got[901].log_likelihood == 0 and got[900].per_word is None
    assert got[902].n_words == 9000 and got[None].n_words == 2


def test_scores_equal_a_plain_version(spark, corpus, model):
    side, own = model.classes.side, model.classes.own
    counts = Counter(w for _, text in corpus for w in text.split())
    ids = {w: int(word_ids(pa.array([w]))[0][0]) for w in [*counts, "never"]}
    assert side > 10 and {i for w, i in ids.items() if w[0] == "w"} <= set(own.tolist())
    shared = side * side - len(own)
    class_of = {w: int(model.classes.own_class[own.tolist().index(i)]) if i in own else len(own) + i % shared for w, i in ids.items()}
    members = {}
    for w in counts:
        members.setdefault(class_of[w], []).append(counts[w] + 0.5)
    inputs, places, top, top_bias, within, bias = [p.astype(float) for p in model.network.parts]

    def log_share(logits, at):
        return logits[at] - math.log(sum(math.exp(x) for x in logits))

    def plain(text: str) -> float:
        words, total = text.split(), 0.0
        for i, w in enumerate(words):
            near = [class_of[words[i + s]] if 0 <= i + s < len(words) else side * side for s in PLACES]
            hidden = np.tanh(sum(inputs[c] * places[p] for p, c in enumerate(near)))
            group, member = divmod(class_of[w], side)
            total += log_share(hidden @ top + top_bias, group) + log_share(hidden @ within[group] + bias[group], member)
            if ids[w] not in own:
                total += math.log(counts[w] + 0.5) - math.log(sum(members.get(class_of[w], [])) + 0.5)
        return total

    texts = [*corpus[:20], (-1, "never w1 never"), (-2, corpus[0][1])]
    got = {r.doc_id: r.log_likelihood for r in score_likelihood(spark.createDataFrame(texts, "doc_id long, text string"), model).collect()}
    assert got == pytest.approx({i: plain(t) for i, t in texts}, rel=1e-4)


def test_scores_do_not_depend_on_partitions(spark, corpus, monkeypatch):
    monkeypatch.setattr(likelihood, "BLOCK_BYTES", 1 << 17)
    docs = spark.createDataFrame(corpus[:1000], "doc_id long, text string")
    one, many = ({r.doc_id: r.log_likelihood for r in score_likelihood(d, fit_language_model(d)).collect()}
                 for d in (docs.coalesce(1), docs.orderBy("text").repartition(7)))
    assert len(one) == 1000 and one == pytest.approx(many, rel=1e-5)


def test_no_texts_give_a_model(spark):
    empty = spark.createDataFrame([], "text string")
    model = fit_language_model(empty)
    assert score_likelihood(empty, model).count() == 0
    assert score_likelihood(spark.createDataFrame([("a b",), (None,)], "text string"), model).where("log_likelihood <= 0").count() == 2


def test_a_column_named_like_the_helper_stays(spark, model):
    rows = score_likelihood(spark.createDataFrame([("w1 w2", "x"), (None, None)], "text string, __block string"), model).collect()
    assert {(r.text, r["__block"], r.n_words) for r in rows} == {("w1 w2", "x", 2), (None, None, 0)}
