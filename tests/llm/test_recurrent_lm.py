import math
import random
import zlib
from collections import Counter

import numpy as np

from cairn.llm import recurrent_lm as lm

SCHEMA = "doc_id bigint, text string, _id int"


def test_gradients_match_differences():
    rng = np.random.default_rng(1)
    net = lm.GatedNetwork([w.astype(np.float64) for w in lm.GatedNetwork.fresh(rng.integers(1, 50, lm.CLASSES))])
    net.outputs = rng.normal(0, 0.3, net.outputs.shape)
    before, target = rng.integers(0, lm.CLASSES, (5, 3)), rng.integers(-1, lm.CLASSES, (5, 3))
    state = rng.normal(0, 0.5, (3, lm.UNITS))
    _, grads, _ = net.gradients(before, target, state)
    for weight, grad in zip(net.weights, grads):
        for at in [np.unravel_index(abs(grad).argmax(), grad.shape), tuple(rng.integers(0, s) for s in grad.shape)]:
            kept, losses = weight[at], []
            for change in (1e-5, -1e-5):
                weight[at] = kept + change
                losses.append(net.gradients(before, target, state)[0] / (target >= 0).sum())
            weight[at] = kept
            assert abs((losses[0] - losses[1]) / 2e-5 - grad[at]) < 1e-6


def test_scores_in_step_equal_scores_alone():
    rng = np.random.default_rng(2)
    weights = lm.GatedNetwork.fresh(rng.integers(1, 50, lm.CLASSES))
    weights[3] = rng.normal(0, 0.3, weights[3].shape).astype(np.float32)
    net = lm.GatedNetwork(weights)
    texts = [rng.integers(0, lm.CLASSES, n) for n in (1, 300, 7, 7, 60)]
    assert np.allclose(net.score(texts), [net.score([t])[0] for t in texts], atol=1e-2)


def test_learning_reads_every_token_and_carries_the_state(monkeypatch):
    rng = np.random.default_rng(3)
    # Text i holds only class i, so each column of a stretch tells its text.
    texts = [np.full(n, i, np.int8) for i, n in enumerate((1, 500, 32, 33, 64, 7))] + [np.full(3, 6, np.int8)] * 200
    net, read, last = lm.GatedNetwork(lm.GatedNetwork.fresh(np.ones(lm.CLASSES))), Counter(), {}
    gradients = net.gradients

    def watched(before, target, state):
        loss, grads, after = gradients(before, target, state)
        for j, i in enumerate(target[0]):
            if i < 6:
                assert np.array_equal(state[j], last.get(i, np.zeros(lm.UNITS)))
                assert before[0, j] == (i if i in last else lm.OWN_CLASSES)
                last[i] = after[j]
        read.update(target[target >= 0].tolist())
        return loss, grads, after

    monkeypatch.setattr(net, "gradients", watched)
    net.learn(texts, 0.01, rng, least_steps=1)
    assert read == {0: 1, 1: 500, 2: 32, 3: 33, 4: 64, 5: 7, 6: 600}


def test_whole_training_documents_are_learned_from(spark, monkeypatch):
    sizes = []
    monkeypatch.setattr(lm, "_one_pass", lambda learned, weights, turn: sizes.append(
        sum(len(r[0]) for r in learned.collect())) or weights)
    rows = [(i, "word " * (100 * i), 1) for i in range(20)]
    got = lm.score_documents(spark, spark.createDataFrame(rows, SCHEMA)).first()
    assert sizes == [got.train_tokens] * lm.PASSES


def test_counts_are_exact_and_the_model_beats_them(spark, monkeypatch):
    monkeypatch.setattr(lm, "COMMON_WORDS", 60)
    rng = random.Random(5)
    rows = []
    for i in range(400):
        stem = rng.choice(["on", "eux", "ung"])
        rows.append((i, " ".join(f"{rng.choice('abcdefgh')}{rng.randint(0, 30)}{stem}" for _ in range(rng.randint(1, 80))), 1))
    rows += [(500, None, 1), (501, "", 1), (None, "A b", 1), (7, rows[7][1], 1)]
    got = lm.score_documents(spark, spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2
    tokens = lambda t: [*(t or "").lower().split(), None]
    counts = Counter(w for i, t, _ in rows if not held(i) for w in tokens(t))
    total, kinds = sum(counts.values()), len(counts)
    expected = {i: (held(i), len(tokens(t)), sum(w in counts for w in tokens(t)), total,
                    sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in tokens(t))) for i, t, _ in rows}
    assert len(got) == len(rows)
    for r in got:
        assert tuple(r)[1:5] == expected[r.doc_id][:4] and abs(r.base_score - expected[r.doc_id][4]) < 1e-6
    tested = [r for r in got if r.held_out]
    assert sum(r.score for r in tested) > 0.95 * sum(r.base_score for r in tested)


def test_empty_table(spark):
    assert lm.score_documents(spark, spark.createDataFrame([], SCHEMA)).count() == 0
