"""Document log-likelihoods from a gated recurrent language model with classes of words.

The output is factored: the network gives the probability of a word's class, and within
a class words go by their counts in the whole training text, with one count more for
each word and for all unseen ones together. The most frequent words are classes of their
own; others share a class by their ending.

Counts, classes, scores and the network's training cover every token. A training document
is learned in consecutive stretches, and each continues from the state that the last one
left. In each pass all tasks continue from the same weights by truncated backpropagation,
and their results are averaged.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.tables import LEAST_ID, document_key, kept, shown_id, summed_parts
from cairn.llm.words import MEMO_WORDS, byte_slices, mixed, word_hashes

#: Frequent words that are classes of their own, and classes of all others.
OWN_CLASSES = 48
END_CLASSES = 48
CLASSES = OWN_CLASSES + END_CLASSES
UNITS = 32
#: Tokens in a stretch, through which errors are carried back.
TRUNCATED = 32
PASSES = 4
#: Words whose counts are sent to every task.
COMMON_WORDS = 200_000

SLICE_BYTES = 8 << 20
#: A word never holds a space, so this cannot be one.
END = b" "


def tokens_of(text: str | None) -> list[bytes]:
    """Words, A-Z in lower case, and the end."""
    return [*(text or "").encode().lower().split(), END]


class _Endings(dict):
    def __missing__(self, ending: bytes) -> int:
        value = self[ending] = int(mixed(word_hashes([ending]))[0] % np.uint64(END_CLASSES)) + OWN_CLASSES
        return value


_endings = _Endings()


class GatedNetwork:
    """A gated recurrent unit over word classes with a softmax over the next class."""

    def __init__(self, weights: list[np.ndarray]):
        self.inputs, self.gates, self.candidate, self.outputs, self.bias = weights

    @staticmethod
    def fresh(class_counts: np.ndarray) -> list[np.ndarray]:
        """Weights that start at the classes' own frequencies."""
        rng = np.random.default_rng(11)
        draw = lambda *shape: rng.normal(0, 0.2, shape).astype(np.float32)
        return [draw(CLASSES, 3 * UNITS), draw(UNITS, 2 * UNITS), draw(UNITS, UNITS),
                np.zeros((UNITS, CLASSES), np.float32), np.log((class_counts + 1) / (class_counts + 1).sum()).astype(np.float32)]

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.gates, self.candidate, self.outputs, self.bias]

    def step(self, before: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        x = self.inputs[before]
        gates = state @ self.gates
        gates += x[:, :2 * UNITS]
        np.negative(gates, out=gates)
        np.exp(gates, out=gates)
        gates += 1
        np.reciprocal(gates, out=gates)
        reset, update = gates[:, :UNITS], gates[:, UNITS:]
        inner = state @ self.candidate
        new = np.tanh(x[:, 2 * UNITS:] + reset * inner)
        return new + update * (state - new), gates, inner, new

    def chosen(self, states: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Log-probability of one class after each state, in blocks that fit the cache."""
        out = np.empty(len(states), np.float32)
        for at in range(0, len(states), 1024):
            # One column for each state: maxima and sums then run over whole rows.
            scores = self.outputs.T @ states[at:at + 1024].T
            scores += self.bias[:, None]
            scores -= scores.max(axis=0)
            picked = scores[classes[at:at + 1024], np.arange(scores.shape[1])]
            out[at:at + 1024] = picked - np.log(np.exp(scores, out=scores).sum(axis=0))
        return out

    def gradients(self, before: np.ndarray, target: np.ndarray, state: np.ndarray) -> tuple:
        """Loss, gradients and last state of a stretch; target -1 is no token."""
        steps, states = [], [state]
        for row in before:
            steps.append(self.step(row, states[-1]))
            states.append(steps[-1][0])
        hidden = np.concatenate(states[1:])
        flat, real = target.ravel(), target.ravel() >= 0
        at = np.flatnonzero(real)
        error = hidden @ self.outputs
        error += self.bias
        error -= error.max(axis=1, keepdims=True)
        picked = error[at, flat[at]]
        sums = np.exp(error, out=error).sum(axis=1)
        loss = (np.log(sums[at]) - picked).sum()
        error /= sums[:, None]
        error[at, flat[at]] -= 1
        error *= real[:, None] / max(1, len(at))
        out = [np.zeros_like(w) for w in self.weights]
        out[3], out[4] = hidden.T @ error, error.sum(0)
        back = (error @ self.outputs.T).reshape(len(before), len(state), UNITS)
        carried, to_inputs = np.zeros_like(state), [state[:0]] * len(before)
        for t in reversed(range(len(before))):
            _, gates, inner, new = steps[t]
            reset, update = gates[:, :UNITS], gates[:, UNITS:]
            d = carried + back[t]
            d_new = d * (1 - update) * (1 - new ** 2)
            d_gates = np.hstack([d_new * inner, d * (states[t] - new)]) * gates * (1 - gates)
            d_inner = d_new * reset
            to_inputs[t] = np.hstack([d_gates, d_new])
            out[1] += states[t].T @ d_gates
            out[2] += states[t].T @ d_inner
            carried = d * update + d_gates @ self.gates.T + d_inner @ self.candidate.T
        order = np.argsort(before, axis=None, kind="stable")
        classes, first = np.unique(before.ravel()[order], return_index=True)
        out[0][classes] = np.add.reduceat(np.concatenate(to_inputs)[order], first)
        return loss, out, states[-1]

    def learn(self, texts: list[np.ndarray], rate: float, rng: np.random.Generator, least_steps: int = 60) -> None:
        """Adam over all tokens of class sequences, more than once if few.

        Texts run side by side, and where one ends the next one begins. When none is left to
        begin, steps over the remaining ones are smaller.
        """
        first = [np.zeros_like(w) for w in self.weights]
        second = [np.zeros_like(w) for w in self.weights]
        sizes = np.array([len(t) for t in texts])
        # Before each text stands what comes before its first word.
        starts = np.cumsum(sizes + 1) - sizes - 1
        flat = np.concatenate([part for t in texts for part in ([OWN_CLASSES], t)]).astype(np.int8)
        done, batch = 0, min(192, len(texts))
        while done < least_steps:
            order, begun = rng.permutation(len(texts)), batch
            text, at = order[:batch], np.zeros(batch, np.int64)
            state = np.zeros((batch, UNITS), np.float32)
            while len(text):
                left = sizes[text] - at
                places = np.arange(min(TRUNCATED, left.max()) + 1)[:, None]
                block = np.where(places <= left, flat[starts[text] + at + np.minimum(places, left)], -1).astype(np.int64)
                _, grads, state = self.gradients(np.maximum(block[:-1], 0), block[1:], state)
                done += 1
                for w, g, m, v in zip(self.weights, grads, first, second):
                    g = np.clip(g, -0.1, 0.1)
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    w -= rate * len(text) / batch * m / (1 - 0.9 ** done) / (np.sqrt(v / (1 - 0.99 ** done)) + 1e-6)
                going = left > TRUNCATED
                new = order[begun:begun + len(text) - going.sum()]
                begun += len(new)
                text, at = np.append(text[going], new), np.append(at[going] + TRUNCATED, np.zeros(len(new), np.int64))
                state = np.concatenate([state[going], np.zeros((len(new), UNITS), np.float32)])

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Log-likelihood of whole class sequences, in step; the state is carried to the end."""
        order = np.argsort([-len(t) for t in texts], kind="stable")
        sizes = np.array([len(texts[i]) for i in order])
        starts = np.cumsum(sizes) - sizes
        flat = np.concatenate([texts[i] for i in order]).astype(np.int64)
        total = np.zeros(len(texts))
        state = np.zeros((len(texts), UNITS), np.float32)
        before = np.full(len(texts), OWN_CLASSES)
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for t in range(sizes[0]):
            n = int(np.searchsorted(-sizes, -t))
            state = self.step(before[:n], state[:n])[0]
            before = flat[starts[:n] + t]
            held.append((state, before))
            if len(held) * len(held[0][1]) > 20_000 or t + 1 == sizes[0]:
                found = self.chosen(np.concatenate([s for s, _ in held]), np.concatenate([b for _, b in held]))
                total += np.bincount(np.concatenate([np.arange(len(b)) for _, b in held]), found, len(texts))
                held = []
        out = np.empty(len(texts))
        out[order] = total
        return out


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the words of each run of texts, by hash, with the class of their ending."""
    for batch in batches:
        for part in byte_slices(batch, "_text", SLICE_BYTES):
            counts: Counter = Counter()
            for text in part.column("_text").to_pylist():
                counts.update(tokens_of(text))
            words = list(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(word_hashes(words).view(np.int64)), pa.array([_endings[w[-2:]] for w in words], pa.int32()),
                 pa.array(counts.values(), pa.int64())], ["_word", "_class", "_count"])


class _Places(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = len(self)
        return value


class _Vocabulary:
    """Counts of the common words by hash, and the classes of all.

    What was found for a word is remembered, up to ``MEMO_WORDS`` words in each worker.
    """

    def __init__(self, words: np.ndarray, counts: np.ndarray):
        order = np.argsort(words)
        self.words, self.counts = words[order], counts[order]
        self.own = np.where(order < OWN_CLASSES, order, -1)
        self._forget()

    def _forget(self) -> None:
        self.places, self.known, self.found = _Places(), 0, np.empty((3, 1024), np.int64)

    def look_up(self, tokens: list[bytes]) -> np.ndarray:
        """Hash, class and count of each token, count 0 for words that aren't common."""
        if self.known > MEMO_WORDS:
            self._forget()
        at = np.fromiter(map(self.places.__getitem__, tokens), np.int64, len(tokens))
        size = len(self.places)
        if size > self.known:
            if size > self.found.shape[1]:
                self.found = np.hstack([self.found, np.empty((3, size), np.int64)])
            new = list(islice(reversed(self.places), size - self.known))[::-1]
            self.found[:, self.known:size] = self._search(new)
            self.known = size
        return self.found[:, at]

    def _search(self, tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes = word_hashes(tokens).view(np.int64)
        classes = np.fromiter((_endings[t[-2:]] for t in tokens), np.int64, len(tokens))
        if not len(self.words):
            return hashes, classes, np.zeros(len(tokens), np.int64)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        found = self.words[at] == hashes
        own = found & (self.own[at] >= 0)
        return hashes, np.where(own, self.own[at], classes), np.where(found, self.counts[at], 0)


def score_documents(spark: SparkSession, documents: DataFrame, held_out_of: int = 7, held_out_rest: int = 2,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Base-10 log-likelihood of every whole text under the model and under word counts.

    Returns id, held_out, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (counts alone, one added) and score (the model's). Documents whose crc32 of the
    id, as text, leaves ``held_out_rest`` when divided by ``held_out_of`` aren't learned from
    and are marked held_out. Each text has an end token, a null or empty one has only that.
    Rows that repeat an id are copies of one document: all are learned from, and each gets
    its result. A null id counts as the id ''. Other columns are ignored.
    """
    source = documents.select(document_key(id_column, text_column).alias("_id"), F.col(text_column).alias("_text"))
    fold = F.when(F.col("_id") < LEAST_ID, 0).otherwise(F.crc32(F.col("_id").cast("string"))) % held_out_of
    held_out = fold == held_out_rest

    words = kept(spark, source.filter(~held_out).select("_text").mapInArrow(
        _counts, "_word bigint, _class int, _count bigint").groupBy("_word").agg(
        F.min("_class").alias("_class"), F.sum("_count").alias("_count")), "word-counts")
    common = words.orderBy(F.desc("_count"), "_word").limit(COMMON_WORDS).toPandas()
    vocabulary = _Vocabulary(common["_word"].to_numpy(np.int64), common["_count"].to_numpy(np.int64))
    totals = {r["_class"]: (r.n, r.v) for r in words.groupBy("_class").agg(
        F.sum("_count").alias("n"), F.count("*").alias("v")).collect()}
    tokens, kinds = (sum(t[i] for t in totals.values()) for i in (0, 1))
    sizes = np.zeros((CLASSES, 2))
    for c, pair in totals.items():
        sizes[c] = pair
    for i, (word, ending, count) in enumerate(common[["_word", "_class", "_count"]].itertuples(index=False)):
        if i == OWN_CLASSES:
            break
        sizes[i] = count, 1
        sizes[ending] -= count, 1

    within = np.where(np.arange(CLASSES) < OWN_CLASSES, 0.0, np.log10(sizes.sum(axis=1) + 1))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Classes of each text's tokens, and all that depends on counts alone."""
        for batch in batches:
            for part in byte_slices(batch, "_text", SLICE_BYTES):
                classes, rare, numbers = [], [], np.zeros((part.num_rows, 4))
                for i, text in enumerate(part.column("_text").to_pylist()):
                    hashes, kind, counts = vocabulary.look_up(tokens_of(text))
                    logs = np.log10(counts + 1)
                    numbers[i] = len(kind), (counts > 0).sum(), logs.sum(), logs[kind >= OWN_CLASSES].sum() - within[kind].sum()
                    classes.append(kind.astype(np.int8).tobytes())
                    rare.append(hashes[counts == 0])
                ends = np.cumsum([0, *map(len, rare)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("_id"), part.column("_held_out"), pa.array(classes, pa.binary()),
                     *[pa.array(numbers[:, j].astype(np.int64)) for j in (0, 1)], *[pa.array(numbers[:, j]) for j in (2, 3)],
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*rare, np.zeros(0, np.int64)])))],
                    ["_id", "_held_out", "_classes", "_n", "_known", "_logs", "_inside", "_rare"])

    texts = kept(spark, source.withColumn("_held_out", held_out).mapInArrow(
        look_up, "_id bigint, _held_out boolean, _classes binary, _n bigint, _known bigint, _logs double, _inside double, "
                 "_rare array<bigint>"), "classes")
    learned = texts.filter("NOT _held_out").select("_classes")
    weights = GatedNetwork.fresh(sizes[:, 0])
    for turn in range(PASSES):
        weights = _one_pass(learned, weights, turn)
    network = GatedNetwork(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "_classes", SLICE_BYTES):
                found = network.score([np.frombuffer(c, np.int8) for c in part.column("_classes").to_pylist()]) / np.log(10)
                yield pa.RecordBatch.from_arrays(
                    [*[part.column(c) for c in ("_id", "_n", "_known", "_logs")], pa.array(found + part.column("_inside").to_numpy())],
                    ["_id", "_n", "_known", "_logs", "_score"])

    scored = texts.select("_id", "_n", "_known", "_logs", "_inside", "_classes").mapInArrow(
        score, "_id bigint, _n bigint, _known bigint, _logs double, _score double")
    # Words that aren't common: their counts come from the whole table.
    rare = texts.select("_id", "_rare").dropDuplicates(["_id"]).select("_id", F.explode("_rare").alias("_word")).join(
        words.select("_word", "_count"), "_word").groupBy("_id").agg(
        F.count("*").alias("_more"), F.sum(F.log10(F.col("_count") + 1)).alias("_more_logs"))
    known, logs = F.coalesce("_more", F.lit(0)), F.coalesce("_more_logs", F.lit(0.0))
    per_token = F.lit(float(np.log10(tokens + kinds + 1)))
    return scored.join(rare, "_id", "left").select(
        shown_id("_id").alias(id_column), held_out.alias("held_out"),
        F.col("_n").alias("n_tokens"), (F.col("_known") + known).alias("n_known"),
        F.lit(int(tokens)).cast("bigint").alias("train_tokens"),
        (F.col("_logs") + logs - F.col("_n") * per_token).alias("base_score"), (F.col("_score") + logs).alias("score"))


def _one_pass(learned: DataFrame, weights: list[np.ndarray], turn: int) -> list[np.ndarray]:
    """Let every task learn from its texts and average the weights by their numbers of tokens."""
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, seen = GatedNetwork([w.copy() for w in weights]), 0
        rng = np.random.default_rng(turn)
        for batch in batches:
            for part in byte_slices(batch, "_classes", SLICE_BYTES):
                texts = [np.frombuffer(c, np.int8) for c in part.column("_classes").to_pylist()]
                network.learn(texts, 0.01 / (1 + turn), rng)
                seen += sum(map(len, texts))
        if seen:
            vectors = [*[w.ravel() * float(seen) for w in network.weights], [float(seen)]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(6), pa.int32()), pa.array(vectors, pa.list_(pa.float64()))], ["part", "vector"])

    sums = summed_parts(learned.mapInArrow(learn, "part int, vector array<double>"))
    return [(sums[i] / sums[5][0]).reshape(w.shape).astype(np.float32) for i, w in enumerate(weights)] if sums else weights
