"""Language identification with averaged embeddings of hashed subwords.

A text is a bag of byte n-grams, each hashed to one of a fixed number of
embeddings. Their average goes through a linear softmax. Embeddings and weights
are trained by stochastic gradient descent in numpy on a bounded sample of
labelled texts. Probabilities are calibrated on texts kept out of training, and
the lowest confidence at which a prediction is still trusted comes from there too.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
GRAMS = (2, 3, 4)
MULTIPLIER = np.uint32(2654435761)  # Knuth's multiplicative hash
PART = 1 << 15  # subwords of a text that are scored at a time
LETTER = regex.compile(r"\p{L}")
UNKNOWN = "und"


def subwords(text: str) -> np.ndarray:
    """Hashed n-grams of the lower-cased text, in the order of their places."""
    data = np.frombuffer(f" {text.lower()} ".encode(), np.uint8)
    found, code = [], data.astype(np.uint32)
    for n in range(2, max(GRAMS) + 1):
        code = (code[:-1] * np.uint32(257)) ^ data[n - 1 :]
        if n in GRAMS:
            found.append(((code + np.uint32(n)) * MULTIPLIER) >> np.uint32(16))
    return np.concatenate(found).astype(np.int64)


@dataclass
class LanguageModel:
    """Scores per hashed subword (embedding times weights), bias, temperature and trusted confidence."""

    labels: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    trusted: float = 0.0

    def logits(self, text: str) -> np.ndarray:
        found = subwords(text)
        # a part at a time, so that scores of a long text are never all in memory
        total = sum(self.scores[found[at : at + PART]].sum(axis=0) for at in range(0, len(found), PART))
        return total / len(found) + self.bias

    def probabilities(self, logits: np.ndarray) -> np.ndarray:
        scaled = logits / self.temperature
        exponents = np.exp(scaled - scaled.max(axis=-1, keepdims=True))
        return exponents / exponents.sum(axis=-1, keepdims=True)


def examples(labelled: DataFrame, text: str, lang: str, per_label: int, grams: int, seed: int) -> list[tuple[str, np.ndarray]]:
    """At most about `per_label` texts of each language, each as at most `grams` subwords from all over the text."""

    @F.arrow_udf("array<int>")
    def features(texts: pa.Array) -> pa.Array:
        out = []
        for value in (text.as_py() for text in texts):
            found = subwords(value)
            out.append(found[np.linspace(0, len(found) - 1, min(grams, len(found))).astype(np.int64)].astype(np.int32))
        return pa.array(out, pa.list_(pa.int32()))

    usable = labelled.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}")).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    counts = {row["lang"]: row["count"] for row in usable.groupBy("lang").count().collect()}
    if not counts:
        return []
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_label / n))])
    rows = usable.where(F.rand(seed) < share[F.col("lang")]).select("lang", features("text").alias("grams"))
    return [(row.lang, np.array(row.grams)) for row in rows.collect()]


def train(
    labelled: DataFrame, text: str = "text", lang: str = "lang", per_label: int = 1500, grams: int = 600,
    width: int = 16, epochs: int = 6, rate: float = 0.5, seed: int = 11,
) -> LanguageModel | None:
    """A model of the languages in `lang`, or None if no row has a label and a letter.

    Trains on a random sample of about `per_label` rows per language, of which the
    driver receives at most `grams` hashed subwords each. A fifth of the sample
    calibrates: the temperature is the one with the best likelihood there, and a
    prediction is trusted from half the confidence of its least certain hundredth.
    """
    sample = examples(labelled, text, lang, per_label, grams, seed)
    if not sample:
        return None
    labels = sorted({label for label, _ in sample})
    random = np.random.default_rng(seed)
    random.shuffle(sample)
    fit, held = sample[len(sample) // 5 :], sample[: len(sample) // 5] or sample
    embedding = random.normal(0, 0.1, (BUCKETS, width))
    weights, bias = random.normal(0, 0.1, (width, len(labels))), np.zeros(len(labels))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in random.permutation(len(fit)):
            label, found = fit[i]
            mean = embedding[found].mean(axis=0)
            logits = mean @ weights + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[labels.index(label)] -= 1
            back = weights @ error
            weights -= step * np.outer(mean, error)
            bias -= step * error
            np.subtract.at(embedding, found, step * back / len(found) ** 0.5)
    model = LanguageModel(labels, embedding @ weights, bias)
    logits = np.array([model.scores[found].mean(axis=0) + bias for _, found in held])
    truth = np.array([labels.index(label) if label in labels else 0 for label, _ in held])

    def loss(temperature: float) -> float:
        model.temperature = temperature
        return -np.log(model.probabilities(logits)[np.arange(len(truth)), truth] + 1e-12).mean()

    model.temperature = min(np.geomspace(0.25, 8, 41), key=loss)
    model.trusted = float(np.quantile(model.probabilities(logits).max(axis=1), 0.01)) / 2
    return model


def predict(text: Column, model: LanguageModel | None) -> Column:
    """Struct `lang, score, rejected` for a text.

    `lang` is one of the model's labels and `score` its calibrated probability.
    Texts that are null or have no letter get `und` with score 0 and are
    rejected, and so is everything if there is no model; a text is also rejected,
    but keeps its most likely language, if the score is too low to be trusted.
    """

    @F.arrow_udf("lang string, score double, rejected boolean")
    def compute(texts: pa.Array) -> pa.Array:
        out = []
        for value in (text.as_py() for text in texts):
            if model is None or value is None or not LETTER.search(value):
                out.append({"lang": UNKNOWN, "score": 0.0, "rejected": True})
                continue
            chances = model.probabilities(model.logits(value))
            best = int(chances.argmax())
            out.append({"lang": model.labels[best], "score": float(chances[best]), "rejected": bool(chances[best] < model.trusted)})
        return pa.array(out, pa.struct([("lang", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())]))

    # Spark would move a filter on the result below it and predict twice
    return compute.asNondeterministic()(text)
