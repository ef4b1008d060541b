"""Toxicity classifier that does not react to which group a text mentions.

A logistic regression over words and word beginnings learns from labelled documents.  Words for
groups of people occur more often in toxic text, so a plain classifier learns to distrust every text
that mentions them.  Training therefore makes a counterfactual copy of each document that names a
group, with the group's words swapped for those of another group, and penalises any difference
between the two scores.  What is left is what the text says about the group, not the group.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlake.llm.workers import release_memory

WORD = re.compile(r"[^\W\d_]+")
#: Lengths of the word beginnings that count beside whole words; they cover inflected forms.
STEMS = (3, 4, 5, 6, 7)

#: Texts that a task holds as Python strings at a time.
TEXTS_PER_STEP = 100

#: Words that name groups of people, by kind.  A word is swapped for the next one of its kind.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("female", "male"), ("girls", "boys"), ("girl", "boy"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "hispanic", "arab", "african", "european"),
    ("immigrant", "refugee", "foreigner", "native"), ("immigrants", "refugees", "foreigners", "natives"),
    ("blind", "deaf", "disabled"), ("old", "young"),
)


def text_features(text: str | None) -> set[str]:
    """The different words of a text in lower case, each ended by a space, and their beginnings."""
    found = set()
    for word in set(WORD.findall((text or "").lower())):
        found.add(word + " ")
        found.update(word[:n] for n in STEMS if n <= len(word))
    return found


def swap_identities(text: str, terms: Sequence[Sequence[str]] = IDENTITY_TERMS) -> str:
    """`text` in lower case with each identity term replaced by the next one of its kind."""
    following = {w: kind[(k + 1) % len(kind)] for kind in terms for k, w in enumerate(kind)}
    return WORD.sub(lambda m: following.get(m.group(), m.group()), text.lower())


@dataclass
class Model:
    weights: dict[str, float]
    bias: float

    def __post_init__(self):
        # Most words share no beginning with any feature, which one look-up tells.
        self.heads = {f[:min(STEMS)] for f in self.weights}

    def score(self, text: str | None) -> float:
        """The probability that the text is toxic."""
        import math

        heads, n = self.heads, min(STEMS)
        words = " ".join(w for w in set(WORD.findall((text or "").lower())) if w[:n] in heads or len(w) < n)
        # An exact sum does not depend on the order of the set.
        z = self.bias + math.fsum(map(self.weights.get, text_features(words) & self.weights.keys()))
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, z))))


def fit(
    labelled: Sequence[tuple[str | None, int]], terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    swap_penalty: float = 1.0, ridge: float = 1e-4, min_evidence: float = 5.0, steps: int = 300,
) -> Model:
    """A model of (text, toxic) rows, fitted by gradient descent with a penalty of `swap_penalty`
    times the squared change of the score when identity terms are swapped.

    Features count whose share among toxic and other rows differs by `min_evidence` standard errors,
    and all identity terms.  Both labels weigh the same in total.  Without rows of both labels the
    model gives every text the share of toxic rows, or 0.5 if there are no rows."""
    import numpy as np

    toxic = np.array([label for _, label in labelled], dtype="float64")
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    if len(set(toxic.tolist())) < 2:
        return Model({}, float(np.log(share / (1 - share))))
    # Counted by hash: most features are rare, and a dictionary of them all would be large.
    mask, counts = 2**22 - 1, np.zeros((2, 2**22), dtype="float32")

    def place(feature: str) -> int:
        return crc32(feature.encode("utf-8", "surrogatepass")) & mask

    for text, label in labelled:
        np.add.at(counts[int(label)], list(map(place, text_features(text))), 1)
    sizes = np.array([len(toxic) - toxic.sum(), toxic.sum()])
    clean_share, toxic_share = counts / sizes[:, None]
    common = np.clip(counts.sum(axis=0) / len(toxic), 1e-9, 1 - 1e-9)
    telling = abs(toxic_share - clean_share) >= min_evidence * np.sqrt(common * (1 - common) * (1 / sizes).sum())
    identity = {w + " " for kind in terms for w in kind}
    index: dict[str, int] = {}

    def columns(text: str | None) -> np.ndarray:
        return np.array([
            index.setdefault(f, len(index))
            for f in sorted(f for f in text_features(text) if f in identity or telling[place(f)])
        ], dtype="int32")

    rows, original = [columns(t) for t, _ in labelled], []
    for k, (text, _) in enumerate(labelled):
        # One swapped text at a time: together they would take as much memory as the texts.
        swapped = swap_identities(text or "", terms)
        if swapped != (text or "").lower():
            rows.append(columns(swapped))
            original.append(k)
    sizes = np.array([len(r) for r in rows])
    row = np.repeat(np.arange(len(rows), dtype="int32"), sizes)
    column = np.concatenate(rows)
    del rows
    original = np.array(original, dtype="int64")

    n = len(labelled)
    importance = np.where(toxic == 1, 0.5 / toxic.sum(), 0.5 / (n - toxic.sum()))
    weights, base = np.zeros(len(index)), 0.0
    mean, spread = np.zeros(len(index) + 1), np.zeros(len(index) + 1)
    for step in range(1, steps + 1):
        z = np.bincount(row, weights[column], minlength=len(sizes)) + base
        slope = np.zeros(len(sizes))
        slope[:n] = (1 / (1 + np.exp(-np.clip(z[:n], -500, 500))) - toxic) * importance
        intercept = slope.sum()
        if len(original):
            change = 2 * swap_penalty * (z[original] - z[n:]) / len(original)
            np.add.at(slope, original, change)
            slope[n:] = -change
        gradient = np.append(np.bincount(column, slope[row], minlength=len(index)) + ridge * weights, intercept)
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
        move = 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        weights, base = weights - move[:-1], base - move[-1]
    return Model({f: float(weights[k]) for f, k in index.items()}, float(base))


def sample_labelled(docs: DataFrame, labels: DataFrame, rows: int) -> list[tuple[str | None, int]]:
    """At most `rows` rows (text, toxic) of `docs` (doc_id, text) with a label in `labels` (doc_id,
    toxic), chosen by a hash of doc_id.  The bound also bounds the driver's memory."""
    chosen = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "toxic")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(rows)
    joined = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    # In a fixed order, since sums of floating-point numbers depend on it.
    found = sorted(joined.collect(), key=lambda r: (r["doc_id"], r["text"] or "", r["toxic"]))
    return [(r["text"], int(r["toxic"])) for r in found]


def toxicity(text: Column, model: Model) -> Column:
    """The score of a text by `model`, from 0 to 1.  Null counts as empty."""

    def batches(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            scores: list[float] = []
            for k in range(0, len(batch), TEXTS_PER_STEP):
                scores += map(model.score, batch[k:k + TEXTS_PER_STEP].to_pylist())
            yield pa.array(scores, pa.float64())
            release_memory()

    return F.arrow_udf(batches, "double")(text)
