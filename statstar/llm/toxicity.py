"""Toxicity scores by a string-kernel support vector machine.

Words are compared by a gap-weighted subsequence kernel: two words are alike
when they share letter triples in order, each triple weighing less the more
letters lie between its own.  So an insult with letters put in between, or an
inflected one, stays close to the plain word.  Nystroem landmarks, a bounded set
of training words, turn the kernel into features for a linear machine.  As the
kernel is an inner product over triples, the machine folds into one weight for
each triple, and scoring a text is a few table lookups a letter.

A document is as toxic as its worst word, in training too: all words of clean
texts count against the machine, and of each toxic text the words that best
explain its label count for it.  A logistic curve over the worst word's margin,
fitted on the training documents, gives the score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statstar.session import shared_dir

GAPS = [(a, b) for a in (1, 2, 3) for b in (1, 2, 3)]  # steps from letter to letter of a triple
DECAY = 0.6  # weight of a triple for each letter it skips
TRIPLES = 1 << 15
ROUNDS = 5  # fits, each against more of the clean words that the last one took for toxic
STEM = 5  # letters at the beginning of a word that its endings share
TELLING = 0.8  # share of toxic texts among those with an insult, at least
LUCK = 0.1  # number of words as telling as an insult that chance alone may be expected to bring


def _letter_table() -> np.ndarray:
    """Letter number (1-31) of each UTF-8 byte; 0 parts words, 255 is skipped.

    Letters beyond ASCII share the last five numbers by their last byte, in either
    case for Latin ones.  Digits and signs that stand in for letters count as those.
    """
    table = np.full(256, 255, np.uint8)
    table[[9, 10, 11, 12, 13, 32]] = 0
    for k in range(26):
        table[[ord("a") + k, ord("A") + k]] = k + 1
    for byte in range(0x80, 0xC0):
        table[byte] = 27 + (byte | 0x20) % 5
    for sign, letter in {"0": "o", "1": "i", "3": "e", "@": "a", "$": "s", "!": "i"}.items():
        table[ord(sign)] = ord(letter) - ord("a") + 1
    return table


_LETTERS = _letter_table()


def letters_of(text: str) -> np.ndarray:
    """Letter numbers of a text, with a 0 before, between and after words."""
    numbers = _LETTERS[np.frombuffer(f" {text} ".encode(), np.uint8)]
    return numbers[numbers != 255]


def _triples(letters: np.ndarray):
    """For each gap, the triple that starts at each letter (0 if it leaves the word) and its weight.

    The 0 before a word counts as a letter, so beginnings of words differ from the rest.
    """
    wide = np.concatenate([letters, np.zeros(6, np.uint8)]).astype(np.int32)
    word = np.cumsum(wide == 0, dtype=np.int32)
    n = len(letters)
    for a, b in GAPS:
        code = wide[:n] << 10 | wide[a : n + a] << 5 | wide[a + b : n + a + b]
        code[word[a + b : n + a + b] != word[:n]] = 0
        yield code, DECAY ** (a + b - 2)


def word_margins(letters: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sum of the triple weights of each word between zeros, scaled by its length."""
    total = np.zeros(len(letters), np.float32)
    for code, factor in _triples(letters):
        total += weights[code] * np.float32(factor)
    starts = np.flatnonzero(letters == 0)
    length = np.diff(np.append(starts, len(letters))) - 1
    return np.add.reduceat(total, starts) / np.sqrt(np.maximum(length, 4))


@dataclass(frozen=True)
class ToxicityModel:
    """Triple weights and word bias of the machine, and the curve from margin to score."""

    weights: np.ndarray
    slope: float
    centre: float

    def margin(self, text: str | None) -> float:
        """The largest word margin of a text; that of an empty word if it has none."""
        return float(word_margins(letters_of(text or ""), self.weights).max())

    def score(self, text: Column | str) -> Column:
        """Probability that each whole text is toxic; null and empty texts get a low one."""

        @F.pandas_udf("double")
        def scores(texts: pd.Series) -> pd.Series:
            margins = np.array([self.margin(text) for text in texts])
            return pd.Series(1 / (1 + np.exp(-np.clip(self.slope * (margins - self.centre), -30, 30))))

        return scores(text)


def _products(words: list[str], table: np.ndarray) -> np.ndarray:
    """Sum of the table rows of each word's triples, weighted and scaled by its length."""
    parts = []
    for k in range(0, len(words), 500):
        letters = letters_of(" ".join(words[k : k + 500]))[:-1]
        found = list(_triples(letters))
        codes = np.stack([code for code, _ in found], axis=1)
        rows = table[codes] * np.array([factor for _, factor in found], np.float32)[:, None]
        starts = np.flatnonzero(letters == 0)
        length = np.diff(np.append(starts, len(letters))) - 1
        parts.append(np.add.reduceat(rows.sum(axis=1), starts) / np.sqrt(np.maximum(length, 4))[:, None])
    return np.concatenate(parts)


def _triple_table(words: list[str]) -> np.ndarray:
    """Triple weights of each word, scaled by its length: one column a word."""
    table = np.zeros((TRIPLES, len(words)), np.float32)
    for k, word in enumerate(words):
        letters = letters_of(word)
        for code, factor in _triples(letters):
            np.add.at(table[:, k], code, np.float32(factor))
        table[:, k] /= np.sqrt(max(len(letters) - 2, 4))
    table[0] = 0
    return table


def _fit_machine(positive: list[str], negative: list[str], landmarks: list[str]) -> np.ndarray:
    """Triple weights of a linear machine over Nystroem features of the words."""
    table = _triple_table(landmarks)
    values, vectors = np.linalg.eigh((table.T @ table).astype(float))
    kept = values > 1e-5 * values.max()
    project = vectors[:, kept] / np.sqrt(values[kept])
    data = np.column_stack([_products(positive + negative, table) @ project, np.ones(len(positive) + len(negative))])
    sign = np.repeat([1.0, -1.0], [len(positive), len(negative)])
    share = np.repeat([1 / len(positive), 1 / len(negative)], [len(positive), len(negative)])
    # Squared hinge loss, both classes with the same total weight, by damped Newton steps.
    machine = np.zeros(data.shape[1])
    for _ in range(30):
        active = sign * (data @ machine) < 1
        own = data[active] * share[active, None]
        solved = np.linalg.solve(own.T @ data[active] + 1e-6 * np.eye(data.shape[1]), own.T @ sign[active])
        if np.abs(solved - machine).max() < 1e-3:
            break
        machine = 0.3 * machine + 0.7 * solved
    return (table @ (project @ machine[:-1])).astype(np.float32)


def _blamed(held: pd.DataFrame, n_texts: int, spread: dict[int, int]) -> list[str]:
    """Units that make texts toxic, from (own: toxic text, unit, clean: clean texts with the unit).

    Each toxic text blames its most telling unit: the one that chance would least
    put into so many toxic texts.  A unit is taken if chance would hardly bring one like it
    among all units that are in as many texts (``spread``: number of units by their
    texts).  Then the texts that taken units explain are left out and the others
    blame again.  So words that merely go with insults and those of wrongly labelled
    texts stay out, and rare insults show up once the frequent ones are known.
    """
    if held.empty:
        return []
    held = held.sort_values(["unit", "own"])
    texts = np.unique(held["own"], return_inverse=True)[1]
    numbers, names = pd.factorize(held["unit"])
    clean = np.zeros(len(names))
    clean[numbers] = held["clean"]
    among = np.bincount(numbers) + clean
    sizes = np.array(sorted(spread))
    as_frequent = np.cumsum([spread[size] for size in sizes[::-1]])[::-1]
    left, taken = np.ones(texts.max() + 1, bool), np.zeros(len(names), bool)
    while left.any():
        bad = np.bincount(numbers[left[texts]], minlength=len(names))
        luck = _log_chance(bad, among, left.sum() / max(n_texts, left.sum() + 1))
        luck += np.log(as_frequent[np.searchsorted(sizes, np.maximum(bad, 1)).clip(max=len(sizes) - 1)])
        order = np.lexsort((numbers, luck[numbers], texts))
        best = numbers[order][np.append(True, np.diff(texts[order]) > 0)]
        found = np.unique(best[left & (luck[best] < np.log(LUCK))])
        if not len(found):
            break
        taken[found] = True
        left[texts[taken[numbers]]] = False
    return [str(name) for name in names[taken]]


def _log_chance(hits: np.ndarray, tries: np.ndarray, rate: float) -> np.ndarray:
    """Logarithm of a bound on the chance of so many hits or more, each with the given rate (Chernoff)."""
    share = np.clip(hits / tries, rate, 1.0)
    miss = 1 - share
    return -tries * (share * np.log(share / rate) + miss * np.log(np.where(miss > 0, miss, 1.0) / (1 - rate)))


def fit(labelled: DataFrame, max_documents: int = 20_000, max_words: int = 100_000, landmarks: int = 300, max_insults: int = 10_000) -> ToxicityModel:
    """Fit on labelled documents: (text, toxic 0 or 1).

    The machine has up to ``landmarks`` landmarks of either class.  It
    uses at most about ``max_documents`` of them, chosen by a hash of their text,
    and at most ``max_words`` distinct clean and ``max_insults`` toxic words of those.
    Without toxic words, every score is low.
    """
    shared_dir(labelled.sparkSession)  # names the checkpoint folder
    known = labelled.where("toxic IS NOT NULL AND text IS NOT NULL").select("text", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, max_documents / max(1, known.count()))
    sample = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20)))
    # Copies of a toxic document would make all of its words look toxic.  Near copies mostly
    # share the smallest and largest hash of two neighbouring words, and count as one text.
    words = sample.select("toxic", F.split(F.lower("text"), r"[\s.,;:!?()\"]+").alias("words"))
    pairs = F.zip_with("words", F.slice("words", 2, F.size("words")), lambda a, b: F.xxhash64(a, b))
    usual = F.filter("words", lambda w: F.length(w).between(3, 30))
    # An insult has many endings, so its stem may tell more than the word, which ends in a space.
    units = F.concat(F.transform(usual, lambda w: F.concat(w, F.lit(" "))), F.transform(usual, lambda w: F.substring(w, 1, STEM)))
    own = F.xxhash64(F.array_min(pairs), F.array_max(pairs)).alias("own")
    # Selected first, as the hashes would else be worked out again for each unit.
    texts = words.select("toxic", own, F.array_distinct(units).alias("units"))
    places = texts.select("toxic", "own", F.explode("units").alias("unit")).distinct().checkpoint()
    counted = places.groupBy("unit").agg(F.sum("toxic").alias("bad"), F.count("*").alias("all")).checkpoint()
    suspects = counted.where(f"bad > 1 AND bad > {TELLING} * `all`").select("unit", (F.col("all") - F.col("bad")).alias("clean"))
    spread = {r["all"]: r["count"] for r in counted.groupBy("all").count().collect()}
    n_texts = places.agg(F.count_distinct("own")).first()[0]
    blamed = _blamed(places.where("toxic = 1").join(suspects, "unit").select("own", "unit", "clean").toPandas(), n_texts, spread)
    told = labelled.sparkSession.createDataFrame([(unit,) for unit in blamed], "told string")
    whole = counted.where("unit LIKE '% '").withColumn("stem", F.rtrim(F.substring("unit", 1, STEM)))
    told_by = lambda part: whole.where("bad > 0.5 * `all`").join(F.broadcast(told), F.col("told") == F.col(part), "left_semi")
    insults = told_by("unit").union(told_by("stem")).distinct().orderBy(F.desc("bad"), "unit").limit(max_insults)
    others = whole.where("bad < 0.5 * `all`").join(F.broadcast(told), F.col("told") == F.col("stem"), "left_anti")
    others = others.orderBy(F.xxhash64("unit"), "unit").limit(max_words)
    positive, negative = ([r.unit.rstrip(" ") for r in part.select("unit").collect()] for part in (insults, others))
    if not positive or not negative:
        return ToxicityModel(np.zeros(TRIPLES, np.float32), 1.0, 5.0)
    # Learn against few clean words first, then also against those that look most toxic.
    against, hardest = set(negative[:3000]), negative[:landmarks]
    for _ in range(ROUNDS):
        weights = _fit_machine(positive, sorted(against), positive[:landmarks] + hardest)
        margins = word_margins(letters_of(" ".join(negative))[:-1], weights)
        order = np.argsort(-margins)
        hardest = [negative[k] for k in order[:landmarks]]
        against |= {negative[k] for k in order[:1500]}
    raw = ToxicityModel(weights, 1.0, 0.0)

    @F.pandas_udf("double")
    def margin(texts: pd.Series) -> pd.Series:
        return texts.map(raw.margin)

    pairs = sample.select("toxic", margin("text")).toPandas().to_numpy(float)
    slope, centre = _fit_curve(pairs[:, 1], pairs[:, 0] > 0)
    return ToxicityModel(raw.weights, slope, centre)


def _fit_curve(margins: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and centre of a logistic curve, by Newton steps with a light penalty."""
    scale = margins.std() or 1.0
    data = np.column_stack([(margins - margins.mean()) / scale, np.ones(len(margins))])
    curve = np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(data @ curve, -30, 30)))
        slope = data.T @ (toxic - chance) - 0.01 * curve
        curve += np.linalg.solve((data * (chance * (1 - chance))[:, None]).T @ data + 0.01 * np.eye(2), slope)
    steep = max(curve[0], 1e-3)
    return float(steep / scale), float(margins.mean() - scale * curve[1] / steep)


def _held_out() -> Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on the labelled documents outside the held-out fifth."""
    known = labels.where(~_held_out()).select("doc_id", "toxic")
    return fit(docs.select("doc_id", "text").join(known, "doc_id"))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted.

    Labels of the held-out fifth (by a checksum of doc_id) play no part in the fit.
    """
    scored = docs.select("doc_id", _held_out().alias("held_out"), fit_on_labels(docs, labels).score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
