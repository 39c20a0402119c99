"""Language of texts in two steps: first the family, then the language among its relatives.

Both steps decide between each pair of candidates with a linear support vector machine.  Families differ in
coarse traits that closely related languages share, so each machine only has to learn one kind of difference.
"""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Families of closely related languages; a language that is in none is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
}
#: Predicted for texts without a letter.
UNDETERMINED = "und"
#: Labelled documents of each language that the machines learn from, about.
FIT_DOCUMENTS = 1_000
#: Features into which sequences of one to three bytes are hashed.
FEATURES = 8_192
#: Bytes of a text that are looked at in one go.
AT_ONCE = 1 << 20
_LETTER = re.compile(r"[^\W\d_]")
_NO_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def _features(text: str) -> list[np.ndarray]:
    """Hashed sequences of one to three bytes at every place of a text, block by block.

    Letter case does not count, and whatever is no ASCII letter or part of another character is a space.
    """
    words = np.frombuffer(b" %s  " % b" ".join(text.lower().encode().translate(_NO_LETTERS).split()), np.uint8)
    found = []
    for start in range(0, len(words) - 2, AT_ONCE):
        block = words[start : start + AT_ONCE + 2].astype(np.uint32)
        a, b, c = block[:-2], block[1:-1], block[2:]
        grams = np.concatenate([a, 1 << 24 | a << 8 | b, 2 << 24 | a << 16 | b << 8 | c])
        found.append((grams * np.uint32(2_654_435_761)) >> np.uint32(32 - FEATURES.bit_length() + 1))
    return found


def profile(text: str) -> np.ndarray:
    """How often each feature occurs in a text: square roots of the counts, with length one."""
    counts = sum((np.bincount(x, minlength=FEATURES) for x in _features(text)), np.zeros(FEATURES, np.int64))
    roots = np.sqrt(counts, dtype=np.float32)
    return roots / max(np.linalg.norm(roots), 1e-9)


class Pairwise:
    """One linear support vector machine for each pair of classes; the class with most votes wins."""

    def __init__(self, profiles: np.ndarray, labels: np.ndarray):
        self.classes = sorted(set(labels))
        self.pairs = list(combinations(range(len(self.classes)), 2))
        self.machines = np.zeros((len(self.pairs), profiles.shape[1] + 1), np.float32)
        for i, (a, b) in enumerate(self.pairs):
            rows = np.isin(labels, [self.classes[a], self.classes[b]])
            self.machines[i] = _machine(profiles[rows], np.where(labels[rows] == self.classes[a], 1.0, -1.0))

    def predict(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of each row's class, and how sure it is: 1/2 if its closest rival is as likely."""
        sides = profiles @ self.machines[:, :-1].T + self.machines[:, -1]
        votes = np.zeros((len(profiles), len(self.classes)))
        closest = np.full(votes.shape, np.inf)
        for i, (a, b) in enumerate(self.pairs):
            for one, side in ((a, sides[:, i]), (b, -sides[:, i])):
                votes[:, one] += side > 0
                closest[:, one] = np.minimum(closest[:, one], side)
        # Equal votes are settled by the closest contest.
        best = (votes + 1 / (1 + np.exp(-np.clip(closest, -30, 30))) / 2).argmax(axis=1)
        return best, 1 / (1 + np.exp(-3 * np.clip(closest[np.arange(len(best)), best], -10, 10)))


def _machine(rows: np.ndarray, sides: np.ndarray, penalty: float = 1e-4) -> np.ndarray:
    """Weights and bias that separate rows of side 1 from rows of side -1: squared hinge loss, by AdaGrad.

    Both sides weigh the same, however many rows they have.
    """
    weights, steps = np.zeros(rows.shape[1] + 1, np.float32), np.full(rows.shape[1] + 1, 1e-8, np.float32)
    share = np.where(sides > 0, 0.5 / max((sides > 0).sum(), 1), 0.5 / max((sides < 0).sum(), 1))
    for _ in range(300):
        short = np.maximum(0, 1 - sides * (rows @ weights[:-1] + weights[-1]))
        pull = (-2 * share * sides * short).astype(np.float32)
        slope = np.append(pull @ rows + penalty * weights[:-1], pull.sum())
        steps += slope**2
        weights -= 0.5 * slope / np.sqrt(steps)
    return weights


class LanguageModel:
    """A machine for the families and one for the languages of each family."""

    def __init__(self, profiles: np.ndarray, languages: np.ndarray, families: dict[str, tuple[str, ...]]):
        family_of = {language: family for family, members in families.items() for language in members}
        family = np.array([family_of.get(language, f"only {language}") for language in languages])
        self.families = Pairwise(profiles, family)
        self.languages = [Pairwise(profiles[family == f], languages[family == f]) for f in self.families.classes]

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        """Language and certainty of each text that has a letter."""
        if not texts or not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        profiles = np.stack([profile(text) for text in texts])
        family, certain = self.families.predict(profiles)
        found = [(UNDETERMINED, 0.0)] * len(texts)
        for number in set(family.tolist()):
            rows = np.flatnonzero(family == number)
            relatives = self.languages[number]
            language, among = relatives.predict(profiles[rows])
            for row, one, sure in zip(rows.tolist(), language.tolist(), among.tolist()):
                found[row] = (str(relatives.classes[one]), float(min(certain[row], sure)))
        return found


def fit_languages(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    language_column: str = "lang",
    families: dict[str, tuple[str, ...]] = FAMILIES,
    fit_documents: int = FIT_DOCUMENTS,
) -> LanguageModel:
    """Learn from documents that state their language.

    About ``fit_documents`` of each language are drawn by a hash of their id; only their profiles reach
    Spark's driver.  Documents without an id, a language or a letter are passed over.
    """
    known = documents.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(language_column).alias("lang")
    ).where(F.col("lang").isNotNull() & F.col("id").isNotNull() & F.col("text").rlike(r"\p{L}"))
    drawn = known.groupBy("lang").agg((F.lit(fit_documents) / F.count("*")).alias("share"))
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / (1 << 20)
    chosen = known.join(F.broadcast(drawn), "lang").where(place < F.col("share"))

    @F.pandas_udf("binary")
    def profiled(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: profile(text).astype(np.float16).tobytes())

    rows = chosen.select("lang", "id", profiled("text").alias("profile")).orderBy("lang", "id").toArrow()
    profiles = [np.frombuffer(p.as_buffer(), np.float16).astype(np.float32) for p in rows.column("profile")]
    stacked = np.stack(profiles) if profiles else np.zeros((0, FEATURES), np.float32)
    return LanguageModel(stacked, np.array(rows.column("lang").to_pylist(), object), families)


def language(text: Column, model: LanguageModel) -> Column:
    """``lang`` and ``score`` (0 to 1) of each text; ``und`` and 0 for NULL and texts without a letter."""

    @F.pandas_udf("lang string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        found = [(UNDETERMINED, 0.0)] * len(texts)
        rows = [i for i, text in enumerate(texts) if text and _LETTER.search(text)]
        for start in range(0, len(rows), 1000):
            some = rows[start : start + 1000]
            for row, answer in zip(some, model.predict([texts.iloc[i] for i in some])):
                found[row] = answer
        return pd.DataFrame(found, columns=["lang", "score"])

    return predicted(text)
