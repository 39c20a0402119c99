"""Toxicity scores from restored words, learned from labelled documents."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkwell.llm.deobfuscation import Restorer, trigram_counts, word_counts
from inkwell.sources.tables import written

#: Words also count by their first 3 to 8 letters, which inflected forms and compounds share.
STEMS = range(3, 9)
#: Toxic documents that a feature needs, and its evidence in nats.
MIN_TOXIC, MIN_EVIDENCE = 3, 7.0
#: Features that the classifier weighs at most, those with most evidence first.
MAX_FEATURES = 20_000
#: Documents whose features are counted at a time.
COUNTED_AT_ONCE = 5_000
#: Bits of the hashes by which labelled documents are told before they are moved.
HASH_BITS = 26
#: Penalty on the squared weights.
PENALTY = 0.1
#: Documents scored this high or higher are toxic.
THRESHOLD = 0.7


def features(word: bytes) -> tuple[bytes, ...]:
    """The whole word, and its beginnings with a trailing ``*``."""
    spelled = word.decode()
    return word, *(f"{spelled[:n]}*".encode() for n in STEMS if len(spelled) > n)


class ToxicityModel:
    """Logistic regression over the restored words of a document."""

    def __init__(self, restorer: Restorer, weights: dict[bytes, float], bias: float):
        self.restorer, self.weights, self.bias = restorer, weights, bias
        self._known = _known_features(weights)

    def __reduce__(self):
        return ToxicityModel, (self.restorer, self.weights, self.bias)

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic; every distinct feature counts once."""
        known = self._known(self.restorer.words(text))
        total = self.bias + sum(self.weights[x] for x in sorted(known))
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def _known_features(names: Collection[bytes]) -> Callable[[Iterable[bytes]], set[bytes]]:
    """A function that gives the features of words that are among ``names``.

    Of a word only beginnings are tried that have the length of a known one with the same three bytes.
    """
    whole = frozenset(names)
    stems = {name[:-1]: name for name in names if name.endswith(b"*")}
    lengths = defaultdict(set)
    for stem in stems:
        lengths[stem[:3]].add(len(stem))
    lengths = {start: tuple(n) for start, n in lengths.items()}

    def known(words: Iterable[bytes]) -> set[bytes]:
        found = set(whole.intersection(words))
        for word in words:
            for n in lengths.get(word[:3], ()):
                if len(word) > n and word[:n] in stems:
                    found.add(stems[word[:n]])
        return found

    return known


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_features: int = MAX_FEATURES,
) -> ToxicityModel:
    """Learn a model from ``labels`` (id and 0/1 label) of some ``documents``.

    The language model and the list of known words, which restore disguised words, are counted over every
    document.  The classifier is fitted on every labelled one and weighs at most ``max_features`` words and
    word beginnings.  Toxic and clean documents weigh the same in total, so a score does not sink because
    toxic ones are rare.  Labels that are NULL are passed over, and of several labels of one id the highest
    counts.  Without labels every document scores 0.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    restorer = Restorer(trigram_counts(texts.select("text")), word_counts(texts))
    labelled = (
        labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
        .groupBy(F.col(id_column).alias("id"))
        .agg(F.max(label_column).cast("int").alias("toxic"))
    )

    def restored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [b" ".join(restorer.words(text)) for text in batch["text"]]
            yield pd.DataFrame({"toxic": batch["toxic"], "words": words})

    # Restoring takes longest, so it is done once for all that follows.
    chosen = _likely_among(texts, labelled).join(labelled, "id").select("toxic", "text")
    fitted = written(chosen.mapInPandas(restored, "toxic int, words binary"))
    n, toxic = fitted.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not toxic:
        return ToxicityModel(restorer, {}, -30.0)
    names = _telling_features(fitted, n, toxic, max_features)
    weights, bias = _logistic(fitted, names, n - toxic, toxic)
    return ToxicityModel(restorer, weights, bias)


def _telling_features(fitted: DataFrame, n: int, toxic: int, most: int) -> list[bytes]:
    """Features that toxic documents have markedly more often than others."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), COUNTED_AT_ONCE):
                some = batch[i : i + COUNTED_AT_ONCE]
                yield from _feature_counts(some["toxic"].to_numpy() > 0, [words.split() for words in some["words"]])

    rate = toxic / n
    clean = F.col("n") - F.col("toxic")
    evidence = F.col("toxic") * F.log(F.col("toxic") / F.col("n") / rate) + F.when(
        clean > 0, clean * F.log(clean / F.col("n") / max(1 - rate, 1e-9))
    ).otherwise(0.0)
    return [
        bytes(row.feature)
        for row in fitted.mapInPandas(counted, "feature binary, toxic bigint, n bigint")
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
        .where((F.col("toxic") >= MIN_TOXIC) & (F.col("toxic") / F.col("n") > rate))
        .withColumn("evidence", evidence)
        .where(F.col("evidence") >= MIN_EVIDENCE)
        .orderBy(F.desc("evidence"), "feature")
        .limit(most)
        .select("feature")
        .collect()
    ]


def _feature_counts(toxic: np.ndarray, documents: list[list[bytes]]) -> Iterator[pd.DataFrame]:
    """How many of the documents, whose words are distinct, have each feature, and how many of them are toxic."""
    document = np.repeat(np.arange(len(documents)), [len(words) for words in documents])
    held, words = pd.factorize(np.array([*chain.from_iterable(documents)], object))
    yield _tally(words, held, toxic[document])
    spelled = [word.decode() for word in words]
    for n in STEMS:
        # Words that are not longer have no beginning of this length: -1.
        of_word, stems = pd.factorize(np.array([f"{word[:n]}*" if len(word) > n else None for word in spelled], object))
        found = of_word[held]
        # Words of a document may share a beginning, which counts once.
        pairs = np.unique(found[found >= 0] * len(documents) + document[found >= 0])
        stem, owner = np.divmod(pairs, max(len(documents), 1))
        yield _tally([x.encode() for x in stems], stem, toxic[owner])


def _tally(names: Collection[bytes], held: np.ndarray, toxic: np.ndarray) -> pd.DataFrame:
    count = [np.bincount(x, minlength=len(names)) for x in (held[toxic], held)]
    return pd.DataFrame({"feature": [*names], "toxic": count[0], "n": count[1]})


def _likely_among(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """``texts`` without most of those whose ``id`` is not in ``ids``, so that a join moves few texts in vain.

    One bit tells whether any of the ids has a certain hash.  The table of bits has a bounded size.
    """
    if texts.schema["id"].dataType != ids.schema["id"].dataType:
        return texts  # equal ids of different types have different hashes
    place = F.shiftrightunsigned(F.xxhash64("id"), 64 - HASH_BITS)
    bit = F.expr("shiftleft(1L, CAST(place & 63 AS INT))")
    bits = ids.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("row")).agg(F.bit_or(bit).alias("bits"))
    hashed = texts.withColumn("place", place).withColumn("row", F.shiftright("place", 6))
    return hashed.join(F.broadcast(bits), "row").where(F.col("bits").bitwiseAND(bit) != 0).select(texts.columns)


def _logistic(fitted: DataFrame, names: list[bytes], clean: int, toxic: int) -> tuple[dict[bytes, float], float]:
    """Weights and bias of a logistic regression with squared penalty over all rows.

    Each toxic row counts as often as there are clean rows for it.
    """
    times = max(1.0, clean / toxic)
    if not names or not clean:
        return {}, float(np.log(times * toxic / max(clean, 1e-9)))
    known = frozenset(names)

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        of_words = _known_features(known)
        for batch in batches:
            held = [[x.decode() for x in of_words(words.split())] for words in batch["words"]]
            yield pd.DataFrame({"toxic": batch["toxic"], "held": held})

    # The regression reads its rows several times.
    rows = written(fitted.mapInPandas(found, "toxic int, held array<string>")).withColumn(
        "times", F.when(F.col("toxic") > 0, times).otherwise(1.0)
    )
    vectors = CountVectorizerModel.from_vocabulary([x.decode() for x in names], "held", "features").transform(rows)
    regression = LogisticRegression(
        labelCol="toxic", weightCol="times", regParam=PENALTY / (clean + times * toxic), standardization=False
    )
    model = regression.fit(vectors)
    return dict(zip(names, model.coefficients.toArray().tolist())), float(model.intercept)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score of each text between 0 and 1; NULL counts as empty."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype=float)

    return scored(text)
