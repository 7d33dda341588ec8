"""Language identification in two steps: the language family, then the language within it.

Both steps use linear support vector machines on counts of letter sequences, one
for each pair of families and one for each pair of languages of a family, so
closely related languages are told apart by what differs between just them. The
models are linear in the counts: every word has a fixed contribution, looked up
once per distinct word, and whole texts cost little more than splitting them.
"""

from __future__ import annotations

import zlib
from itertools import combinations

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.llm.tables import map_texts, read_table

UNDETERMINED = "und"
FEATURES = 1 << 13
SAMPLE_PER_LANGUAGE = 500
# Families of the languages most common on the web, by ISO 639-1 code.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af",
    "romance": "fr es it pt ro ca gl oc",
    "slavic": "ru uk be pl cs sk sl hr sr bs bg mk",
    "semitic": "ar he mt am",
    "turkic": "tr az kk uz ky tk",
    "uralic": "fi et hu",
    "indic": "hi bn mr ne pa gu ur",
}
_FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
_WORD = regex.compile(r"\p{M}*\p{L}[\p{L}\p{M}]*")


def family_of(language: str) -> str:
    """The family of a language code; a code without a known family is its own."""
    return _FAMILY.get(language.lower().split("-")[0], language)


def word_features(word: str) -> list[int]:
    """Feature numbers of a word's sequences of one to three letters, with its ends marked."""
    marked = f"<{word}>"
    return [zlib.crc32(marked[i:i + n].encode()) % FEATURES
            for n in (1, 2, 3) for i in range(len(marked) - n + 1)]


def text_features(text: str | None) -> np.ndarray:
    """Shares of all features in a text; all zero for a text without letters."""
    counts: dict[str, int] = {}
    for word in _WORD.findall((text or "").lower()):
        counts[word] = counts.get(word, 0) + 1
    total = np.zeros(FEATURES)
    for word, count in counts.items():
        np.add.at(total, word_features(word), count)
    return (total / max(total.sum(), 1.0)).astype(np.float32)


def train_svm(rows: np.ndarray, positive: np.ndarray, steps: int = 150, penalty: float = 1e-3) -> np.ndarray:
    """Weights and, last, the offset of a linear SVM, by subgradient steps on the mean hinge loss.

    Both classes count the same, however many rows each has. The mean of the
    later steps is returned.
    """
    sign = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(np.float32)
    weights, offset = np.zeros(rows.shape[1], np.float32), 0.0
    mean, mean_offset = np.zeros_like(weights), 0.0
    for step in range(1, steps + 1):
        wrong = sign * (rows @ weights + offset) < 1
        pull = wrong * sign * share
        rate = 1 / (penalty * (step + 10))
        weights = (1 - rate * penalty) * weights + rate * (pull @ rows)
        offset += pull.sum() * 0.5
        if 2 * step > steps:
            mean += weights
            mean_offset += offset
    kept = steps - steps // 2
    return np.r_[mean / kept, mean_offset / kept]


class LanguageModel:
    """The pairwise machines of both steps; ``pairs`` has (left, right) for each column of weights."""

    def __init__(self, languages: list[str], features: np.ndarray):
        """``languages`` has the label of each row of ``features``."""
        labels = np.array(languages, object)
        kin = np.array([family_of(x) for x in languages], object)
        self.families = {f: sorted(set(labels[kin == f])) for f in sorted(set(kin))}
        self.scale = np.float32(1 / max(np.sqrt((features ** 2).sum(axis=1)).mean(), 1e-9)) if len(features) else 1
        self.pairs, columns = [], []
        groups = [(kin, sorted(self.families))] + [(labels, own) for own in self.families.values()]
        for names, members in groups:
            for left, right in combinations(members, 2):
                rows = (names == left) | (names == right)
                columns.append(train_svm(features[rows] * self.scale, names[rows] == left))
                self.pairs.append((left, right, names is kin))
        table = np.array(columns, np.float32).reshape(len(columns), FEATURES + 1)
        self.weights, self.offsets = table[:, :-1].T * self.scale, table[:, -1]

    def choose(self, members: list[str], margins: np.ndarray, of_families: bool) -> tuple[str, float]:
        """The member that wins most of its pairs, by total margin among equals, and its narrowest win."""
        if len(members) == 1:
            return members[0], np.inf
        won = {m: [0, 0.0, np.inf] for m in members}
        for (left, right, families), margin in zip(self.pairs, margins.tolist(), strict=True):
            if families == of_families and left in won and right in won:
                for name, own in ((left, margin), (right, -margin)):
                    tally = won[name]
                    won[name] = [tally[0] + (own > 0), tally[1] + own, min(tally[2], own)]
        best = max(members, key=lambda m: won[m][:2])
        return best, won[best][2]

    def predict(self, margins: np.ndarray) -> tuple[str, float]:
        """Language and confidence from the margins of all pairs."""
        family, first = self.choose(sorted(self.families), margins, True)
        language, second = self.choose(self.families[family], margins, False)
        return language, float(1 / (1 + np.exp(-np.clip(2 * min(first, second), -50, 50))))


class TextScorer:
    """Predicts whole texts, remembering the contribution of a bounded number of words."""

    def __init__(self, model: LanguageModel, size: int = 500_000):
        self.model, self.size = model, size
        self.numbers: dict[str, int] = {}
        self.table = np.zeros((1024, len(model.pairs) + 1), np.float32)

    def _number(self, word: str) -> int:
        number = self.numbers[word] = len(self.numbers)
        if number >= len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        features = word_features(word)
        self.table[number, :-1] = self.model.weights[features].sum(axis=0)
        self.table[number, -1] = len(features)
        return number

    def __call__(self, text: str | None) -> tuple[str, float]:
        words = _WORD.findall((text or "").lower())
        if not words or not self.model.families:
            return UNDETERMINED, 0.0
        if len(self.numbers) > self.size:
            self.numbers.clear()
        known = self.numbers.get
        rows = [n if (n := known(w)) is not None else self._number(w) for w in words]
        total = np.bincount(rows) @ self.table[: max(rows) + 1].astype(np.float64) if len(rows) > len(
            self.numbers) else self.table[rows].sum(axis=0, dtype=np.float64)
        return self.model.predict(total[:-1] / total[-1] + self.model.offsets)


def fit_languages(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Train on about ``per_language`` documents of each language, drawn by a hash of their ids.

    Rows without a text or language are left out. The sample bounds what reaches
    the driver; the same rows give the same sample.
    """
    named = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    counts = {r[0]: r[1] for r in named.groupBy(lang_col).count().collect()}
    if not counts:
        return LanguageModel([], np.zeros((0, FEATURES), np.float32))
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))])
    draw = F.pmod(F.xxhash64(F.lit(7), F.col(id_col)), F.lit(1_000_003)) / F.lit(1_000_003.0)
    sample = named.where(draw < share[F.col(lang_col)]).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))

    def make():
        def row(lang, text):
            features = text_features(text.decode("utf-8", "replace"))
            at = np.flatnonzero(features)
            return lang, at.astype(np.uint16).tobytes(), features[at].tobytes()

        return row

    rows = map_texts(sample, make, "lang id,places binary,shares binary", "lang", "text").collect()
    rows.sort(key=lambda r: (r["lang"], bytes(r["places"]), bytes(r["shares"])))
    features = np.zeros((len(rows), FEATURES), np.float32)
    for own, row in zip(features, rows, strict=True):
        own[np.frombuffer(row["places"], np.uint16)] = np.frombuffer(row["shares"], np.float32)
    return LanguageModel([r["lang"] for r in rows], features)


def identify_languages(docs: DataFrame, model: LanguageModel, *, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Predicted language ``lang_pred`` and ``score`` (0 to 1) of every document, from its whole text.

    A null text or one without letters is ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        score = TextScorer(shared.value)
        return lambda doc_id, text: (doc_id, *score(text.decode("utf-8", "replace") if text else None))

    return map_texts(docs, make, "id id,lang_pred string,score double", id_col, text_col).withColumnRenamed("id", id_col)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of all documents; a quarter, chosen by a checksum of the id, is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))
    model = fit_languages(docs.where(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
