"""Language identification in two steps: first the family, then the language within it.

Both steps are tournaments of one-versus-one linear support vector machines on hashed character
n-grams. The machines of a family see only that family's texts, so all their weight goes to what
tells close relatives apart. Each machine is fitted in a task, on a bounded sample.
"""

import unicodedata
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedledger.functions.columns import ColumnOrName, column, constant
from bedledger.llm.batches import find_run_starts
from bedledger.llm.rows import sample_per_label
from bedledger.scratch import ScratchDir

UNDETERMINED = "und"

# ISO 639-1 codes by family. Any other language is a family of its own.
LANGUAGE_FAMILIES = {
    "Baltic": ("lt", "lv"),
    "Celtic": ("br", "cy", "ga", "gd"),
    "Germanic": (
        "af",
        "da",
        "de",
        "en",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "Indo-Aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "Malayo-Polynesian": ("id", "jv", "ms", "tl"),
    "Romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Turkic": ("az", "kk", "ky", "tr", "uz"),
    "Uralic": ("et", "fi", "hu"),
}

MAX_NGRAM_LENGTH = 4
MIN_FEATURE_BITS = 10
NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# No lower code point is a combining mark.
FIRST_COMBINING_MARK = 0x300
# A long text is counted this many characters at a time, which doesn't change its features.
CHARACTERS_PER_STEP = 2**17
# A margin of 1, which the fit aims at, counts as a confidence of 0.98.
MARGIN_SLOPE = 4.0
MAX_EPOCHS, TOLERANCE = 30, 0.02


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One machine for each pair of ``sides``, which are groups of languages.

    ``weights`` has a row per feature and a column per pair, in the order of ``combinations``.
    """

    sides: Sequence[tuple[str, ...]]
    weights: np.ndarray

    def winner(self, features: np.ndarray, values: np.ndarray) -> tuple[int, float]:
        """The side with most wins, and the confidence of its worst contest, which settles ties."""
        margins = [[] for _ in self.sides]
        pairs = combinations(margins, 2)
        for (first, second), margin in zip(
            pairs, (values @ self.weights[features]).tolist()
        ):
            first.append(margin)
            second.append(-margin)
        records = [
            (sum(margin > 0 for margin in own), min(own, default=np.inf))
            for own in margins
        ]
        best = records.index(max(records))
        return best, 0.5 + 0.5 * np.tanh(MARGIN_SLOPE * records[best][1] / 2)


@dataclass(frozen=True)
class LanguageModel:
    """The tournament between the ``families``, and for each of them the one ``within`` it."""

    families: OneVsOneClassifier
    within: Sequence[OneVsOneClassifier]
    feature_bits: int

    def languages(self) -> list[str]:
        return [language for family in self.families.sides for language in family]

    def predict(self, text: str | None) -> tuple[str, float]:
        features, values = _extract_features(text, self.feature_bits)
        if not len(features) or not self.within:
            return UNDETERMINED, 0.0
        family, family_score = self.families.winner(features, values)
        member, member_score = self.within[family].winner(features, values)
        return self.within[family].sides[member][0], family_score * member_score


def fit_language_model(
    docs: DataFrame,
    *,
    text_col: str = "text",
    lang_col: str = "lang",
    texts_per_language: int = 1000,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
    penalty: float = 1.0,
    feature_bits: int = 16,
    max_model_bytes: int = 64 * 2**20,
) -> LanguageModel:
    """Fit on at most ``texts_per_language`` distinct whole texts of each language.

    Rows with a null label, or whose text is null or has no letter, are left out. Without any other
    row the model knows no language. ``penalty`` is the machines' cost of a margin violation.

    The model goes to every task, so its weights never exceed ``max_model_bytes``. Each machine has
    2 ** ``feature_bits`` of them, and the defaults hold 256 machines. With more machines, n-grams
    are hashed into fewer features. Labels so many that not even ``MIN_FEATURE_BITS`` fit raise a
    ValueError before any machine is fitted; grouping them into ``families`` takes fewer machines.
    """
    usable = docs.filter(column(text_col).rlike(r"\p{L}"))
    sample = sample_per_label(
        usable, text_col, column(lang_col).cast("string"), texts_per_language
    )
    with ScratchDir(docs.sparkSession) as scratch:
        sample, labels = scratch.measured_table(sample, F.collect_set("label"))
        groups = _group_by_family(sorted(labels), families)
        tournaments = [
            groups,
            *[[(language,) for language in group] for group in groups],
        ]
        contests = [pair for sides in tournaments for pair in combinations(sides, 2)]
        bits = _choose_feature_bits(len(contests), feature_bits, max_model_bytes)
        examples = sample.select(
            "label", _to_sparse_vector("value", bits).alias("vector")
        )
        machines = iter(
            _fit_pairwise_classifiers(scratch.table(examples), contests, penalty, bits)
        )

    def fitted(sides: Sequence[tuple[str, ...]]) -> OneVsOneClassifier:
        own = np.float32([next(machines) for _ in combinations(sides, 2)])
        return OneVsOneClassifier(
            sides, np.ascontiguousarray(own.reshape(-1, 2**bits).T)
        )

    between, *within = map(fitted, tournaments)
    return LanguageModel(between, within, bits)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` from 0 to 1, judged on the whole text alone.

    A text that is null or has no letter gives ``und`` and 0, as does a model without languages. A
    tie goes to the language that sorts first. All rows and columns stay; columns that already have
    the two names are replaced.
    """
    found = _predict_language(model, text_col)
    return docs.withColumns({"lang_pred": found["language"], "score": found["score"]})


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    wanted: Sequence[str] | None = None,
    min_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """The rows identified with ``min_score`` as one of ``wanted``, by default any learned language.

    A model without languages has no ground to reject more than the texts without a letter.
    """
    if not model.languages():
        return docs.filter(column(text_col).rlike(r"\p{L}"))
    found = _predict_language(model, text_col)
    is_wanted = found["language"].isin(
        model.languages() if wanted is None else list(wanted)
    )
    return docs.filter(is_wanted & (found["score"] >= min_score))


def _predict_language(model: LanguageModel, text: ColumnOrName) -> Column:
    @F.arrow_udf("language string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        kind = pa.struct({"language": pa.string(), "score": pa.float64()})
        return pa.array([model.predict(text.as_py()) for text in texts], kind)

    return predict(column(text))


def _extract_features(text: str | None, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashed n-grams of the words, and the roots of their shares: a vector of length 1."""
    if not any(map(str.isalpha, text or "")):
        return np.empty(0, np.int32), np.empty(0, np.float32)
    padded = f" {unicodedata.normalize('NFC', text)} "
    features, counts = reduce(_merge_counts, _count_ngrams(padded, bits))
    return features, np.sqrt(counts / counts.sum(), dtype=np.float32)


def _count_ngrams(text: str, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each stretch of the text, the hashed n-grams that end in it, and their counts."""
    carried = np.empty(0, np.uint32)
    for start in range(0, len(text), CHARACTERS_PER_STEP):
        stretch = (
            text[start : start + CHARACTERS_PER_STEP].casefold().encode("utf-32-le")
        )
        symbols = _normalize_word_separators(
            np.concatenate([carried, np.frombuffer(stretch, "<u4")])
        )
        grams = [symbols * NGRAM_HASH_MULTIPLIER]
        for length in range(1, MAX_NGRAM_LENGTH):
            grams.append((grams[-1][:-1] ^ symbols[length:]) * NGRAM_HASH_MULTIPLIER)
        new = [own[max(len(carried) - reach, 0) :] for reach, own in enumerate(grams)]
        hashes = np.sort(np.concatenate(new) >> (32 - bits)).view(np.int32)
        starts = find_run_starts(hashes)
        yield hashes[starts], np.diff(starts, append=len(hashes))
        carried = symbols[1 - MAX_NGRAM_LENGTH :]


def _normalize_word_separators(points: np.ndarray) -> np.ndarray:
    """Letters and marks, such as vowel signs, with one space for whatever stands between words."""
    in_word = np.strings.isalpha(points.view("<U1"))
    others = set(points[~in_word & (points >= FIRST_COMBINING_MARK)].tolist())
    if marks := [
        point for point in others if unicodedata.category(chr(point))[0] == "M"
    ]:
        in_word |= np.isin(points, marks)
    return np.where(in_word, points, 32)[in_word | np.append(True, in_word[:-1])]


def _merge_counts(
    *counted: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    totals = np.bincount(*map(np.concatenate, zip(*counted)))
    return np.flatnonzero(totals).astype(np.int32), totals[totals > 0]


def _to_sparse_vector(text: ColumnOrName, bits: int) -> Column:
    @F.arrow_udf("features array<int>, values array<float>")
    def vectors(texts: pa.Array) -> pa.Array:
        kind = pa.struct(
            {"features": pa.list_(pa.int32()), "values": pa.list_(pa.float32())}
        )
        return pa.array([_extract_features(text.as_py(), bits) for text in texts], kind)

    return vectors(column(text))


def _group_by_family(
    languages: Sequence[str], families: Mapping[str, Sequence[str]]
) -> list[tuple[str, ...]]:
    family_of = {
        language: (name,) for name, members in families.items() for language in members
    }
    groups = {}
    for language in languages:
        groups.setdefault(family_of.get(language, language), []).append(language)
    return [tuple(group) for group in groups.values()]


def _choose_feature_bits(machines: int, wanted: int, max_bytes: int) -> int:
    """The most feature bits, up to ``wanted``, with which the machines fit into ``max_bytes``."""
    features = max_bytes // (max(machines, 1) * np.dtype(np.float32).itemsize)
    if features < 2 ** min(wanted, MIN_FEATURE_BITS):
        raise ValueError(
            f"{machines} machines don't fit into {max_bytes} bytes: "
            "group the languages into families, or raise max_model_bytes"
        )
    return min(wanted, features.bit_length() - 1)


def _fit_pairwise_classifiers(
    examples: DataFrame, contests: Sequence[tuple], penalty: float, bits: int
) -> list:
    """One weight vector per contest, positive for the languages of its first side."""
    roles = {}
    for number, sides in enumerate(contests):
        for sign, side in zip((1, -1), sides):
            for language in side:
                roles.setdefault(language, []).append({"contest": number, "sign": sign})
    role = constant(roles, "map<string, array<struct<contest: int, sign: int>>>")[
        F.col("label")
    ]

    def fit(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("draw", "ascending"), ("sign", "ascending")])
        vectors = [
            [part.values.to_numpy() for part in own.values()] for own in rows["vector"]
        ]
        weights = _fit_linear_svm(vectors, rows["sign"].to_pylist(), penalty, bits)
        return pa.table(
            {"contest": rows["contest"][:1], "weights": [weights.tobytes()]}
        )

    fitted = (
        examples.select(F.inline(role), "vector", F.xxhash64("vector").alias("draw"))
        .repartition(max(len(contests), 1), "contest")
        .groupBy("contest")
        .applyInArrow(fit, "contest int, weights binary")
    )
    return [
        np.frombuffer(weights, np.float32) for _, weights in sorted(fitted.collect())
    ]


def _fit_linear_svm(
    vectors: Sequence, signs: Sequence[int], penalty: float, bits: int
) -> np.ndarray:
    """Minimise the hinge loss by dual coordinate descent (Hsieh et al., ICML 2008).

    There is no intercept, so a text of unknown n-grams is undecided rather than the commonest.
    """
    weights = np.zeros(2**bits, np.float32)
    duals = [0.0] * len(signs)
    random = np.random.default_rng(0)
    for _ in range(MAX_EPOCHS):
        largest_step = 0.0
        for row in random.permutation(len(signs)):
            features, values = vectors[row]
            shortfall = 1 - signs[row] * float(weights[features] @ values)
            if step := min(max(shortfall, -duals[row]), penalty - duals[row]):
                duals[row] += step
                weights[features] += step * signs[row] * values
                largest_step = max(largest_step, abs(step))
        if largest_step < TOLERANCE * penalty:
            break
    return weights
