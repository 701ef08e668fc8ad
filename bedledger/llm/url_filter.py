"""URL filtering with allow/block rules and logistic regression on hashed character n-grams.

Parsing, features, gradients and scores all use native Spark expressions. The model is a fixed-size
weight vector embedded in the plan as a literal, so classification is row-wise and needs no shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bedledger.functions.columns import ColumnOrName, column, constant
from bedledger.llm.rows import sample_per_label
from bedledger.scratch import ScratchDir

ALLOW, BLOCK = "allow", "block"
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

NGRAM_LENGTHS = (3, 4, 5)
NUM_FEATURES = 2**14
# Training stops when an iteration reduces the mean loss by less than this.
TOLERANCE = 1e-3


class Rule(NamedTuple):
    """A ``verdict`` for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression weights: one per n-gram hash bucket, followed by the intercept."""

    weights: Sequence[float]

    def margin(self, features: Column) -> Column:
        def sum_weights(weights: Column) -> Column:
            return F.aggregate(
                features, F.lit(0.0), lambda acc, index: acc + weights[index]
            )

        # Bind the weights outside the sum, because Spark doesn't constant-fold over in-memory rows.
        total = F.transform(
            constant([list(self.weights)], "array<array<double>>"), sum_weights
        )[0]
        return total * _feature_value(features) + self.weights[-1]


def extract_host_and_path(url: ColumnOrName) -> tuple[Column, Column]:
    """Extract the host and path from a URL.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
    lowercased. The path continues up to ``?`` or ``#``. Both are '' if the URL is null or has no
    ``://``.
    """
    text = F.coalesce(column(url), F.lit(""))
    host, path = (F.regexp_extract(text, URL_PARTS_PATTERN, group) for group in (1, 2))
    return F.translate(host, ASCII_UPPERCASE, ASCII_UPPERCASE.lower()), path


def fit_url_model(
    labelled_df: DataFrame,
    *,
    url_col: str = "url",
    label_col: str = "blocked",
    urls_per_class: int = 2000,
    ridge: float = 1e-4,
    max_steps: int = 30,
) -> UrlModel:
    """Fit the model on at most ``urls_per_class`` distinct URLs per value of the boolean label.

    Both classes get the same total weight. Rows with a null URL or label are ignored; if no rows
    remain, the model scores every URL 0.5.
    """
    sample_df = sample_per_label(
        labelled_df, url_col, column(label_col).cast("boolean"), urls_per_class
    )
    label = F.col("label")
    features = F.col("features")
    with ScratchDir(labelled_df.sparkSession) as scratch:
        train_df, (num_blocked, num_allowed) = scratch.measured_table(
            sample_df.select(
                "label",
                _hash_ngram_features(*extract_host_and_path("value")).alias("features"),
            ),
            F.struct(F.count_if(label), F.count_if(~label)),
        )
        sample_weight = F.when(label, 0.5 / max(num_blocked, 1)).otherwise(
            0.5 / max(num_allowed, 1)
        )

        def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
            sums = np.zeros(NUM_FEATURES + 2)
            for index, total in _compute_gradient_and_loss(
                train_df, UrlModel(weights.tolist()), sample_weight
            ).collect():
                sums[index] = total
            return sums[-1] + ridge / 2 * weights @ weights, sums[:-1] + ridge * weights

        return UrlModel(
            _minimise_lbfgs(
                loss_and_gradient, np.zeros(NUM_FEATURES + 1), max_steps
            ).tolist()
        )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    *,
    url_col: str = "url",
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``score`` and ``verdict``, overwriting existing columns.

    ``rule`` is the host and path of the longest matching rule, or null; block rules win ties. The
    verdict comes from that rule. If no rule matches, the URL is blocked when ``score``, the
    predicted probability, exceeds ``threshold``. A null or malformed URL is classified with an
    empty host and path. No rows are dropped.
    """
    host, path = extract_host_and_path(url_col)
    score = F.transform(
        F.array(_hash_ngram_features(host, path)),
        lambda features: _sigmoid(model.margin(features)),
    )[0]
    scored_df = pages.withColumns({"host": host, "path": path, "score": score})
    model_verdict = F.when(F.col("score") > threshold, BLOCK).otherwise(ALLOW)
    return scored_df.withColumn("rule", _match_longest_rule(rules)).withColumns(
        {
            "rule": F.concat("rule.host", "rule.path"),
            "verdict": F.coalesce("rule.verdict", model_verdict),
        }
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    sorted_rules = sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
    )
    rules_type = "array<struct<verdict: string, host: string, path: string>>"

    def matches_url(rule: Column) -> Column:
        in_domain = F.concat(F.lit("."), "host").endswith(
            F.concat(F.lit("."), rule.host)
        )
        return in_domain & F.col("path").startswith(rule.path)

    return F.get(
        F.filter(
            constant([rule._asdict() for rule in sorted_rules], rules_type), matches_url
        ),
        0,
    )


def _hash_ngram_features(host: Column, path: Column) -> Column:
    """Return the feature index of every n-gram. Host and path use separate hash namespaces."""

    def hash_ngrams(namespace: int, text: Column) -> Column:
        padded = F.concat(F.lit("^"), F.lower(text), F.lit("$"))
        ngrams = [
            F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{n}}}))"))
            for n in NGRAM_LENGTHS
        ]
        return F.transform(
            F.concat(*ngrams),
            lambda ngram: F.pmod(F.hash(F.lit(namespace), ngram), NUM_FEATURES),
        )

    return F.concat(hash_ngrams(0, host), hash_ngrams(1, path))


def _feature_value(features: Column) -> Column:
    """Return the value of each n-gram, scaled so long and short URLs have similar vector norms."""
    return 1 / F.sqrt(F.greatest(F.size(features), F.lit(1)))


def _sigmoid(margin: Column) -> Column:
    return 0.5 + 0.5 * F.tanh(margin / 2)


def _compute_gradient_and_loss(
    train_df: DataFrame, model: UrlModel, sample_weight: Column
) -> DataFrame:
    """Return (index, sum) rows: the gradient at each weight index, and the log loss at the next."""
    margin = F.col("margin")
    label = F.col("label").cast("double")
    loss = (
        F.log1p(F.exp(-F.abs(margin))) + F.greatest(margin, F.lit(0.0)) - label * margin
    )
    error = sample_weight * (_sigmoid(margin) - label)
    terms = F.array(
        error * _feature_value(F.col("features")), error, sample_weight * loss
    )
    indices = F.concat("features", F.lit([NUM_FEATURES, NUM_FEATURES + 1]))
    return (
        train_df.withColumn("margin", model.margin(F.col("features")))
        .select(terms.alias("terms"), indices.alias("places"))
        .select("terms", F.explode("places").alias("place"))
        .groupBy("place")
        .agg(
            F.sum(
                F.col("terms")[F.greatest(F.col("place") - NUM_FEATURES + 1, F.lit(0))]
            )
        )
    )


def _minimise_lbfgs(
    objective: Callable, point: np.ndarray, max_steps: int
) -> np.ndarray:
    """Run L-BFGS with a backtracking line search. ``objective`` returns (value, gradient)."""
    value, gradient = objective(point)
    history = []
    for _ in range(max_steps):
        if np.linalg.norm(gradient) < 1e-9:
            break
        step = _quasi_newton_step(gradient, history)
        while (trial := objective(point + step))[0] > value + 1e-4 * (
            gradient @ step
        ) + 1e-12:
            step /= 2
        history.append((step, trial[1] - gradient))
        point, improvement, (value, gradient) = point + step, value - trial[0], trial
        if improvement < TOLERANCE:
            break
    return point


def _quasi_newton_step(gradient: np.ndarray, history: Sequence[tuple]) -> np.ndarray:
    if not history:
        return -gradient / np.linalg.norm(gradient)
    step, alphas = -gradient, []
    for delta_x, delta_grad in reversed(history):
        alphas.append(delta_x @ step / (delta_x @ delta_grad))
        step = step - alphas[-1] * delta_grad
    delta_x, delta_grad = history[-1]
    step *= delta_x @ delta_grad / (delta_grad @ delta_grad)
    for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
        step += (alpha - delta_grad @ step / (delta_x @ delta_grad)) * delta_x
    return step
