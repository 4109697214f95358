"""Score document quality from text features and site-level priors using empirical Bayes.

A logistic model on surface statistics gives each text a likelihood ratio. Its prior is the mean of
the other documents under the same path, shrunk toward the host mean, which is in turn shrunk toward
the corpus mean. Shrinkage is estimated from the corpus: the more sites differ, the weaker it is.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewloom.kernels.arrays import flatten_values
from reviewloom.llm.kernels.signals import SIGNALS, signal_batches
from reviewloom.llm.rows import Groups, document_key, drop_documents, text_or_empty
from reviewloom.sources.scratch import materialize, materialize_with_metrics

MAX_TRAINING_ROWS = 50_000
MIN_QUALITY = 0.5

RIDGE = 1.0
NEWTON_STEPS = 50

# Bounds on prior strength, expressed as a pseudo-count of documents.
MIN_STRENGTH, MAX_STRENGTH = 1.0, 1e9

# Clip rates away from 0 and 1 so that text evidence can always outweigh a site's prior.
MIN_RATE = 1e-3


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression on the text ``SIGNALS`` and their square roots.

    ``base_rate`` is the fraction of good documents in the training set.
    """

    weights: tuple[float, ...]
    intercept: float
    base_rate: float

    def log_odds(self, signals: Column) -> Column:
        """Return the log-odds that a text with these signals is good."""
        features = [signals[index] for index in range(len(SIGNALS))]
        terms = zip([*features, *map(F.sqrt, features)], self.weights, strict=True)
        return sum((value * weight for value, weight in terms), F.lit(self.intercept))


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> QualityModel:
    """Fit a quality model on at most ``max_rows`` labelled documents, sampled by hash.

    ``labels`` has ``doc_id`` and ``quality``, 1 for good and 0 for bad. Other values and null ids
    are skipped, and multiple labels for a document are averaged. With no labels, the model predicts
    0.5 for every text.
    """
    valid_labels = labels.filter(
        F.col("quality").cast("double").isin(0.0, 1.0) & F.isnotnull("doc_id")
    )
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg(F.col("quality").cast("double")).alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    texts = docs.select("doc_id", text_or_empty()).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    sample = _with_signals(texts).orderBy("doc_id", "signals").limit(max_rows).toArrow()
    signals = flatten_values(sample["signals"]).reshape(-1, len(SIGNALS))
    return _logistic_fit(
        np.hstack([signals, np.sqrt(signals)]), sample["label"].to_numpy()
    )


def url_site(url: Column | str) -> dict[str, Column]:
    """Extract a URL's host and top-level directory as the ``host`` and ``path`` arguments."""
    host, path = (F.try_parse_url(url, F.lit(part)) for part in ("HOST", "PATH"))
    return {"host": F.lower(host), "path": F.regexp_extract(path, "^/([^/]*)/", 1)}


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    host: Column | str,
    path: Column | str,
    min_quality: float = MIN_QUALITY,
) -> DataFrame:
    """Estimate the probability that each row of ``docs`` is good, and flag whether it is ``kept``.

    ``text_quality`` is the model's prediction from the text alone. ``host_quality`` and
    ``path_quality`` are leave-one-out posterior means for the document's site, which avoids
    double-counting its own evidence. ``quality`` combines that evidence with ``path_quality`` by
    Bayes' rule. Rows include ``doc_id`` and the ``document_key``.

    A text that is null or has no words gets quality 0 and null ``text_quality``, and is excluded
    from site statistics. A null host or path is treated as a regular site. The ``min_quality``
    threshold is inclusive. Null ids are preserved, and duplicate rows are each counted and
    returned. Other columns are ignored, and empty input produces empty output.
    """
    site = F.struct(_as_text(host).alias("host"), _as_text(path).alias("path")).alias(
        "site"
    )
    signals = _with_signals(docs.select(document_key(), site, text_or_empty()))
    has_words = F.col("signals")[SIGNALS.index("brevity")] < 1
    log_odds = F.when(has_words, model.log_odds(F.col("signals")))
    scored = materialize(
        signals.select("key", "site", log_odds.alias("log_odds")), "text-scores"
    )
    scored = scored.withColumn("text_quality", _logistic(F.col("log_odds")))

    sites, corpus_mean, host_strength, path_strength = _site_statistics(
        scored.dropna(subset="log_odds")
    )

    def posterior_mean(
        prior: Column, strength: float, sum_col: str, count_col: str
    ) -> Column:
        leave_one_out_sum = F.col(sum_col) - F.col("text_quality")
        return (prior * strength + leave_one_out_sum) / (
            strength + F.col(count_col) - 1
        )

    host_quality = posterior_mean(
        F.lit(corpus_mean), host_strength, "host_total", "host_rows"
    )
    path_quality = posterior_mean(host_quality, path_strength, "total", "n_rows")
    log_likelihood_ratio = F.col("log_odds") - _logit(F.lit(model.base_rate))
    quality = F.zeroifnull(
        F.round(_logistic(log_likelihood_ratio + _logit(path_quality)), 9)
    )
    return sites.attach(scored, "left").select(
        "key.doc_id",
        F.round("text_quality", 9).alias("text_quality"),
        F.round(host_quality, 9).alias("host_quality"),
        F.round(path_quality, 9).alias("path_quality"),
        quality.alias("quality"),
        (quality >= min_quality).alias("kept"),
        "key",
    )


def drop_low_quality(docs: DataFrame, model: QualityModel, **settings) -> DataFrame:
    """Drop the rows of ``docs`` that ``score_quality`` rejects, preserving all columns.

    Rows with the same id and text are all dropped if any of them is rejected.
    """
    return drop_documents(
        docs, score_quality(docs, model, **settings).filter("NOT kept")
    )


def _site_statistics(scored: DataFrame) -> tuple[Groups, float, float, float]:
    """Return path and host aggregates, the corpus mean, and the host and path prior strengths."""
    # Sum as decimals so the result does not depend on row order.
    exact_sum = F.sum(F.col("text_quality").cast("decimal(18, 12)"))
    paths = scored.groupBy("site").agg(
        F.count("*").alias("n_rows"), exact_sum.alias("total")
    )
    mean_expr = F.sum("total").cast("double") / F.sum("n_rows")
    paths, metrics = materialize_with_metrics(paths, "paths", mean=mean_expr)
    hosts = paths.groupBy(F.struct("site.host").alias("host")).agg(
        F.count("*").alias("n_rows"),
        F.sum("n_rows").alias("host_rows"),
        F.sum("total").cast("double").alias("host_total"),
    )
    hosts = Groups.store(hosts, "host")
    paths = paths.select(
        "site",
        F.struct("site.host").alias("host"),
        F.col("n_rows").alias("path_rows"),
        F.col("total").cast("double"),
    )
    sites = (
        hosts.attach(paths)
        .drop("host", "n_rows")
        .withColumnRenamed("path_rows", "n_rows")
    )
    sites = Groups.store(sites, "site")
    if not sites.count:
        return sites, 0.5, MAX_STRENGTH, MAX_STRENGTH

    n = F.col("n_rows").cast("double")
    corpus_mean = metrics["mean"]
    path_mean = F.col("total") / n
    host_mean = F.col("host_total") / F.col("host_rows")
    variance_stats = sites.table.agg(
        F.sum(n * (host_mean - corpus_mean) ** 2).alias("of_hosts"),
        F.sum(n * (1 - F.col("host_rows") / sites.n_rows)).alias("host_weight"),
        F.sum(n * (path_mean - host_mean) ** 2).alias("of_paths"),
        F.sum(n * (1 - n / F.col("host_rows"))).alias("path_weight"),
    ).first()
    return (
        sites,
        corpus_mean,
        _prior_strength(
            corpus_mean,
            variance_stats.of_hosts,
            hosts.count - 1,
            variance_stats.host_weight,
        ),
        _prior_strength(
            corpus_mean,
            variance_stats.of_paths,
            sites.count - hosts.count,
            variance_stats.path_weight,
        ),
    )


def _prior_strength(
    mean: float, sum_of_squares: float, dof: int, weight: float
) -> float:
    """Estimate the beta prior's pseudo-count by the method of moments (Kleinman, 1973).

    ``sum_of_squares`` sums, over documents, the squared difference between their group's mean and
    its parent's. Sampling noise alone accounts for ``dof`` (degrees of freedom) times the
    per-document variance.
    """
    variance = mean * (1 - mean)
    excess = sum_of_squares - dof * variance
    if excess <= 0 or weight <= dof or dof < 1:
        return MAX_STRENGTH
    strength = variance * (weight - dof) / excess - 1
    return min(max(round(strength, 3), MIN_STRENGTH), MAX_STRENGTH)


def _logistic_fit(features: np.ndarray, labels: np.ndarray) -> QualityModel:
    """Fit a ridge logistic regression on standardised features using Newton's method."""
    base_rate = (labels.sum() + 0.5) / (len(labels) + 1)
    if not len(labels):
        return QualityModel((0.0,) * features.shape[1], 0.0, base_rate)
    centre = features.mean(axis=0)
    scale = features.std(axis=0) + 0.01
    design = np.column_stack([(features - centre) / scale, np.ones(len(labels))])
    weights = np.zeros(design.shape[1])
    for _ in range(NEWTON_STEPS):
        probs = 0.5 + 0.5 * np.tanh(design @ weights / 2)
        gradient = design.T @ (probs - labels) + RIDGE * weights
        hessian = (design.T * (probs * (1 - probs))) @ design + RIDGE * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    coefficients = weights[:-1] / scale
    intercept = float(weights[-1] - coefficients @ centre)
    return QualityModel(
        tuple(coefficients.round(6).tolist()), round(intercept, 6), float(base_rate)
    )


def _with_signals(texts: DataFrame) -> DataFrame:
    schema = texts.drop("text").schema.toDDL() + ", signals array<double>"
    return texts.mapInArrow(signal_batches, schema)


def _as_text(column: Column | str) -> Column:
    return (F.col(column) if isinstance(column, str) else column).cast("string")


def _logistic(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _logit(rate: Column) -> Column:
    rate = F.least(F.greatest(rate, F.lit(MIN_RATE)), F.lit(1 - MIN_RATE))
    return F.log(rate / (1 - rate))
