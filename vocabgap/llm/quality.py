"""Document quality from the text and from where it was found, by hierarchical empirical Bayes.

A classifier fitted on labelled documents gives each document's probability of
being unfit. Sites differ too: the share of unfit documents of a site, and of a
section within it, is estimated from its documents' probabilities and drawn
towards the level above it, the more so the fewer documents it has. How strongly
is estimated from how much sites differ in the corpus. The document's odds are
then corrected by how far its section lies from the whole corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vocabgap.llm import text_stats
from vocabgap.llm.common import shuffled_key, small_side
from vocabgap.llm.text_stats import CLASSES, WORDS
from vocabgap.operators.staging import written

# Labelled documents the classifier is fitted on; more are sampled down to this number by id.
TRAINING_DOCUMENTS = 20_000
FEATURES = 1 << 18
STEPS = 150
SHRINKAGE = 1.0

# Least chi-square statistic of a feature with the label; 15 comes by chance once in 10,000 features.
LEAST_ASSOCIATION = 15
UNFIT_ABOVE = 0.3

EDGE_MARKS = ".,;:!?\"'()"
SHARE_STEPS = np.array([0.002, 0.01, 0.03, 0.08, 0.2, 0.5])


def features(text: str | None) -> np.ndarray:
    """Distinct feature numbers of a text: its words, and how much of it each character class and repetition take."""
    words = WORDS.findall(text or "")
    found = {zlib.crc32(w.encode("utf-8", "surrogatepass")) for w in {w.strip(EDGE_MARKS).lower() for w in words} if w}
    if text:
        classes = text_stats.character_classes(text) / len(text)
        shares = dict(zip(CLASSES, classes)) | {"repeated": text_stats.repeated_words(words) / max(1, len(words))}
        found.update(
            zlib.crc32(f"share {name} {step}".encode()) for name, share in shares.items()
            for step in range(int(np.searchsorted(SHARE_STEPS, share, "right")))
        )
    return np.unique(np.fromiter(found, dtype=np.int64, count=len(found)) % FEATURES)


def telling_features(sample: DataFrame) -> DataFrame:
    """``_id``, ``_unfit`` and ``found`` of a labelled sample, with only those features that go with the label beyond chance.

    Most words say nothing about fitness, and together they would drown the few that do.
    """
    total = sample.agg(F.count("*").alias("n"), F.avg("_unfit").alias("share")).first()
    share = F.lit(total["share"] or 0.0)
    counts = sample.select("_unfit", F.explode("found").alias("feature")).groupBy("feature").agg(
        F.count("*").alias("seen"), F.sum("_unfit").alias("seen_unfit")
    )
    seen, excess = F.col("seen"), F.col("seen_unfit") - F.col("seen") * share
    spread = seen * share * (1 - share) * (1 - seen / max(1, total["n"]))
    telling = counts.where((seen >= 3) & (excess * excess > LEAST_ASSOCIATION * F.greatest(spread, F.lit(1e-9))))
    # At most FEATURES numbers.
    known = F.broadcast(telling.agg(F.collect_list("feature").alias("known")))
    return sample.crossJoin(known).select("_id", "_unfit", F.array_intersect("found", "known").alias("found"))


def fit(rows: list[np.ndarray], unfit: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression over the feature numbers in ``rows``, the last one the intercept."""
    columns = np.concatenate([np.zeros(0, np.int64), *rows])
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    weights = np.zeros(FEATURES + 1)
    slope, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        scores = weights[-1] + np.bincount(owner, weights[columns], minlength=len(rows))
        error = 1 / (1 + np.exp(-np.clip(scores, -30, 30))) - unfit
        gradient = np.append(np.bincount(columns, error[owner], minlength=FEATURES), error.sum()) / max(1, len(rows))
        gradient[:-1] += SHRINKAGE / max(1, len(rows)) * weights[:-1]
        slope = 0.9 * slope + 0.1 * gradient
        spread = 0.999 * spread + 0.001 * gradient**2
        weights -= 0.05 * (slope / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    return weights


def train(docs: DataFrame, labels: DataFrame, unfit: Column) -> np.ndarray:
    """Fits the classifier on at most ``TRAINING_DOCUMENTS`` labelled documents; ``unfit`` is a condition on ``labels``.

    Labels without a value are left out. Without labels every document gets even odds. Texts stay in the
    tasks that read them; only the numbers of their telling features are fetched.
    """
    chosen = (
        labels.select(F.col("doc_id").alias("_id"), unfit.cast("int").alias("_unfit")).dropna()
        .orderBy(shuffled_key("_id", seed=5), "_id").limit(TRAINING_DOCUMENTS)
    )

    @F.pandas_udf("array<int>")
    def numbers(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t) for t in texts], dtype=object)

    @F.pandas_udf("binary")
    def packed(found: pd.Series) -> pd.Series:
        return pd.Series([np.asarray(f, np.int32).tobytes() for f in found], dtype=object)

    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
    telling = telling_features(written(labelled.select("_id", "_unfit", numbers("text").alias("found")), "training-features"))
    sample = telling.withColumn("found", packed("found")).toPandas().sort_values("_id", kind="stable")
    return fit([np.frombuffer(f, np.int32) for f in sample["found"]], sample["_unfit"].to_numpy(dtype=float))


def score(docs: DataFrame, weights: np.ndarray, keep: list[str]) -> DataFrame:
    """``keep`` and ``p_text``, each text's probability of being unfit."""
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    @F.pandas_udf("double")
    def probability(texts: pd.Series) -> pd.Series:
        model = shared.value
        scores = np.array([float(model[-1]) + float(model[features(t)].sum()) for t in texts])
        return pd.Series(1 / (1 + np.exp(-np.clip(scores, -30, 30))))

    return docs.select(*keep, probability("text").alias("p_text"))


def _logit(p: Column) -> Column:
    safe = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(safe / (1 - safe))


def shrunken_rates(scores: DataFrame, levels: list[str]) -> DataFrame:
    """For each section (distinct ``levels``): its rate of unfit documents, shrunk level by level towards the corpus.

    A level's prior weight, in documents, is chosen by the method of moments: the
    less its groups differ beyond chance, the more they are drawn to their parent.
    Scores are summed by group before they are exchanged.
    """
    sums = written(scores.groupBy(*levels).agg(F.count("*").alias("_n"), F.sum("p_text").alias("_s")), "site-sums")
    total = sums.agg(F.sum("_n").alias("n"), F.sum("_s").alias("s")).first()
    overall = (total["s"] or 0.0) / max(1, total["n"] or 0)
    rates = None
    for depth in range(1, len(levels) + 1):
        names = levels[:depth]
        groups = sums.groupBy(*names).agg(F.sum("_n").alias("_n"), F.sum("_s").alias("_s"))
        if rates is None:
            groups = groups.withColumn("_parent", F.lit(overall))
        else:
            parents = rates.select(*[F.col(c).alias(f"_p_{c}") for c in names[:-1]], F.col("rate").alias("_parent"))
            same = [F.col(c).eqNullSafe(F.col(f"_p_{c}")) for c in names[:-1]]
            groups = groups.join(parents, same).drop(*[f"_p_{c}" for c in names[:-1]])
        chance = F.col("_parent") * (1 - F.col("_parent"))
        moments = groups.agg(
            F.sum(F.col("_n") * F.pow(F.col("_s") / F.col("_n") - F.col("_parent"), 2)).alias("between"),
            F.sum(chance).alias("by_chance"), F.sum(F.col("_n") * chance).alias("within"), F.sum("_n").alias("n"),
        ).first()
        extra = ((moments["between"] or 0.0) - (moments["by_chance"] or 0.0)) / max(1, moments["n"] or 0)
        within = (moments["within"] or 0.0) / max(1, moments["n"] or 0)
        prior = min(1e6, max(1.0, within / extra - 1)) if extra > 0 else 1e6
        rates = groups.withColumn("rate", (F.col("_s") + prior * F.col("_parent")) / (F.col("_n") + prior))
    return rates.select(*levels, "rate", F.lit(overall).alias("overall"))


def judge(docs: DataFrame, labels: DataFrame, unfit: Column, levels: list[str]) -> DataFrame:
    """The fitness of every document: ``doc_id``, ``levels``, ``p_text``, ``section_rate``, ``p_unfit`` and ``kept``.

    ``levels`` names the columns of ``docs`` that locate a document, from site to
    section; null is a value like others. Null and empty texts are judged by the
    intercept and their section alone. Repeated rows are judged one by one; an empty
    table gives no rows.
    """
    scores = written(score(docs, train(docs, labels, unfit), ["doc_id", *levels]), "quality-scores")
    rates = shrunken_rates(scores, levels)
    sections = small_side(written(
        rates.select(*[F.col(c).alias(f"_s_{c}") for c in levels], "rate", "overall"), "section-rates"
    ))
    same = [F.col(c).eqNullSafe(F.col(f"_s_{c}")) for c in levels]
    odds = _logit(F.col("p_text")) + _logit(F.col("rate")) - _logit(F.col("overall"))
    return (
        scores.join(sections, same)
        .withColumn("p_unfit", 1 / (1 + F.exp(-odds)))
        .select("doc_id", *levels, "p_text", F.col("rate").alias("section_rate"), "p_unfit", (F.col("p_unfit") <= UNFIT_ABOVE).alias("kept"))
    )
