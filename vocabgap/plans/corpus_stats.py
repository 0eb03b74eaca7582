"""Corpus statistics built on the same tokenizer: sizes, by-source tables,
document frequency, scaled comparisons, keyness, bigrams and text audits.

Wide aggregations are written as two levels (count per word first, then per
corpus), so hot words and hot sources are absorbed by partial aggregation
before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vocabgap.functions.text import first_letter_run, pieces, words
from vocabgap.operators.frequency import by_count, paired_counts, ranked_top_k, top_k, word_counts
from vocabgap.operators.misspellings import frequent_neighbours
from vocabgap.operators.staging import written
from vocabgap.operators.tokens import answers, kept_tokens, kept_word_arrays, tokens
from vocabgap.plans.analysis import TOP_DIFFERENCES, compare_frequencies
from vocabgap.plans.common import both_corpora, corpus_labels, stopwords
from vocabgap.sources.tables import responses


def _per_corpus(spark: SparkSession, df: DataFrame, fill: dict[str, object]) -> DataFrame:
    """``df`` (one row per corpus) with a row for every corpus label, filled with ``fill``."""
    full = corpus_labels(spark).join(df, "corpus", "left")
    return full.fillna(fill) if fill else full


def stopword_removal_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per corpus: words before removal, kept, removed and distinct stopwords seen."""
    stops = stopwords(spark, tables_dir)
    toks = tokens(both_corpora(spark, tables_dir, keep=()))
    per_word = stops.flag(word_counts(toks, by=["corpus"]))
    agg = per_word.groupBy("corpus").agg(
        F.sum("count").alias("tokens"),
        F.sum(F.when(~F.col("is_stop"), F.col("count")).otherwise(0)).alias("kept"),
        F.count_if(F.col("is_stop")).alias("distinct_removed"),
    )
    agg = agg.withColumn("removed", F.col("tokens") - F.col("kept"))
    out = _per_corpus(spark, agg, {"tokens": 0, "kept": 0, "removed": 0, "distinct_removed": 0})
    return out.select(
        "corpus",
        *[F.col(c).cast("bigint").alias(c) for c in ("tokens", "kept", "removed", "distinct_removed")],
    )


def word_counts_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each non-stopword word per source and corpus."""
    rows = both_corpora(spark, tables_dir, keep=("source",))
    return word_counts(kept_tokens(rows, stopwords(spark, tables_dir), keep=("source", "corpus")), by=["source", "corpus"])


def top_differences_by_source(spark: SparkSession, tables_dir: str, k: int = TOP_DIFFERENCES) -> DataFrame:
    """Per source, the ``k`` words whose human and LLM counts differ most."""
    rows = both_corpora(spark, tables_dir, keep=("source",))
    paired = paired_counts(kept_tokens(rows, stopwords(spark, tables_dir), keep=("source", "corpus")), by=["source"])
    ranked = ranked_top_k(paired, ["source"], k, by_count("diff"))
    return ranked.select("source", "rank", "word", "human_count", "llm_count", "diff")


def document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of answers of each corpus holding each non-stopword word."""
    stops = stopwords(spark, tables_dir)
    rows = both_corpora(spark, tables_dir, keep=("id",))
    kept = kept_word_arrays(rows, stops, key=["id", "corpus"])
    per_answer = kept.select("corpus", F.explode(F.array_distinct("kept")).alias("word"))
    return per_answer.groupBy("corpus", "word").agg(F.count(F.lit(1)).alias("answers"))


def corpus_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers, tokens, kept words, vocabulary, hapax and mean length per corpus."""
    stops = stopwords(spark, tables_dir)
    toks = tokens(both_corpora(spark, tables_dir, keep=()))
    per_word = stops.flag(word_counts(toks, by=["corpus"]))
    words_agg = per_word.groupBy("corpus").agg(
        F.sum("count").alias("tokens"),
        F.sum(F.when(~F.col("is_stop"), F.col("count")).otherwise(0)).alias("kept"),
        F.count_if(~F.col("is_stop")).alias("distinct_words"),
        F.count_if(~F.col("is_stop") & (F.col("count") == 1)).alias("hapax"),
    )
    answers_agg = both_corpora(spark, tables_dir, keep=()).groupBy("corpus").agg(F.count(F.lit(1)).alias("answers"))
    joined = _per_corpus(spark, answers_agg.join(words_agg, "corpus", "left"),
                         {"answers": 0, "tokens": 0, "kept": 0, "distinct_words": 0, "hapax": 0})
    return joined.select(
        "corpus",
        *[F.col(c).cast("bigint").alias(c) for c in ("answers", "tokens", "kept", "distinct_words", "hapax")],
        F.when(F.col("answers") > 0, F.col("tokens") / F.col("answers")).alias("avg_tokens"),
    )


def _with_totals(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, object, object]:
    """Paired counts and the kept-word totals H and L as scalar subqueries.

    The totals are computed inside the same plan (no driver round trip), and
    the subqueries reuse the main plan's exchange.
    """
    paired = compare_frequencies(spark, tables_dir)
    h_total = paired.select(F.sum("human_count").cast("double")).scalar()
    l_total = paired.select(F.sum("llm_count").cast("double")).scalar()
    return paired, h_total, l_total


def normalized_frequency_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per million kept words of each corpus, and the smoothed log2 ratio."""
    paired, H, L = _with_totals(spark, tables_dir)
    h, l = F.col("human_count"), F.col("llm_count")
    ratio = F.try_divide(F.try_divide(h + 0.5, H), F.try_divide(l + 0.5, L))
    return paired.select(
        "word", "human_count", "llm_count",
        F.try_divide(h * 1e6, H).alias("human_per_million"),
        F.try_divide(l * 1e6, L).alias("llm_per_million"),
        F.log2(ratio).alias("log_ratio"),
    )


def keyness_log_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed log-likelihood (G2) keyness of each word; positive marks human text."""
    paired, H, L = _with_totals(spark, tables_dir)
    h, l = F.col("human_count").cast("double"), F.col("llm_count").cast("double")
    e1 = H * (h + l) / (H + L)
    e2 = L * (h + l) / (H + L)

    def term(o, e):
        return F.when(o > 0, o * F.log(o / e)).otherwise(F.lit(0.0))

    g2 = 2 * (term(h, e1) + term(l, e2))
    sign = F.signum(h * L - l * H)
    return paired.select("word", "human_count", "llm_count", (sign * g2 + F.lit(0.0)).alias("keyness"))


def _bigrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    stops = stopwords(spark, tables_dir)
    rows = both_corpora(spark, tables_dir, keep=("id",))
    kept = kept_word_arrays(rows, stops, key=["id", "corpus"])
    n = F.greatest(F.size("kept") - 1, F.lit(0))
    pairs = F.arrays_zip(F.slice("kept", 1, n).alias("first"), F.slice("kept", 2, n).alias("second"))
    return kept.select("corpus", F.inline(pairs))


def bigram_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each pair of consecutive kept words, per corpus."""
    return _bigrams(spark, tables_dir).groupBy("corpus", "first", "second").agg(F.count(F.lit(1)).alias("count"))


def bigram_top_differences(spark: SparkSession, tables_dir: str, k: int = TOP_DIFFERENCES) -> DataFrame:
    """The ``k`` word pairs whose human and LLM counts differ most."""
    agg = _bigrams(spark, tables_dir).groupBy("first", "second").agg(
        F.count_if(F.col("corpus") == "human").alias("human_count"),
        F.count_if(F.col("corpus") == "llm").alias("llm_count"),
    ).withColumn("diff", F.abs(F.col("human_count") - F.col("llm_count")))
    return top_k(agg, k, [F.col("diff").desc(), F.col("first").asc(), F.col("second").asc()])


def answer_length_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source and corpus: answers, mean/min/max words per answer, answers without words."""
    rows = both_corpora(spark, tables_dir, keep=("source",))
    n = F.size(words("answer"))
    per = rows.select("source", "corpus", n.alias("n"))
    return per.groupBy("source", "corpus").agg(
        F.count(F.lit(1)).alias("answers"),
        F.avg("n").alias("avg_words"),
        F.min("n").cast("bigint").alias("min_words"),
        F.max("n").cast("bigint").alias("max_words"),
        F.count_if(F.col("n") == 0).alias("empty_answers"),
    )


def answer_pair_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per record with both answers: distinct kept words of each, shared, Jaccard.

    Row-local: no shuffle at all when the stopword list is inlined.
    """
    from vocabgap.sources.tables import responses

    stops = stopwords(spark, tables_dir)
    rows = responses(spark, tables_dir).where(F.col("human_answer").isNotNull() & F.col("llm_answer").isNotNull())
    if stops.inline:
        h = F.array_distinct(stops.keep_in_array(words("human_answer")))
        l = F.array_distinct(stops.keep_in_array(words("llm_answer")))
        sets = rows.select("id", h.alias("h"), l.alias("l"))
    else:
        long = rows.select("id", F.inline(F.array(
            F.struct(F.lit("human").alias("corpus"), F.col("human_answer").alias("answer")),
            F.struct(F.lit("llm").alias("corpus"), F.col("llm_answer").alias("answer")),
        )))
        kept = kept_word_arrays(long, stops, key=["id", "corpus"])
        sets = kept.groupBy("id").agg(
            F.array_distinct(F.flatten(F.collect_list(F.when(F.col("corpus") == "human", F.col("kept"))))).alias("h"),
            F.array_distinct(F.flatten(F.collect_list(F.when(F.col("corpus") == "llm", F.col("kept"))))).alias("l"),
        )
    hd, ld = F.size("h"), F.size("l")
    shared = F.size(F.array_intersect("h", "l"))
    out = sets.select("id", hd.cast("bigint").alias("human_distinct"), ld.cast("bigint").alias("llm_distinct"),
                      shared.cast("bigint").alias("shared"))
    denom = F.col("human_distinct") + F.col("llm_distinct") - F.col("shared")
    return out.withColumn("jaccard", F.when(denom > 0, F.col("shared") / denom))


# A literal backslash followed by n (two characters), as left by double escaping.
ESCAPED_NEWLINE = "\\n"


def escape_artifact_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per corpus: answers holding a literal backslash-n, such pairs, and words ``n``."""
    rows = both_corpora(spark, tables_dir, keep=())
    a = F.col("answer")
    escapes = (F.length(a) - F.length(F.replace(a, F.lit(ESCAPED_NEWLINE), F.lit("")))) / F.lit(len(ESCAPED_NEWLINE))
    n_words = F.size(F.filter(words(a), lambda w: w == F.lit("n")))
    agg = rows.groupBy("corpus").agg(
        F.count_if(F.contains(a, F.lit(ESCAPED_NEWLINE))).alias("answers_with_escape"),
        F.sum(escapes.cast("bigint")).alias("escapes"),
        F.sum(n_words).cast("bigint").alias("n_words"),
    )
    out = _per_corpus(spark, agg, {"answers_with_escape": 0, "escapes": 0, "n_words": 0})
    return out.select("corpus", *[F.col(c).cast("bigint").alias(c) for c in ("answers_with_escape", "escapes", "n_words")])


def truncated_word_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces with letters outside a-z, the fragment word they give, and how often."""
    rows = both_corpora(spark, tables_dir, keep=())
    ps = rows.select("corpus", F.explode(pieces("answer")).alias("piece"))
    foreign = F.regexp_replace(F.col("piece"), "[a-z]+", "").rlike("\\p{L}")
    counted = ps.where(foreign).groupBy("corpus", "piece").agg(F.count(F.lit(1)).alias("count"))
    return counted.select("corpus", "piece", first_letter_run("piece").alias("word"), "count")


def word_concordance(spark: SparkSession, tables_dir: str, w: str = "n") -> DataFrame:
    """Every answer with word ``w`` among its words: id, corpus, occurrences, answer."""
    rows = both_corpora(spark, tables_dir, keep=("id",))
    occ = F.size(F.filter(words("answer"), lambda x: x == F.lit(w)))
    return rows.select("id", "corpus", occ.cast("bigint").alias("occurrences"), "answer").where(F.col("occurrences") > 0)


# A word that occurs so many times as often as its neighbour is probably what was meant.
MISSPELLING_RATIO = 100
MISSPELLING_LETTERS = 4


def likely_misspellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that are probably misspellings of a much more frequent word, with their counts and that word."""
    counts = written(paired_counts(tokens(both_corpora(spark, tables_dir, keep=()))), "all-word-counts")
    uses = counts.select("word", (F.col("human_count") + F.col("llm_count")).alias("n"))
    rare = stopwords(spark, tables_dir).remove_from(uses.where(F.length("word") >= MISSPELLING_LETTERS))
    found = frequent_neighbours(rare, uses, MISSPELLING_RATIO)
    return counts.join(found, "word").select("word", "human_count", "llm_count", "likely_word", "likely_count")


def score_by_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per corpus and word: records whose answer has it, their mean score, and the mean score of the corpus.

    Only records with a finite score take part.
    """
    scored = responses(spark, tables_dir).select("id", "score", "human_answer", "llm_answer").where(
        F.col("score").isNotNull() & ~F.isnan("score") & (F.abs("score") != float("inf"))
    )
    rows = answers(scored, keep=("id", "score"))
    means = rows.groupBy("corpus").agg(F.avg("score").alias("corpus_mean"))
    used = kept_word_arrays(rows, stopwords(spark, tables_dir), key=["id", "corpus", "score"]).select(
        "corpus", "score", F.explode(F.array_distinct("kept")).alias("word")
    )
    by_word = used.groupBy("corpus", "word").agg(F.count("*").alias("records"), F.avg("score").alias("mean_score"))
    return by_word.join(F.broadcast(means), "corpus").select("corpus", "word", "records", "mean_score", "corpus_mean")
