"""Jobs that take questions as the unit: what people and the model do with the same question."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vocabgap.operators import consistency
from vocabgap.operators.frequency import word_counts
from vocabgap.operators.richness import vocabulary_growth as growth
from vocabgap.operators.tokens import answers, kept_tokens, kept_word_arrays
from vocabgap.plans.common import both_corpora, corpus_labels, stopwords
from vocabgap.plans.quality import deduplicate
from vocabgap.sources.tables import responses


def answer_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How alike the answers to each question are, for people and for the model; records loaded twice count once."""
    rows = answers(deduplicate(responses(spark, tables_dir)), keep=("id", "question_id"))
    kept = kept_word_arrays(rows, stopwords(spark, tables_dir), key=["id", "question_id", "corpus"])
    return consistency.mean_similarity(kept, ["question_id", "corpus"], "kept").withColumn(
        "mean_similarity", F.round("mean_similarity", 9)
    )


def paired_word_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In how many questions a word is used by both sides, only by people, or only by the model.

    Only questions that both have answered take part, and each counts once, however many or long its
    answers are. ``z`` is the sign test's score: positive for words that people prefer.
    """
    rows = both_corpora(spark, tables_dir, keep=("question_id",))
    by_people, by_model = (F.max(F.col("corpus") == corpus) for corpus in ("human", "llm"))
    answered = rows.groupBy("question_id").agg(by_people.alias("human"), by_model.alias("llm")).where("human and llm")
    used = kept_tokens(rows, stopwords(spark, tables_dir), keep=("question_id", "corpus")).groupBy("question_id", "word").agg(
        by_people.alias("human"), by_model.alias("llm")
    )
    counts = used.join(answered.select("question_id"), "question_id", "left_semi").groupBy("word").agg(
        F.count_if(F.expr("human and llm")).alias("in_both"),
        F.count_if(F.expr("human and not llm")).alias("human_only"),
        F.count_if(F.expr("llm and not human")).alias("llm_only"),
    )
    apart = F.col("human_only") + F.col("llm_only")
    return counts.withColumn("z", F.when(apart > 0, (F.col("human_only") - F.col("llm_only")) / F.sqrt(apart)))


def vocabulary_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct words to expect in equally long parts of both corpora, in ten steps up to the smaller corpus."""
    counts = word_counts(kept_tokens(both_corpora(spark, tables_dir, keep=()), stopwords(spark, tables_dir)), by=["corpus"])
    return growth(counts, corpus_labels(spark))
