"""The word-frequency analysis: frequency tables, their comparison and top lists.

Each job is a function of ``(spark, tables_dir)`` returning a DataFrame; the
``run_*`` functions also write results as headerless TSV. Both corpora are
tokenised from one scan and counted in one aggregation (``paired_counts``), so a
comparison costs one shuffle rather than two counts and a join.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vocabgap.operators.frequency import (
    by_count,
    frequency_outputs,
    paired_counts,
    ranked_top_k,
    top_k,
    word_counts,
)
from vocabgap.operators.tokens import HUMAN, LLM, kept_tokens, with_words
from vocabgap.plans.common import both_corpora, conversation_corpora, one_corpus, stopwords
from vocabgap.sources.fs import delete_paths, path_exists
from vocabgap.sources.stopwords import FALLBACK_STOPWORDS, Stopwords
from vocabgap.sources.stopwords import stopword_list as _stopword_list
from vocabgap.sources.tables import read_table
from vocabgap.sources.text_files import COMPARISON_SCHEMA, COUNTS_SCHEMA, read_tsv, write_tsv
from vocabgap.session import checkpoint_root, work_path

log = logging.getLogger(__name__)

TOP_WORDS = 100
TOP_DIFFERENCES = 50
REPORT_ROWS = 20


def tokenize_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each non-null answer's words in text order: ``id, corpus, words``."""
    return with_words(both_corpora(spark, tables_dir)).select("id", "corpus", "words")


def stopword_list(spark: SparkSession, tables_dir: str, list_name: str = "bilingual") -> DataFrame:
    """The distinct entries of a stopword list, exactly as stored, or the fallback."""
    return _stopword_list(spark, read_table(spark, tables_dir, "stopword_entries"), list_name)


def comparison_of(answer_rows: DataFrame, stops: Stopwords) -> DataFrame:
    """``word, human_count, llm_count, diff`` for answers tagged by corpus."""
    return paired_counts(kept_tokens(answer_rows, stops))


def compare_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-stopword word of either corpus with both counts and |difference|."""
    return comparison_of(both_corpora(spark, tables_dir, keep=()), stopwords(spark, tables_dir))


def top_differences(spark: SparkSession, tables_dir: str, k: int = TOP_DIFFERENCES) -> DataFrame:
    """The ``k`` words whose human and LLM counts differ most (diff desc, word asc)."""
    return top_k(compare_frequencies(spark, tables_dir), k, by_count("diff"))


def corpus_word_counts(spark: SparkSession, tables_dir: str, corpus: str) -> DataFrame:
    """Frequency table of one corpus; reads only that corpus's answer column."""
    rows = one_corpus(spark, tables_dir, corpus)
    return word_counts(kept_tokens(rows, stopwords(spark, tables_dir), keep=()))


def human_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each non-stopword word in the human answers."""
    return corpus_word_counts(spark, tables_dir, HUMAN)


def llm_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each non-stopword word in the LLM answers."""
    return corpus_word_counts(spark, tables_dir, LLM)


def human_top100(spark: SparkSession, tables_dir: str, k: int = TOP_WORDS) -> DataFrame:
    """The ``k`` most frequent non-stopword words of the human answers (count desc, word asc)."""
    return top_k(human_word_counts(spark, tables_dir), k, by_count())


def llm_top100(spark: SparkSession, tables_dir: str, k: int = TOP_WORDS) -> DataFrame:
    """The ``k`` most frequent non-stopword words of the LLM answers (count desc, word asc)."""
    return top_k(llm_word_counts(spark, tables_dir), k, by_count())


def run_word_counts(spark: SparkSession, tables_dir: str, corpus: str, out_dir: str,
                    k: int = TOP_WORDS, mode: str = "errorifexists") -> dict[str, str]:
    """Write one corpus's full frequency table and its top ``k`` as sorted TSV."""
    counts = corpus_word_counts(spark, tables_dir, corpus)
    targets = {"wordcount": os.path.join(out_dir, f"{corpus}_wordcount"),
               "top": os.path.join(out_dir, f"{corpus}_top{k}")}
    write_tsv(counts, targets["wordcount"], order=by_count(), mode=mode)
    write_tsv(top_k(counts, k, by_count()), targets["top"], order=by_count(), mode=mode)
    return targets


def run_comparison(spark: SparkSession, tables_dir: str, out_dir: str,
                   k: int = TOP_DIFFERENCES, mode: str = "errorifexists") -> dict[str, str]:
    """Write the comparison and its top ``k`` differences as sorted TSV."""
    cmp = compare_frequencies(spark, tables_dir)
    targets = {"comparison": os.path.join(out_dir, "comparison"),
               "top_differences": os.path.join(out_dir, "top_differences")}
    write_tsv(cmp, targets["comparison"], order=by_count("diff"), mode=mode)
    write_tsv(top_k(cmp, k, by_count("diff")), targets["top_differences"], order=by_count("diff"), mode=mode)
    return targets


def conversation_top_differences(spark: SparkSession, tables_dir: str, k: int = TOP_DIFFERENCES) -> DataFrame:
    """Top differences between user and assistant turns, with the fallback stopwords."""
    stops = Stopwords.of(spark, FALLBACK_STOPWORDS)
    return top_k(comparison_of(conversation_corpora(spark, tables_dir), stops), k, by_count("diff"))


def top20_report(spark: SparkSession, tables_dir: str, n: int = REPORT_ROWS) -> DataFrame:
    """First ``n`` rows of the human list, the LLM list and the differences.

    One aggregation feeds all three sections: each counted word fans out into
    up to three (section, value) rows, and a per-section top-``n`` with a
    partial group limit keeps at most ``n`` rows per section and partition
    before the final exchange.
    """
    paired = compare_frequencies(spark, tables_dir)
    entries = F.array(
        F.struct(F.lit("human").alias("section"), F.col("human_count").alias("value")),
        F.struct(F.lit("llm").alias("section"), F.col("llm_count").alias("value")),
        F.struct(F.lit("differences").alias("section"), F.col("diff").alias("value")),
    )
    rows = paired.select("word", F.inline(entries)).where(
        (F.col("section") == "differences") | (F.col("value") > 0)
    )
    ranked = ranked_top_k(rows, ["section"], n, [F.col("value").desc(), F.col("word").asc()])
    return ranked.select("section", "rank", "word", "value")


FULL_ANALYSIS_OUTPUTS = (
    "human_wordcount",
    "human_top100",
    "llm_wordcount",
    "llm_top100",
    "comparison",
    "top_differences",
)


def publish_analysis(paired: DataFrame, out_dir: str, mode: str = "errorifexists", top_words: int = TOP_WORDS,
                     top_diffs: int = TOP_DIFFERENCES) -> dict[str, str]:
    """Write the six outputs that follow from ``paired`` counts as sorted, headerless TSV folders.

    Answers are tokenised once: the paired counts are checkpointed to the
    shared checkpoint folder (cutting lineage, so a lost executor does not
    re-run the tokeniser), and all six outputs derive from them. In the
    default mode the run refuses to start if any output exists, and if any
    write fails it removes the outputs it wrote itself and re-raises, so the
    run either publishes all six or none.
    """
    spark = paired.sparkSession
    targets = {name: os.path.join(out_dir, name) for name in FULL_ANALYSIS_OUTPUTS}
    if mode == "errorifexists":
        existing = [p for p in targets.values() if path_exists(spark, p)]
        if existing:
            raise FileExistsError(f"outputs already exist: {existing}")
    checkpoint_root(spark)
    paired = paired.checkpoint(eager=True)
    outs = frequency_outputs(paired)
    plans = {
        "human_wordcount": (outs[HUMAN], by_count()),
        "human_top100": (top_k(outs[HUMAN], top_words, by_count()), by_count()),
        "llm_wordcount": (outs[LLM], by_count()),
        "llm_top100": (top_k(outs[LLM], top_words, by_count()), by_count()),
        "comparison": (paired, by_count("diff")),
        "top_differences": (top_k(paired, top_diffs, by_count("diff")), by_count("diff")),
    }
    written: list[str] = []
    try:
        for name in FULL_ANALYSIS_OUTPUTS:
            df, order = plans[name]
            write_tsv(df, targets[name], order=order, mode=mode)
            written.append(targets[name])
    except Exception:
        if mode == "errorifexists":
            delete_paths(spark, written)
        raise
    return targets


def run_full_analysis(spark: SparkSession, tables_dir: str, out_dir: str, mode: str = "errorifexists",
                      top_words: int = TOP_WORDS, top_diffs: int = TOP_DIFFERENCES) -> dict[str, str]:
    """Publish the six outputs for the answers of the responses table."""
    return publish_analysis(compare_frequencies(spark, tables_dir), out_dir, mode, top_words, top_diffs)


def read_full_analysis(spark: SparkSession, targets: dict[str, str]) -> DataFrame:
    """The six written outputs as rows tagged ``output``."""
    parts = []
    for name, path in targets.items():
        if name in ("comparison", "top_differences"):
            df = read_tsv(spark, path, COMPARISON_SCHEMA).select(
                F.lit(name).alias("output"), "word", F.lit(None).cast("bigint").alias("count"),
                "human_count", "llm_count", "diff",
            )
        else:
            df = read_tsv(spark, path, COUNTS_SCHEMA).select(
                F.lit(name).alias("output"), "word", "count",
                *[F.lit(None).cast("bigint").alias(c) for c in ("human_count", "llm_count", "diff")],
            )
        parts.append(df)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def full_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole analysis into a fresh folder and return the six outputs."""
    targets = run_full_analysis(spark, tables_dir, work_path(spark, "full_analysis"))
    return read_full_analysis(spark, targets)


def vocabulary_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct words of each corpus, shared and one-sided counts, and Jaccard."""
    paired = compare_frequencies(spark, tables_dir)
    h, l = F.col("human_count") > 0, F.col("llm_count") > 0
    agg = paired.agg(
        F.count_if(h).alias("human_words"),
        F.count_if(l).alias("llm_words"),
        F.count_if(h & l).alias("shared"),
        F.count_if(h & ~l).alias("human_only"),
        F.count_if(~h & l).alias("llm_only"),
    )
    total = F.col("shared") + F.col("human_only") + F.col("llm_only")
    return agg.withColumn("jaccard", F.when(total > 0, F.col("shared") / total))
