"""Jobs at the file edges: exporting the corpora, counting exported corpus files,
reading stored count files, partial reruns against stored counts, and merging
new counts into a stored table.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vocabgap.functions.text import clean_answer, first_field
from vocabgap.operators.frequency import by_count, compare_counts, paired_counts, top_k, word_counts
from vocabgap.operators.tokens import HUMAN, LLM, answers, kept_tokens, text_rows
from vocabgap.plans.analysis import TOP_DIFFERENCES
from vocabgap.plans.common import one_corpus, stopwords
from vocabgap.session import work_path
from vocabgap.sources.tables import read_table, responses
from vocabgap.sources.text_files import parse_count_lines, read_corpora, write_corpora, write_tsv
from vocabgap.sources.versioned import read_latest, write_next

log = logging.getLogger(__name__)


def cleaned_corpora(resp: DataFrame) -> DataFrame:
    """``corpus, answer`` as exported: newlines and tabs flattened, ends stripped,
    empty results dropped. Repeated answers and rows stay."""
    rows = answers(resp, keep=())
    return rows.select("corpus", clean_answer("answer").alias("answer")).where(F.length("answer") > 0)


def export_answers(resp: DataFrame, out_dir: str, mode: str = "overwrite") -> dict[str, int]:
    """Write both corpora of ``resp`` as text (one answer per line) and return answers per corpus, counted in the files."""
    write_corpora(cleaned_corpora(resp.select("human_answer", "llm_answer")), out_dir, mode=mode)
    counts = {HUMAN: 0, LLM: 0}
    for r in read_corpora(resp.sparkSession, out_dir).groupBy("corpus").agg(F.count(F.lit(1)).alias("n")).collect():
        counts[r["corpus"]] = r["n"]
    log.info("exported answers per corpus: %s", counts)
    return counts


def run_export_corpora(spark: SparkSession, tables_dir: str, out_dir: str, mode: str = "overwrite") -> dict[str, int]:
    """Export both corpora of the responses table to ``out_dir`` and return answers per corpus."""
    return export_answers(responses(spark, tables_dir), out_dir, mode)


def export_corpora(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the corpora to a fresh folder and return the answers found in its files."""
    folder = work_path(spark, "corpora")
    run_export_corpora(spark, tables_dir, folder)
    return read_corpora(spark, folder)


def export_stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows at each export stage, from one scan: ``stage, count``."""
    resp = responses(spark, tables_dir).select("human_answer", "llm_answer")
    h, l = F.col("human_answer"), F.col("llm_answer")
    agg = resp.agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(h).alias("human_nonnull"),
        F.count(l).alias("llm_nonnull"),
        F.count_if(F.length(clean_answer(h)) > 0).alias("human_exported"),
        F.count_if(F.length(clean_answer(l)) > 0).alias("llm_exported"),
    )
    stages = ["responses", "human_nonnull", "llm_nonnull", "human_exported", "llm_exported"]
    return agg.unpivot([], stages, "stage", "count").select("stage", F.col("count").cast("bigint"))


def _corpus_file_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_table(spark, tables_dir, "corpus_lines").select("corpus", "line")
    return text_rows(lines, "corpus", first_field("line"))


def corpus_file_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per corpus, occurrences of each kept word in the exported text lines."""
    toks = kept_tokens(_corpus_file_rows(spark, tables_dir), stopwords(spark, tables_dir))
    return word_counts(toks, by=["corpus"])


def corpus_file_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word-by-word comparison of the exported human and LLM text lines."""
    return paired_counts(kept_tokens(_corpus_file_rows(spark, tables_dir), stopwords(spark, tables_dir)))


def parse_saved_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored ``word<TAB>count`` lines parsed with a declared schema."""
    lines = read_table(spark, tables_dir, "saved_word_counts").select("run_id", "line_no", "line")
    return parse_count_lines(lines).select("run_id", "line_no", "word", "count")


def stored_counts(spark: SparkSession, tables_dir: str, run_id: int) -> DataFrame:
    """One stored run's lines as ``word, count`` (a bad count is null; repeats stay)."""
    return parse_saved_counts(spark, tables_dir).where(F.col("run_id") == run_id).select("word", "count")


def compare_with_stored(spark: SparkSession, tables_dir: str, run_id: int = 1) -> DataFrame:
    """Count only the LLM answers and compare them with stored human counts."""
    llm = word_counts(kept_tokens(one_corpus(spark, tables_dir, LLM), stopwords(spark, tables_dir), keep=()))
    return compare_counts(stored_counts(spark, tables_dir, run_id), llm)


def run_compare_with_stored(spark: SparkSession, tables_dir: str, out_dir: str, run_id: int = 1,
                            mode: str = "errorifexists", k: int = TOP_DIFFERENCES) -> dict[str, str]:
    """Write the partial rerun's comparison and its top ``k`` as TSV."""
    cmp = compare_with_stored(spark, tables_dir, run_id)
    targets = {"comparison": os.path.join(out_dir, "comparison"), "top_differences": os.path.join(out_dir, "top_differences")}
    write_tsv(cmp, targets["comparison"], order=by_count("diff"), mode=mode)
    write_tsv(top_k(cmp, k, by_count("diff")), targets["top_differences"], order=by_count("diff"), mode=mode)
    return targets


def merged_word_counts(stored: DataFrame, new_tokens: DataFrame) -> DataFrame:
    """Stored ``word, count`` (bad counts dropped, repeats summed) plus new occurrences."""
    old = stored.where(F.col("count").isNotNull()).groupBy("word").agg(F.sum("count").alias("old"))
    new = word_counts(new_tokens).withColumnRenamed("count", "new")
    merged = old.join(new, "word", "full_outer")
    total = F.coalesce(F.col("old"), F.lit(0)) + F.coalesce(F.col("new"), F.lit(0))
    return merged.select("word", total.cast("bigint").alias("count"))


def run_update_word_counts(spark: SparkSession, table_root: str, new_tokens: DataFrame) -> int:
    """Merge new word occurrences into the versioned count table at ``table_root``.

    The merged table is written as the next version, which replaces the
    current one atomically. Returns the new version number.
    """
    return write_next(spark, merged_word_counts(read_latest(spark, table_root), new_tokens), table_root)


def update_word_counts(spark: SparkSession, tables_dir: str, run_id: int = 2) -> DataFrame:
    """Merge the LLM answers' counts into the stored LLM table and return the result.

    The stored lines become version 1 of a count table; the merge is written
    as version 2 and read back as the current table.
    """
    root = work_path(spark, "llm_counts")
    write_next(spark, stored_counts(spark, tables_dir, run_id), root)
    new_tokens = kept_tokens(one_corpus(spark, tables_dir, LLM), stopwords(spark, tables_dir), keep=())
    run_update_word_counts(spark, root, new_tokens)
    return read_latest(spark, root)
