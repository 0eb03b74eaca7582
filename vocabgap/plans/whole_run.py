"""From delivered JSON files to published results, in one run of completed stages."""

from __future__ import annotations

import logging
import os

from pyspark.sql import SparkSession

from vocabgap.operators.tokens import text_rows
from vocabgap.plans.analysis import comparison_of, publish_analysis
from vocabgap.plans.files import export_answers
from vocabgap.plans.ingest import ResponsesTable, run_ingest_files
from vocabgap.sources.fs import path_exists
from vocabgap.sources.stopwords import Stopwords
from vocabgap.sources.text_files import read_corpus_lines

log = logging.getLogger(__name__)


def _completed(spark: SparkSession, folder: str) -> str:
    """``folder``, if the job that wrote it has finished."""
    if not path_exists(spark, os.path.join(folder, "_SUCCESS")):
        raise RuntimeError(f"not written completely: {folder}")
    return folder


def run_files_to_results(spark: SparkSession, files: str, table: ResponsesTable, stops: Stopwords, out_dir: str) -> dict[str, object]:
    """Load the JSON files under ``files``, export both corpora, and publish the analysis of the exported text.

    Three stages write to ``out_dir``, which must not exist yet: ``rejects`` (refused records with their reasons; accepted ones are appended to
    ``table``), ``corpora`` (one answer per line) and ``results`` (six folders of
    tab-separated text). A stage reads only what the one before it has written
    completely, and any failure stops the run. Returns the load's report, the answers exported per corpus
    (``exported``) and the result folders (``results``).
    """
    if path_exists(spark, out_dir):
        raise FileExistsError(out_dir)
    report = run_ingest_files(spark, files, table, rejects_path=os.path.join(out_dir, "rejects"))
    _completed(spark, os.path.join(out_dir, "rejects"))
    corpora = os.path.join(out_dir, "corpora")
    report["exported"] = export_answers(table.read(), corpora, mode="errorifexists")
    lines = read_corpus_lines(spark, _completed(spark, corpora))
    report["results"] = publish_analysis(comparison_of(text_rows(lines, "corpus", "answer"), stops), os.path.join(out_dir, "results"))
    for folder in report["results"].values():
        _completed(spark, folder)
    log.info("run finished: %s", report)
    return report
