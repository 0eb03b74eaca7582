"""Command line: run one job over a folder of tables.

    python -m vocabgap JOB --tables DIR [--out PATH] [--format tsv] [--show N] [--master URL]

JOB is a job name such as ``top_differences``. Without ``--out``, the first
rows of its result are shown. With it, the result is written there, as Parquet or, with
``--format tsv``, as headerless tab-separated text in its order. Some jobs have outputs of their own:

* ``full_analysis`` writes six folders of text;
* ``export_corpora`` writes both corpora as text, one answer per line;
* ``files_to_results --files DIR`` loads the JSON files in a folder into the responses table (new rows go to ``--loads``,
  by default ``responses_loads`` beside the tables), exports the corpora and writes the six results.

``python -m vocabgap --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import os

from vocabgap.plans import analysis, corpus_stats, files, ingest, models, quality, similarity, sketches, timeline
from vocabgap.operators.frequency import by_count
from vocabgap.plans.common import stopwords
from vocabgap.plans.whole_run import run_files_to_results
from vocabgap.session import build_session
from vocabgap.sources.tables import table_path
from vocabgap.sources.text_files import write_tsv
from vocabgap.streaming import jobs as streaming

MODULES = (analysis, corpus_stats, files, ingest, quality, sketches, timeline, similarity, models, streaming)


# The job that starts from files instead of tables.
WHOLE_RUN = "files_to_results"


def jobs() -> dict[str, object]:
    """Public functions of the job modules that take ``(spark, tables_dir)``."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run one job."""
    parser = argparse.ArgumentParser(prog="vocabgap", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("--tables", help="folder holding the tables, one <name>.parquet each")
    parser.add_argument("--out", help="write the result here")
    parser.add_argument("--format", choices=["parquet", "tsv"], default="parquet")
    parser.add_argument("--files", help="folder of delivered JSON files")
    parser.add_argument("--loads", help="folder for rows appended to the responses table")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted([*registry, WHOLE_RUN])))
        return
    if args.job == WHOLE_RUN and not (args.files and args.tables and args.out):
        parser.error(f"{WHOLE_RUN} needs --files, --tables and --out")
    if args.job not in [*registry, WHOLE_RUN] or not args.tables:
        parser.error("give a known JOB and --tables")
    spark = build_session(args.master)
    if args.job == "full_analysis" and args.out:
        for name, path in analysis.run_full_analysis(spark, args.tables, args.out).items():
            print(f"{name}\t{path}")
        return
    if args.job == "export_corpora" and args.out:
        for corpus, answers in files.run_export_corpora(spark, args.tables, args.out, mode="errorifexists").items():
            print(f"{corpus}\t{answers}")
        return
    if args.job == WHOLE_RUN:
        table = ingest.ResponsesTable(spark, [table_path(args.tables, "qa_responses")], args.loads or os.path.join(args.tables, "responses_loads"))
        report = run_files_to_results(spark, args.files, table, stopwords(spark, args.tables), args.out)
        print("\n".join(f"{name}\t{value}" for name, value in report.items()))
        return
    df = registry[args.job](spark, args.tables)
    if args.out and args.format == "tsv":
        ranked = next((c for c in ("diff", "count") if c in df.columns and "word" in df.columns), None)
        write_tsv(df, args.out, order=by_count(ranked) if ranked else None)
    elif args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
