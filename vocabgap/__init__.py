"""vocabgap: compare the vocabulary of human-written and model-written answers on Spark.

The package is a set of DataFrame-to-DataFrame functions. Text is tokenised with
built-in Spark expressions, counted with partial (map-side) aggregation, and
compared with one shuffle per result, so the same code runs on a laptop and on
a cluster.

Subpackages:

* ``functions`` -- Column expressions: the tokenizer, whitespace cleaning, months.
* ``sources``   -- readers and writers: tables, JSON records, text/TSV files, JDBC.
* ``operators`` -- relational building blocks: word counts, comparisons, ingest
  validation, duplicates, similarity, graph ranking, models, sketches.
* ``plans``     -- the named jobs, each a function of ``(spark, tables_dir)``.
* ``streaming`` -- Structured Streaming versions of the load and the counts.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
