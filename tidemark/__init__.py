"""tidemark: message-stream and document analytics on Spark.

The package is organised by layer:

* ``functions`` -- column expressions (tokenizers, UTF-8 text, strict JSON
  objects, date and time formats); all of them are built-in Spark SQL
  expressions, so they stay inside whole-stage code generation.
* ``sources`` -- readers for record archives, cursor logs, landed files and
  the other tables a job starts from.
* ``operators`` -- ``DataFrame -> DataFrame`` transformations that work on
  batch and, where Spark allows, streaming input.
* ``streaming`` -- Structured Streaming jobs and idempotent sinks.
* ``plans`` -- the named jobs: each reads a table folder and returns the
  result as a DataFrame.
"""

__version__ = "0.1.0"
