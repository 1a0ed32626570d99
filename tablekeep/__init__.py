"""tablekeep: table hygiene and resumable export on Spark DataFrames.

The package validates and normalizes staged text rows, removes duplicates,
masks mail addresses, resolves free-text file requests against a listing,
and writes partitioned or sharded Parquet exports whose progress is kept
in a checkpoint ledger so an interrupted export resumes where it stopped.

Layout:
  functions/  Column expressions (text, time parsing, redaction)
  operators/  DataFrame operators (keys, rules, dedup, numbering, lookup)
  sources/    readers and writers (versioned tables, exports, JSON state)
  plans/      jobs over the staged tables, one function per job
  streaming/  Structured Streaming jobs (incremental load, running dedup)
"""

__version__ = "0.1.0"
