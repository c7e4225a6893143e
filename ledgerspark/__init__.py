"""Spark-native analytics for household ledger workbooks and the public feeds that give them context.

Subpackages:
    functions  -- Column expressions (parsing, codes, calendar keys, vector distance)
    operators  -- DataFrame operators (reshaping, joins, statistics, ordering, set operations)
    sources    -- landing readers, decoders and sinks (cell grids, payloads, HTML, XLSX, ZIP, history)
    plans      -- the domain jobs built from those pieces (ledger, FX, weather, credit, ...)
    streaming  -- restartable incremental ingestion with Structured Streaming
    jobs       -- one entry point per job, taking (spark, source_dir)
"""

__version__ = "0.1.0"
