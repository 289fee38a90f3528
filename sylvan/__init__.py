"""sylvan: decision-tree classification of large labelled tables on Spark.

The package loads labelled tables (network flow records, census income records,
raw landed CSV lines and experiment traces), cleans and encodes them, samples,
splits and replicates them repeatably, tunes entropy decision trees by
distributed cross-validation, and reports accuracy and timing as DataFrames.

Layout:
    functions/  column expressions (key hashes, finiteness tests, label rules)
    sources/    table loading, landed CSV parsing, CSV and trace sinks
    operators/  DataFrame -> DataFrame building blocks
    plans/      complete jobs, each a function of (spark, data_dir)
    streaming/  Structured Streaming jobs over arriving flows and traces
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
