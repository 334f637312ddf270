"""tablegate: contract-driven cleansing and profiling of raw tables on Spark.

Raw CSV exports are conformed to a declared schema, judged row by row against
format, domain, range and required-value rules, and split into accepted and
rejected Parquet zones, in batch or as files land.  Any DataFrame can also be
described with column statistics, correlations, value frequencies, histograms
and scatter series, all computed by Spark and returned as DataFrames.
"""
