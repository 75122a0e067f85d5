"""docfold: relational film catalogue to nested search documents, on Spark.

The package turns normalized entity and link tables into one nested document
per film, traces changed rows to the documents they affect, rebuilds and
upserts only those (in batch or with Structured Streaming), validates
documents against the strict index mapping, analyzes English and Russian
text, and exports bulk NDJSON.  Every operator is a function from DataFrames
to DataFrames; nothing is collected to the driver except bounded metadata
(per-source cursor marks and per-partition counts).
"""

__version__ = "0.1.0"
