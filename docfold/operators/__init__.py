"""DataFrame operators: documents, change detection, the change feed, the index, bulk requests,
   validation, catalogue quality, text analysis, statistics and order-dependent helpers."""
