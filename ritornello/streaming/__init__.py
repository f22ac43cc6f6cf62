"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Payments arrive weeks late and listening activity months late. All late data must be counted, so no job sets a
watermark. Without one, Spark could never evict state. State that grows with the customer count is therefore kept in
stored tables instead of the executors' state store, and each micro-batch updates it using the batch operators.

Jobs that filter by a cutoff include it in their table name. Changing the cutoff therefore starts a new table, so
aggregates for different cutoffs are never mixed.
"""
