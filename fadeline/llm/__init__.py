"""Text preprocessing for language-model training: extract, filter, deduplicate, score and tokenise.

The rest of the library does not depend on this subpackage. Its operators share these conventions:

- Ids are integers. Rows with null or duplicate ids still each get a result.
- An operator that adds columns preserves all others and overwrites any of the same name.
- Empty input produces an empty result with the usual schema.
- Texts are never truncated. Python processes them in slices of a few megabytes, so worker memory
  scales with the longest single text rather than the partition size. To ensure this, operators
  set `spark.sql.execution.arrow.maxBytesPerBatch` unless the session already sets it.
- Intermediate tables are written to shared storage, so jobs tolerate executor loss.
"""
