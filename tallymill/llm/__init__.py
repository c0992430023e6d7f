"""Text preprocessing for language model training: extraction, filtering, deduplication, scanning and tokenization.

Each operator takes a DataFrame and input column names. Unless documented otherwise, it returns one row per
input row with output columns added, and:

- null text is treated as empty, and nulls in other columns are preserved;
- text is not truncated, so task memory scales with the longest document;
- duplicate rows each get a result, and empty input gives an empty result with the same output schema;
- an output column overwrites any input column with the same name.

Nothing else in the library imports this package.
"""
