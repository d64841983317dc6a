"""Text corpus preprocessing for language model training.

Operators take and return DataFrames; ``queries`` applies each one to the tables in a data directory. The rest of the
library does not depend on this package.

Unless documented otherwise, all operators handle edge cases the same way:

* Null text is treated as an empty string, and an empty input produces an empty result.
* Rows with a null id are dropped, since they cannot be referenced.
* Rows are deduplicated by id. If duplicates differ, the one with the lexicographically greatest text is kept.
* Extra columns are ignored, regardless of their names.
* Texts are processed whole. Task memory scales with the longest text, not with the corpus size.
"""
