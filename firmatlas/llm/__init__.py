"""Operators that prepare text corpora for training language models.

They take a DataFrame of documents with an integer id column and a text column, and handle edge cases consistently:

* Null text is treated as empty. Texts are never truncated, so each one must fit in a task's memory.
* An empty input produces an empty result with the usual schema.
* Extra columns may have any name. Operators that add columns pass them through, and overwrite any whose name
  collides with an added column.
* Per-document operators ignore ids, so null and duplicate ids pass through.
* Operators that compare documents describe their handling of null and duplicate ids in their docstrings.
"""
