"""Preparation of text corpora for training language models.

Each module holds one operator over a table of documents; ``corpus_pipeline.py``
at the top of the repository chains five of them.

Rules that hold for every operator here:

* A document is a row with an id and a text. A null text counts as empty. Rows
  that repeat both id and text count as one document and each get its result;
  rows that share an id but not a text are told apart by their text.
* A null id is allowed and sorts before all others.
* Columns other than those an operator names are ignored, whatever they are
  called, and an empty table gives an empty result.
"""
