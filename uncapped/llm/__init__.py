"""Operators that turn a raw text corpus into training data for language models.

All operators follow these conventions:

- A document has an integer ``doc_id`` and a ``text``. Null text is treated as an empty string.
- A word is a run of characters other than ASCII whitespace.
- Texts are always processed in full, and an empty input produces an empty result.
- Extra input columns never affect an operator, regardless of their names. They are passed through or dropped, as
  documented by each operator.
- An output column overwrites an input column of the same name.
"""

from uncapped.session import register_pickle_by_value

register_pickle_by_value(__name__)
