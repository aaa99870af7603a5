"""Text corpus preprocessing for language model training.

Operators take a documents DataFrame with an integer ``doc_id`` and a string ``text``. Some
also read ``lang``, ``source`` and ``n_chars``. Unless an operator's docstring says otherwise:

- each input row produces one result, including duplicate rows and rows with a null ID;
- null text is treated as an empty string, and text is never truncated;
- empty input produces an empty result with the usual schema;
- other columns are never read. An added column overwrites any existing column with the same
  name, and filters return matching rows unchanged.
"""
