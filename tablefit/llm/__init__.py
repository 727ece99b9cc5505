"""Operators that turn a web crawl into training data for language models.

They read ``documents`` (``doc_id``, ``text``, ``source``) or ``pages`` (``page_id``, ``url``,
``html``) and handle edge cases as follows, unless documented otherwise:

* Null text is treated as an empty string. A null source or host forms its own group.
* Rows with a null ID are dropped, because results could not reference them.
* All other rows are processed, including duplicate rows and duplicate IDs.
* Extra columns are ignored, regardless of their names.
* Empty input produces an empty result with the usual output schema.

A word is a sequence of characters other than space, tab, line feed, vertical tab, form feed and
carriage return.
"""
