"""Text corpus preparation for language model training: filtering, deduplication and layout.

Operators take a DataFrame with ``doc_id`` and ``text`` and read no other columns unless documented.
Extra columns therefore never affect a result, regardless of their names.
"""

from yearbook.runtime import register_module_by_value

register_module_by_value(__name__)
