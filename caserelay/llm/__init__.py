"""Text preprocessing for LLM training: extraction, filtering, deduplication and packing.

Nothing else in the library depends on this subpackage.
"""

from caserelay.session import register_pickle_by_value

register_pickle_by_value(__name__)
