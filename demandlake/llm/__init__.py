"""Text preparation for language model training: filtering, deduplication, auditing, formatting and packing.

The operators take and return DataFrames; ``queries`` applies each to a data directory with its default settings.
Nothing else in the library depends on this subpackage.
"""

from demandlake.session import register_pickle_by_value

register_pickle_by_value(__name__)
