"""Dataset-agnostic DataFrame transformations.

Most take ``by``, the grouping columns that identify each dataset, and process all groups in one pass.
Features and labels may have any name; ``by`` column names must be plain SQL identifiers.
"""
