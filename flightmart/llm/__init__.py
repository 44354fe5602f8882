"""Text preprocessing for language model training: filtering, deduplication, mixing, tokenisation and file formats.

Every operator handles texts of any length without truncation and returns an empty result for empty input. Operators
read only the columns they specify, so extra columns cannot collide with internal ones; those that return input rows
preserve all their columns. See each operator's docstring for how it handles nulls, ties and duplicate rows.
"""
