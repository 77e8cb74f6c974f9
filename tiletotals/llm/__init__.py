"""Text preprocessing for LLM training: extraction, filtering, deduplication and tokenization.

Document operators take a DataFrame with `doc_id` and `text` and ignore other columns unless
documented otherwise. They return one row per input row, even for null ids and duplicate rows, and
treat null text as empty. Filters built on these operators preserve the input schema.
"""
