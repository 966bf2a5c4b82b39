"""Preparing training text for language models, as Spark jobs.

Filters and labels (``url_filter``, ``quality_rules``, ``language_id``,
``license_scan``), text extraction (``html_text``), de-duplication
(``line_spread``, ``near_duplicates``), tokenizers (``sentence_pieces``,
``token_lengths``, ``token_alignment``), sequence packing (``packing``),
repair of conversations (``conversation_repair``) and exact vector search
(``vector_search``).
Each module offers an operator on DataFrames and a function
``f(spark, root)`` that applies it to a folder's table.
"""
