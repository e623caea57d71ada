"""Training-data operators: sharding, deduplication, decontamination, language
and toxicity models, page extraction, secret scans and tokenization.

Nothing outside this subpackage imports it. Every operator takes DataFrames
and returns a DataFrame; beside it, one function of ``(spark, base_dir)``
applies it to the whole table it is made for.
"""
