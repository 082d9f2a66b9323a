"""Preparation of language-model training text: quality rules, language
identification, deduplication, decontamination, sharding, packing and scoring.

Every operator takes DataFrames and column names; the ``*_report`` functions at
the end of each module are ready-made jobs of ``(spark, tables_dir)``.
"""
