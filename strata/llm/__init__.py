"""Preparation of text corpora for training language models.

Each module holds one operator with its own general interface; ``queries`` has one
``(spark, source_dir)`` function per job over whole tables. Operators take the columns
they need as arguments, read whole texts and treat a NULL text as empty unless their
docstring says otherwise.
"""
