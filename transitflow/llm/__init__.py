"""Text operators for building language-model training corpora.

Each module holds one operator on tables of documents; ``queries`` applies them to a folder of
stored tables. Heavy text work runs in Spark tasks, batch by batch.
"""
