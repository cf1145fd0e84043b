"""Text corpus analysis: word statistics, word clouds, topic modelling and clustering.

*Documents* are `(doc_id, text)` rows with a unique id of any type. Null text is treated as empty.
"""
