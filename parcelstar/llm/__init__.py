"""Preparation of large text corpora for model training.

Each module holds one operator over a table of documents (or vectors):
``secret_scan``, ``personal_data``, ``line_dedup``, ``simhash``,
``vector_dedup``, ``quality_rules``, ``quality_model``, ``mixing``,
``sharding``, ``packing``, ``centroid_clusters``, ``language_id`` and
``spelling_variants``.  ``queries`` applies each of them to a source
folder with production parameters.  Nothing outside this package uses it.
"""
