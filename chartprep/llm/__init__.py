"""Prepare a text corpus for training a language model.

- Text extraction and quality scoring: ``html_text``, ``quality_rules``, ``quality_model``.
- Deduplication and content filtering: ``near_dedup``, ``decontamination``, ``secret_scan``, ``license_scan``,
  ``periodic_runs``.
- Corpus composition: ``filter_audit``, ``mixing``.
- Tokenization: ``token_counts``, ``token_shards``, ``packing``.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. ``queries`` applies each operator to a
directory of tables. The rest of the library does not depend on this subpackage.
"""
