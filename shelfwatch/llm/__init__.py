"""Preparation of text corpora for training language models.

Each module holds one operator over a table of documents or pages:
``html_paths`` (main text of web pages), ``order_minhash`` (near copies),
``neighbour_quality`` (quality classifier), ``line_crf`` (quality rules),
``line_edit_join`` (repeated lines), ``url_lists`` (dated URL lists),
``toxic_segments`` (toxicity), ``packing`` (training sequences),
``contamination`` (benchmark passages), ``disclosure`` (personal data),
``source_mix`` (mixing sources to target weights), ``periodic_runs`` (passages
that repeat with a period) and ``vector_codes`` (short codes for vectors).
``queries`` applies them to a folder of tables.
"""
