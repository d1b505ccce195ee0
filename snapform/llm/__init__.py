"""Operators for preparing text corpora: finding secrets and personal data, language
identification, quality rules, packing, token counts, decontamination, web archives,
language-model scores and near-duplicate groups.

Documents are rows of `doc_id` and `text`; every operator reads whole texts, treats a
null text as an empty one unless it says otherwise, and ignores further columns.
"""
