"""Preparing text corpora for language-model training.

Each module holds one operator: quality rules, line and near-duplicate
removal, benchmark decontamination, tokenising, links between tokenizers,
personal data, toxicity, graded quality, language-model scores, chat formatting
and an audit of how filters interact.
"""
