"""Operators for preparing text corpora: language, toxicity and quality labels,
near copies, benchmark leaks, licences, personal data, language-model scores and mixing."""
