"""Operators for preparing text corpora: language, licences, duplicates, secrets,
tokens, source mixes, URL verdicts and vector search. Nothing else in the library
depends on this subpackage."""
