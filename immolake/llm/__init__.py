"""Operators that prepare text for language-model training: filtering,
de-duplication, decontamination, language and quality scoring, tokenisation."""
