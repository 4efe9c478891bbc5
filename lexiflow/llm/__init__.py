"""Operators that prepare text for language-model training: deduplicate, clean, tokenise, pack and format."""
