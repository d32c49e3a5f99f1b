"""Preparing web text for language-model training: filtering, de-duplication, tokens, archives."""
