"""Supervised models of answer scores and accepted answers."""
