"""Clause-level toxicity scoring using a grammar of weighted finite-state transducers."""
