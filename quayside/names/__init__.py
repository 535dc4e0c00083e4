"""Validate, load and compare downloaded name-gender lists, and train a classifier on them."""
