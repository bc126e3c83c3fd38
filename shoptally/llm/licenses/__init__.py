"""Licence notice detection with a trained paragraph classifier, using only the DataFrame API."""
