"""Operators that prepare text, vectors and archives for training language models.

The rest of the package does not use this subpackage; removing it leaves the clickstream
jobs as they are.
"""
