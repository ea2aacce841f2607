"""Incrementally maintained metrics over tables read as streams."""
