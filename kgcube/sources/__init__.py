"""Readers and writers: N-Quads lines, TriG documents, N-Quads export, Parquet graphs."""
