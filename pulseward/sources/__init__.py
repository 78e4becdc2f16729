"""Readers for tables, topics, folders of text files and replicated stores."""
