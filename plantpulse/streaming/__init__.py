"""Structured Streaming jobs over the raw poll feeds.

Every job reads its feed with a declared schema, keeps progress in a
checkpoint folder and writes live tables, so a stopped or
failed job resumes from its checkpoint without loss or double rows.
"""
