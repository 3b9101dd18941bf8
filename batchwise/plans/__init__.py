"""Queries over the post tables: each reads its inputs from a folder and
returns one DataFrame. The transforms they apply are plain functions of
DataFrames, shared with the streaming jobs in :mod:`batchwise.streaming`.
"""
