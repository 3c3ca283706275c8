"""Extension points for user-defined Python row functions, filters, combiners, processors, sources and lookups.

Rows are transferred to Python in Arrow batches that contain only the columns the user code requests.
"""
