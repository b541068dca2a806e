"""Text corpus preparation for model training: filtering, de-duplication, scans, token counts, packing and sharding.

Every operator takes and returns DataFrames and runs as Spark jobs over whole
texts. Nothing else in the library imports this package.
"""
