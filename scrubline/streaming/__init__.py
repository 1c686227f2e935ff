"""Structured Streaming versions of the cleaning jobs.

Export files land in a folder as they arrive; each landed file holds one
export file's rows.  The streams read that folder with the file source,
oldest file first, so a file's rows always travel together.  A micro-batch
takes many files.  Streams whose rows depend on what arrived before them
tell the files of a batch apart, so grouping arrivals changes no result.
"""
