"""Job entry points that read input paths and write tables.

A ``source`` is a text file, a glob, a directory of text files, an archive of raw lines, or a directory of archives. A
``target`` is the root directory for the job's output tables. Jobs return their output as lazy DataFrames.
"""
