"""Web archives (WARC 1.1): writing them, making whole-file gzip streams seekable, and reading them in parallel.

Tasks open files through ``pyarrow.fs``, so folders must be on a supported file system shared by all executors.
"""
