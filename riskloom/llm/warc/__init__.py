"""Web archives: WARC files with a two-level capture index, written and read by Spark tasks.

An archive is a folder accessible to all executors:

    records/*.warc.gz   WARC 1.1 records, one gzip member each to allow random access
    index/*.cdxj.gz     one line per record, sorted by reversed-host URL key, in gzip blocks
    index/*.json        the sparse block directory for each index file: one key range per block
    manifest/           the key range of each index file, as Parquet; written last

See `archive` for the entry points, `index` for the capture index, `records` for the record format
and `members` for file I/O.
"""
