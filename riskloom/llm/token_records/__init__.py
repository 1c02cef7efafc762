"""Storage for tokenised corpora as length-delimited, checksummed records, with an index for shuffled reads.

    records/*.tfrecord   one record per document; file name order matches `doc_id` order
    index/               Parquet index of each record's location and global token offset
    manifest.json        token id dtype and totals; written last

Records use TFRecord framing. Each payload holds the document's token ids as little-endian
unsigned integers of the smallest width that fits the vocabulary.
"""
