"""Structured Streaming jobs: incremental ingest, cleaning and running counts over arriving files.

Each job reads a folder of arriving Parquet files, keeps its progress in a checkpoint folder, and
writes every micro-batch with ``foreachBatch`` to a folder named after the batch id in overwrite mode.
A batch replayed after a failure rewrites the same folder, so output is exactly-once without a
transactional sink; a restart with the same checkpoint resumes where the last committed batch ended.
"""
