"""Structured Streaming versions of the ingestion, feed refresh and live monitoring jobs.

Every stream reads landed Parquet files with a declared schema, keeps its progress in a
checkpoint folder, and writes through ``foreachBatch`` functions that are safe to replay: a
batch either overwrites partitions named by its own batch id or skips rows already stored, so a
restart from the checkpoint neither loses nor repeats data. No stream uses a watermark to drop
rows: late-landing readings always count.
"""
