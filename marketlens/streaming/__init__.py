"""Continuous jobs: the ingest and feature jobs as Structured Streaming queries.

Every query reads its input folder as a file stream with an explicit schema,
keeps progress in a checkpoint below the shared folder, and writes each
micro-batch with ``foreachBatch`` into its own ``batch_id=<n>`` folder, replacing
that folder if the batch is replayed.  A replay therefore rewrites identical rows,
and a restart resumes from the checkpoint without loss.  No watermark is used:
late rows are never dropped.
"""
