"""Whole export jobs: bundles, file status and audit, with batch, single-file, folder, list,
restart and incremental entry points."""
