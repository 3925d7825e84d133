"""Structured Streaming jobs: masking, counting, routing and DICOM de-identification of arriving data.

Every sink is written per micro-batch into a folder named by the batch id, with overwrite, so a batch replayed after
a failure replaces its own earlier output instead of adding to it. Progress lives in the checkpoint folder.
"""
