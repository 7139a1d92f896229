"""Structured Streaming versions of the intake, reply, report and upload jobs.

Every job takes a checkpoint folder and an output folder.  Progress lives in
the checkpoint, so a stopped job resumes where it left off; outputs are
written either by Spark's exactly-once file sink or, for keyed results, per
micro-batch into a folder named after the batch id, which a replayed batch
overwrites with the same rows.  The ``*_result`` readers return the final
table.
"""
