"""Streaming jobs that incrementally update warehouse tables as rows and files arrive.

Each job takes ``(spark, data_dir, output_dir, files_per_batch)``, processes all new input, and returns the
target table. Progress is checkpointed under ``output_dir``, so a rerun resumes where the job stopped without
losing or duplicating input. No watermarks are used, so late rows are never dropped.
"""
